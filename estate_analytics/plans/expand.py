"""Row-generating jobs: payment plans, planned units and construction milestones.

Each expansion is a per-row array built from built-in expressions and
exploded, so it runs inside whole-stage code generation and needs no join.
Caller-supplied lists (house types, stages) are small parameters turned into
array literals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions.expr import NOT_STARTED
from estate_analytics.operators.paging import rank_within
from estate_analytics.sources.tables import load_tables

MONEY = T.DecimalType(15, 2)
AREA = T.DecimalType(10, 2)

#: House types that the registered job plans with: (name, land area m², building area m²).
PLANNED_TYPES = [("36/72", 72, 36), ("54/108", 108, 54), ("Ruko 3 Lantai", 90, 210)]

#: Stages that site reports use, with the cumulative percent that the registered job gives each.
REPORTED_STAGES = [("Site clearing", 8), ("Foundation", 20), ("Structure", 38), ("Walls", 50), ("Roof", 62),
                   ("Electrical and plumbing", 72), ("Plastering", 82), ("Finishing", 96),
                   ("Handover check", 100)]


def expand_payment_plan(assignments: DataFrame, down_share: float | Decimal = Decimal("0.20")) -> DataFrame:
    """Payment rows from each contract's terms (contracts with a price above 0).

    Cash: the full price once. Mortgage: the down payment, price times
    ``down_share`` rounded half up to whole rupiah. Instalment over T months:
    rows 1 to floor(T / 3) of price / T rounded half up, without remainder
    correction; no rows when T is null or 0.
    """
    share = F.lit(Decimal(str(down_share)))
    price = F.col("price")
    term = F.col("term_months")
    method = F.col("payment_method")
    count = (F.when(method == "cash", F.lit(1))
             .when(method == "mortgage", F.lit(1))
             .when((method == "instalment") & (term >= 1), F.floor(term / 3).cast("int"))
             .otherwise(F.lit(0)))
    amount = (F.when(method == "cash", price)
              .when(method == "mortgage", F.round(price * share, 0))
              .otherwise(F.round(price / term, 0)))
    # sequence(1, 0) is [1, 0], so rows without instalments are removed first.
    base = (assignments.where((price > 0) & (count >= 1))
            .select(F.col("id").alias("assignment_id"), method.alias("m"), term.alias("t"),
                    amount.cast(MONEY).alias("amount"), count.alias("k")))
    rows = base.select("assignment_id", "m", "t", "amount",
                       F.explode(F.sequence(F.lit(1), F.col("k"))).alias("n"))
    note = (F.when(F.col("m") == "cash", F.lit("Settlement"))
            .when(F.col("m") == "mortgage", F.lit("Down payment"))
            .otherwise(F.format_string("Instalment %d of %d", F.col("n"), F.col("t"))))
    return rows.select("assignment_id", F.col("n").cast("int").alias("n"), "amount",
                       note.alias("note"))


def expand_unit_plan(clusters: DataFrame, house_types: list[tuple]) -> DataFrame:
    """Each cluster's planned units: 'Blok L-u' for u = 1..planned_units, cycling house types.

    The letter is the cluster's position within its project (by creation time,
    then id) modulo 26. Clusters per project can be very uneven, so the
    position comes from a range-partitioned rank rather than a window per
    project.
    """
    palette = F.array(*[F.struct(F.lit(n).alias("house_type"),
                                 F.lit(Decimal(str(la))).cast(AREA).alias("land_area"),
                                 F.lit(Decimal(str(ba))).cast(AREA).alias("building_area"))
                        for n, la, ba in house_types])
    positions = rank_within(clusters.select("id", "project_id", "created_at", "planned_units"),
                            ["project_id"], [F.col("created_at").asc(), F.col("id").asc()])
    lettered = (positions.withColumn("i", F.col("rank") - 1)
                .withColumn("letter", F.char(F.lit(65) + F.pmod(F.col("i"), F.lit(26))))
                .where(F.col("planned_units") >= 1))
    units = lettered.select(F.col("id").alias("cluster_id"), "letter",
                            F.explode(F.sequence(F.lit(1), F.col("planned_units"))).alias("u"))
    kind = F.element_at(palette, F.pmod(F.col("u") - 1, F.lit(len(house_types))) + 1)
    return units.select("cluster_id",
                        F.format_string("Blok %s-%d", F.col("letter"), F.col("u")).alias("unit_number"),
                        kind["house_type"].alias("house_type"), kind["land_area"].alias("land_area"),
                        kind["building_area"].alias("building_area"),
                        F.lit(0).cast("short").alias("progress_pct"),
                        F.lit(NOT_STARTED).alias("build_status"))


def expand_milestones(units: DataFrame, stages: list[tuple[str, int]]) -> DataFrame:
    """One report per stage whose cumulative percent is at most the unit's stored percent."""
    pcts = [p for _, p in stages]
    if any(b <= a for a, b in zip(pcts, pcts[1:])) or pcts[-1] != 100:
        raise ValueError("stage percents must increase strictly and end at 100")
    ladder = F.array(*[F.struct(F.lit(i + 1).alias("stage_no"), F.lit(n).alias("stage"),
                                F.lit(p).cast("short").alias("progress_pct"))
                       for i, (n, p) in enumerate(stages)])
    reached = F.filter(ladder, lambda s: s["progress_pct"] <= F.col("progress_pct"))
    return (units.select(F.col("id").alias("unit_id"), F.inline(reached))
            .select("unit_id", F.col("stage_no").cast("int"), "stage", "progress_pct"))


def expand_payment_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_payment_plan(load_tables(spark, data_dir).assignments)


def expand_unit_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_unit_plan(load_tables(spark, data_dir).clusters, PLANNED_TYPES)


def expand_milestones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return expand_milestones(load_tables(spark, data_dir).units, REPORTED_STAGES)


EXPAND_PAYMENT_PLAN_SQL = """
WITH b AS (
  SELECT id AS assignment_id, payment_method AS m, term_months AS t, price,
         CASE WHEN payment_method IN ('cash', 'mortgage') THEN 1
              WHEN payment_method = 'instalment' AND term_months >= 1 THEN term_months // 3
              ELSE 0 END AS k
  FROM assignments WHERE price > 0)
SELECT assignment_id, n::INTEGER AS n,
       (CASE WHEN m = 'cash' THEN price
             WHEN m = 'mortgage' THEN round(price * 0.20, 0)
             ELSE round(price / t, 0) END)::DECIMAL(15,2) AS amount,
       CASE WHEN m = 'cash' THEN 'Settlement' WHEN m = 'mortgage' THEN 'Down payment'
            ELSE 'Instalment ' || n || ' of ' || t END AS note
FROM b, range(1, k + 1) r(n) WHERE k >= 1
"""

EXPAND_MILESTONES_SQL = """
WITH s(stage_no, stage, pct) AS (VALUES (1, 'Site clearing', 8), (2, 'Foundation', 20), (3, 'Structure', 38),
  (4, 'Walls', 50), (5, 'Roof', 62), (6, 'Electrical and plumbing', 72), (7, 'Plastering', 82),
  (8, 'Finishing', 96), (9, 'Handover check', 100))
SELECT u.id AS unit_id, s.stage_no::INTEGER AS stage_no, s.stage, s.pct::SMALLINT AS progress_pct
FROM units u JOIN s ON s.pct <= u.progress_pct
"""

EXPAND_UNIT_PLAN_SQL = """
WITH h(j, house_type, land_area, building_area) AS (VALUES (0, '36/72', 72, 36), (1, '54/108', 108, 54),
  (2, 'Ruko 3 Lantai', 90, 210)),
c AS (SELECT id, planned_units,
             chr(65 + ((row_number() OVER (PARTITION BY project_id ORDER BY created_at, id) - 1) % 26)::INTEGER) AS letter
      FROM clusters)
SELECT c.id AS cluster_id, 'Blok ' || c.letter || '-' || u AS unit_number, h.house_type,
       h.land_area::DECIMAL(10,2) AS land_area, h.building_area::DECIMAL(10,2) AS building_area,
       0::SMALLINT AS progress_pct, 'not_started' AS build_status
FROM c, range(1, c.planned_units + 1) r(u) JOIN h ON h.j = (u - 1) % 3
WHERE c.planned_units >= 1
"""
