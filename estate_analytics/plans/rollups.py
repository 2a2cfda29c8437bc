"""Jobs that recompute the stored caches: amount paid per contract and progress per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions import body as B
from estate_analytics.functions.expr import build_status
from estate_analytics.operators import rollups as R
from estate_analytics.operators.changes import distinct_requests, parse_bodies
from estate_analytics.sources.tables import Tables, load_tables


def refresh_paid_totals(t: Tables) -> DataFrame:
    return R.paid_totals(t.assignments, t.payments)


def unit_progress_capped(t: Tables) -> DataFrame:
    return R.unit_progress_capped(t.units, t.progress)


def unit_progress_last_write(t: Tables) -> DataFrame:
    return R.unit_progress_last_write(t.units, t.progress)


def latest_report_per_unit(t: Tables) -> DataFrame:
    return R.latest_report(t.progress).select("unit_id", "id", "stage", "progress_pct",
                                              "reported_on", "created_at")


def child_counts(t: Tables) -> DataFrame:
    """Zero-filled child counts of four kinds, one row per parent."""
    cluster_units = (R.child_count(t.clusters, t.units, "cluster_id")
                     .join(t.clusters.select(F.col("id").alias("parent_id"),
                                             F.col("planned_units").alias("planned")),
                           "parent_id", "left")
                     .withColumn("kind", F.lit("cluster_units")))
    project_clusters = (R.child_count(t.projects, t.clusters, "project_id")
                        .withColumn("kind", F.lit("project_clusters")))
    units_per_project = (R.child_count(t.clusters, t.units, "cluster_id")
                         .join(t.clusters.select(F.col("id").alias("parent_id"), "project_id"),
                               "parent_id", "inner")
                         .groupBy("project_id").agg(F.sum("children").alias("n")))
    project_units = (t.projects.select(F.col("id").alias("parent_id"))
                     .join(units_per_project.withColumnRenamed("project_id", "parent_id"),
                           "parent_id", "left")
                     .select("parent_id", F.coalesce("n", F.lit(0)).cast("long").alias("children"))
                     .withColumn("kind", F.lit("project_units")))
    unit_files = R.child_count(t.units, t.media, "unit_id").withColumn("kind", F.lit("unit_files"))
    cols = ["kind", "parent_id", "children", F.col("planned").cast(T.IntegerType()).alias("planned")]
    out = cluster_units.select(*cols)
    for part in (project_clusters, project_units, unit_files):
        out = out.unionByName(part.withColumn("planned", F.lit(None).cast("int")).select(*cols))
    return out


def refresh_touched_units(t: Tables, touched: DataFrame) -> DataFrame:
    return R.refresh_touched(t.units, t.progress, touched)


def stale_cache_audit(t: Tables) -> DataFrame:
    """Stored caches that differ from what the payments and reports give."""
    money = T.DecimalType(25, 2)
    paid = (R.paid_totals(t.assignments, t.payments)
            .where(F.col("stored_paid_total").cast(money) != F.col("paid_total"))
            .select(F.lit("paid_total").alias("kind"), F.col("assignment_id").alias("id"),
                    F.col("stored_paid_total").cast(money).alias("stored"),
                    F.col("paid_total").cast(money).alias("recomputed")))
    capped = R.unit_progress_capped(t.units, t.progress)
    pct = (t.units.select(F.col("id").alias("unit_id"), F.col("progress_pct").alias("stored"))
           .join(capped, "unit_id", "inner")
           .where(F.col("stored") != F.col("progress_pct"))
           .select(F.lit("progress_pct").alias("kind"), F.col("unit_id").alias("id"),
                   F.col("stored").cast(money).alias("stored"),
                   F.col("progress_pct").cast(money).alias("recomputed")))
    return paid.unionByName(pct)


def derive_build_status(t: Tables) -> DataFrame:
    """Units whose stored status disagrees with the status their stored percent implies."""
    return (t.units.select(F.col("id").alias("unit_id"), "progress_pct", "build_status",
                           build_status("progress_pct").alias("implied_status"))
            .where(~F.col("build_status").eqNullSafe(F.col("implied_status"))))


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(load_tables(spark, data_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


refresh_paid_totals_job = _job(refresh_paid_totals)
unit_progress_capped_job = _job(unit_progress_capped)
unit_progress_last_write_job = _job(unit_progress_last_write)
latest_report_per_unit_job = _job(latest_report_per_unit)
child_counts_job = _job(child_counts)
stale_cache_audit_job = _job(stale_cache_audit)
derive_build_status_job = _job(derive_build_status)


#: Sum of distinct payments per contract, zero when none.
REFRESH_PAID_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT id, assignment_id, amount FROM payments),
s AS (SELECT assignment_id, sum(amount) AS paid FROM p GROUP BY assignment_id)
SELECT a.id AS assignment_id, a.price, a.paid_total AS stored_paid_total,
       coalesce(s.paid, 0)::DECIMAL(25,2) AS paid_total
FROM assignments a LEFT JOIN s ON s.assignment_id = a.id
"""

#: Capped sum of reported percents per unit and the status it implies.
UNIT_PROGRESS_CAPPED_SQL = """
WITH s AS (SELECT unit_id, sum(progress_pct) AS total FROM progress GROUP BY unit_id),
c AS (SELECT u.id AS unit_id, least(coalesce(s.total, 0), 100)::SMALLINT AS progress_pct
      FROM units u LEFT JOIN s ON s.unit_id = u.id)
SELECT unit_id, progress_pct,
       CASE WHEN progress_pct = 0 THEN 'not_started' WHEN progress_pct = 100 THEN 'completed'
            ELSE 'in_progress' END AS derived_status
FROM c
"""

#: Percent of the last written report per unit, or the stored percent.
UNIT_PROGRESS_LAST_WRITE_SQL = """
WITH r AS (SELECT unit_id, progress_pct,
                  row_number() OVER (PARTITION BY unit_id ORDER BY seq DESC, id DESC) AS rn
           FROM progress),
c AS (SELECT u.id AS unit_id, coalesce(r.progress_pct, u.progress_pct)::SMALLINT AS progress_pct
      FROM units u LEFT JOIN r ON r.unit_id = u.id AND r.rn = 1)
SELECT unit_id, progress_pct,
       CASE WHEN progress_pct = 0 THEN 'not_started' WHEN progress_pct = 100 THEN 'completed'
            ELSE 'in_progress' END AS derived_status
FROM c
"""

#: Newest report per unit by report date, creation time, then smallest id.
LATEST_REPORT_PER_UNIT_SQL = """
SELECT unit_id, id, stage, progress_pct, reported_on, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id
                               ORDER BY reported_on DESC, created_at DESC, id ASC) AS rn
  FROM progress) WHERE rn = 1
"""

#: Zero-filled child counts of four kinds.
CHILD_COUNTS_SQL = """
SELECT 'cluster_units' AS kind, c.id AS parent_id,
       (SELECT count(*) FROM units u WHERE u.cluster_id = c.id)::BIGINT AS children,
       c.planned_units AS planned
FROM clusters c
UNION ALL
SELECT 'project_clusters', p.id, (SELECT count(*) FROM clusters c WHERE c.project_id = p.id)::BIGINT,
       NULL::INTEGER FROM projects p
UNION ALL
SELECT 'project_units', p.id,
       (SELECT count(*) FROM units u JOIN clusters c ON u.cluster_id = c.id
        WHERE c.project_id = p.id)::BIGINT, NULL::INTEGER FROM projects p
UNION ALL
SELECT 'unit_files', u.id, (SELECT count(*) FROM media m WHERE m.unit_id = u.id)::BIGINT,
       NULL::INTEGER FROM units u
"""

#: Caches that differ from their recomputation.
STALE_CACHE_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT id, assignment_id, amount FROM payments),
s AS (SELECT assignment_id, sum(amount) AS paid FROM p GROUP BY assignment_id),
r AS (SELECT unit_id, sum(progress_pct) AS total FROM progress GROUP BY unit_id)
SELECT 'paid_total' AS kind, a.id, a.paid_total::DECIMAL(25,2) AS stored,
       coalesce(s.paid, 0)::DECIMAL(25,2) AS recomputed
FROM assignments a LEFT JOIN s ON s.assignment_id = a.id
WHERE a.paid_total <> coalesce(s.paid, 0)
UNION ALL
SELECT 'progress_pct', u.id, u.progress_pct::DECIMAL(25,2),
       least(coalesce(r.total, 0), 100)::DECIMAL(25,2)
FROM units u LEFT JOIN r ON r.unit_id = u.id
WHERE u.progress_pct <> least(coalesce(r.total, 0), 100)
"""

#: Units whose stored status differs from the one implied by the stored percent.
DERIVE_BUILD_STATUS_SQL = """
SELECT * FROM (
  SELECT id AS unit_id, progress_pct, build_status,
         CASE WHEN progress_pct = 0 THEN 'not_started' WHEN progress_pct = 100 THEN 'completed'
              WHEN progress_pct IS NOT NULL THEN 'in_progress' END AS implied_status
  FROM units) WHERE build_status IS DISTINCT FROM implied_status
"""


def units_touched_by_queue(t: Tables) -> DataFrame:
    """Units touched by the queued site-report changes, old and new side.

    An insert touches the unit in its body; a patch touches the report's
    current unit and, when it moves the report, the new one; a delete touches
    the report's unit.
    """
    reqs = parse_bodies(distinct_requests(t.change_requests.where(F.col("entity") == "progress")))
    in_body = reqs.select(F.when(B.is_text(F.col("v"), "unit_id"),
                                 B.get_as(F.col("v"), "unit_id", "string")).alias("unit_id"))
    current = (reqs.where(F.col("op").isin("patch", "delete")).select(F.col("target_id").alias("id"))
               .join(t.progress.select("id", "unit_id"), "id", "inner").select("unit_id"))
    return in_body.unionByName(current).where(F.col("unit_id").isNotNull()).distinct()


def refresh_touched_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the units touched by the queued report changes; keep the rest as stored."""
    t = load_tables(spark, data_dir)
    return refresh_touched_units(t, units_touched_by_queue(t))

#: Units touched by queued report changes get their capped sum; the rest keep their value.
REFRESH_TOUCHED_UNITS_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM change_requests WHERE entity = 'progress'),
t AS (
  SELECT CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN
           CASE WHEN json_type(body, '$.unit_id') = 'VARCHAR'
                THEN json_extract_string(body, '$.unit_id') END END END AS unit_id FROM r
  UNION SELECT p.unit_id FROM r JOIN progress p ON p.id = r.target_id WHERE r.op IN ('patch', 'delete')),
s AS (SELECT unit_id, sum(progress_pct) AS total FROM progress GROUP BY unit_id)
SELECT u.id AS unit_id,
       (CASE WHEN tt.unit_id IS NOT NULL THEN least(coalesce(s.total, 0), 100)
             ELSE u.progress_pct END)::SMALLINT AS progress_pct,
       tt.unit_id IS NOT NULL AS refreshed
FROM units u LEFT JOIN (SELECT DISTINCT unit_id FROM t WHERE unit_id IS NOT NULL) tt ON tt.unit_id = u.id
LEFT JOIN s ON s.unit_id = u.id
"""
