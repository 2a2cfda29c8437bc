"""Construction stages and progress over time, from dated site reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.operators.hierarchy import unit_company, with_company
from estate_analytics.sources.tables import Tables, load_tables

AS_OF = dt.date(2026, 12, 31)


def plain_stage(stage: Column) -> Column:
    """A stage in lower case and with single spaces."""
    return F.trim(F.regexp_replace(F.lower(stage), r"\p{IsWhite_Space}+", " "))


def fold_stage(stage: Column) -> Column:
    """A plain stage without a final "- tahap 5" (hyphen or dash)."""
    return F.regexp_replace(plain_stage(stage), r" *[-–—] *tahap *[0-9]+\z", "")


def stage_normalization(t: Tables) -> DataFrame:
    """Reports, units and spellings of each stage per company."""
    reports = t.progress.select("unit_id", F.col("stage").alias("written"), fold_stage(F.col("stage")).alias("stage"))
    per_unit = reports.groupBy("unit_id", "stage", "written").agg(F.count("*").alias("n"))
    return with_company(per_unit, t).groupBy("company_id", "stage").agg(
        F.sum("n").alias("reports"), F.count_distinct("unit_id").alias("units"), F.count_distinct("written").alias("spellings"))


def stage_durations(t: Tables) -> DataFrame:
    """How long each stage takes per company: from its first report in a unit to the next stage's.

    Stages that start on one day end together, at the first later start. The
    last stage of a unit has not ended and is left out.
    """
    starts = t.progress.groupBy("unit_id", fold_stage(F.col("stage")).alias("stage")).agg(F.min("reported_on").alias("start"))
    day = F.unix_date("start")
    later = Window.partitionBy("unit_id").orderBy(day).rangeBetween(1, Window.unboundedFollowing)
    ended = starts.select("unit_id", "stage", (F.min(day).over(later) - day).alias("days")).where("days is not null")
    return with_company(ended, t).groupBy("company_id", "stage").agg(
        F.count("*").alias("units"), F.median("days").alias("median_days"), F.max("days").alias("longest_days"))


def project_progress_curve(t: Tables, as_of: dt.date = AS_OF) -> DataFrame:
    """How far each project was built at the end of every month up to ``as_of``.

    Each report adds to its month what it moves its unit forward, at most to 100;
    running sums over the months of a project give its progress at their ends.
    """
    by_month = (t.progress.where(F.col("reported_on") <= F.lit(as_of))
                .groupBy("unit_id", F.trunc("reported_on", "month").alias("month")).agg(F.sum("progress_pct").alias("pct")))
    so_far = F.sum("pct").over(Window.partitionBy("unit_id").orderBy("month"))
    moves = by_month.select("unit_id", "month", F.least(so_far, F.lit(100)).alias("now"),
                            F.least(so_far - F.col("pct"), F.lit(100)).alias("was"))
    chain = unit_company(t)
    steps = (moves.join(chain.select("unit_id", "project_id"), "unit_id").groupBy("project_id", "month")
             .agg(F.sum(F.col("now") - F.col("was")).alias("moved"),
                  F.sum(((F.col("now") == 100) & (F.col("was") < 100)).cast("long")).alias("done")))
    months = steps.groupBy("project_id").agg(F.min("month").alias("first")).select(
        "project_id", F.explode(F.sequence("first", F.trunc(F.lit(as_of), "month"), F.expr("interval 1 month"))).alias("month"))
    units = chain.groupBy("project_id").agg(F.count("*").alias("units"))
    past = Window.partitionBy("project_id").orderBy("month")
    total = lambda c: F.sum(F.coalesce(c, F.lit(0))).over(past)
    return (months.join(steps, ["project_id", "month"], "left").join(units, "project_id")
            .select("project_id", "month", "units",
                    F.round(total("moved").cast("decimal(20,0)") / F.col("units"), 2).cast("decimal(5,2)").alias("progress_pct"),
                    total("done").alias("finished")))


def stage_normalization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_normalization(load_tables(spark, data_dir))


def stage_durations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_durations(load_tables(spark, data_dir))


def project_progress_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_progress_curve(load_tables(spark, data_dir))


#: Reports with folded stage, unit, project and company.
_REPORTS = r"""r AS (
  SELECT g.unit_id, g.stage AS written, g.reported_on, g.progress_pct, k.project_id, p.company_id,
         regexp_replace(trim(regexp_replace(lower(g.stage), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g')),
                        ' *[-–—] *tahap *[0-9]+$', '') AS stage
  FROM progress g JOIN units u ON u.id = g.unit_id JOIN clusters k ON k.id = u.cluster_id
  JOIN projects p ON p.id = k.project_id)"""

STAGE_NORMALIZATION_SQL = f"""
WITH {_REPORTS}
SELECT company_id, stage, count(*)::BIGINT AS reports, count(DISTINCT unit_id)::BIGINT AS units,
       count(DISTINCT written)::BIGINT AS spellings
FROM r GROUP BY company_id, stage
"""

STAGE_DURATIONS_SQL = f"""
WITH {_REPORTS},
s AS (SELECT company_id, unit_id, stage, min(reported_on) AS start FROM r GROUP BY ALL),
e AS (SELECT s.*, (SELECT min(o.start) FROM s o WHERE o.unit_id = s.unit_id AND o.start > s.start) - start AS days FROM s)
SELECT company_id, stage, count(*)::BIGINT AS units, median(days)::DOUBLE AS median_days, max(days)::INT AS longest_days
FROM e WHERE days IS NOT NULL GROUP BY company_id, stage
"""

PROJECT_PROGRESS_CURVE_SQL = f"""
WITH {_REPORTS},
b AS (SELECT project_id, date_trunc('month', min(reported_on)) AS first FROM r WHERE reported_on <= DATE '2026-12-31' GROUP BY 1),
m AS (SELECT project_id, x.month::DATE AS month
      FROM b, unnest(generate_series(first, TIMESTAMP '2026-12-01', INTERVAL 1 MONTH)) AS x(month)),
u AS (SELECT k.project_id, u.id AS unit_id FROM units u JOIN clusters k ON k.id = u.cluster_id
      JOIN projects p ON p.id = k.project_id),
v AS (SELECT m.project_id, m.month, u.unit_id, least(coalesce(sum(r.progress_pct), 0), 100) AS pct
      FROM m JOIN u ON u.project_id = m.project_id
      LEFT JOIN r ON r.unit_id = u.unit_id AND r.reported_on <= last_day(m.month) GROUP BY ALL)
SELECT project_id, month, count(*)::BIGINT AS units, round(sum(pct)::DECIMAL(20,6) / count(*) + 0.0000001, 2)::DECIMAL(5,2) AS progress_pct,
       count(*) FILTER (pct = 100)::BIGINT AS finished
FROM v GROUP BY project_id, month
"""
