"""Derived values recomputed from the fact tables.

Every roll-up is a ``groupBy`` with a map-side partial aggregate, so a unit or
contract that holds a large share of the rows is combined inside each map task
before anything is shuffled. "Newest" and "last written" are ``max_by`` /
``min_by`` aggregates over an ordering struct instead of a ranking window,
which would sort each whole group inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions.expr import build_status, capped_percent

SUM_MONEY = T.DecimalType(25, 2)


def distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per payment id. Rows equal in id are whole copies, so any one is kept."""
    return payments.dropDuplicates(["id"])


def paid_sums(payments: DataFrame) -> DataFrame:
    """``(assignment_id, paid, payments)``: exact decimal sum and count per contract, each id once."""
    return (distinct_payments(payments.select("id", "assignment_id", "amount"))
            .groupBy("assignment_id")
            .agg(F.sum("amount").cast(SUM_MONEY).alias("paid"),
                 F.count(F.lit(1)).alias("payments")))


def paid_totals(assignments: DataFrame, payments: DataFrame) -> DataFrame:
    """Every contract with the sum of its payments (0.00 when none); unknown contracts ignored."""
    sums = paid_sums(payments)
    return (assignments.select(F.col("id").alias("assignment_id"), "price",
                               F.col("paid_total").alias("stored_paid_total"))
            .join(sums, "assignment_id", "left")
            .select("assignment_id", "price", "stored_paid_total",
                    F.coalesce(F.col("paid"), F.lit(0).cast(SUM_MONEY)).alias("paid_total")))


def report_sums(progress: DataFrame) -> DataFrame:
    """``(unit_id, pct_sum)``: the sum of reported percents per unit."""
    return progress.groupBy("unit_id").agg(F.sum("progress_pct").alias("pct_sum"))


def unit_progress_capped(units: DataFrame, progress: DataFrame) -> DataFrame:
    """Each unit's progress as the sum of its reports capped at 100 (0 without reports)."""
    return (units.select(F.col("id").alias("unit_id"))
            .join(report_sums(progress), "unit_id", "left")
            .select("unit_id", capped_percent("pct_sum").alias("progress_pct"))
            .withColumn("derived_status", build_status("progress_pct")))


def last_written_report(progress: DataFrame) -> DataFrame:
    """``(unit_id, last_pct)``: the percent of each unit's report with the greatest
    ``seq`` (ties: greatest id), whatever its report date."""
    return progress.groupBy("unit_id").agg(
        F.max_by("progress_pct", F.struct("seq", "id")).alias("last_pct"))


def unit_progress_last_write(units: DataFrame, progress: DataFrame) -> DataFrame:
    """Each unit's progress as its last written report's percent; units without
    reports keep their stored value."""
    return (units.select(F.col("id").alias("unit_id"), F.col("progress_pct").alias("stored"))
            .join(last_written_report(progress), "unit_id", "left")
            .select("unit_id", F.coalesce("last_pct", "stored").cast("short").alias("progress_pct"))
            .withColumn("derived_status", build_status("progress_pct")))


def newest_first_key() -> F.Column:
    """Ordering for "latest report": greatest date, then greatest creation time, then smallest id.

    ``min_by`` over this struct picks that row; dates and times are negated so
    that a single ascending comparison expresses the mixed directions.
    """
    return F.struct((-F.unix_date("reported_on")).alias("d"),
                    (-F.unix_micros("created_at")).alias("t"),
                    F.col("id").alias("i"))


def latest_report(progress: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The newest report of every unit that has one (by report date, not write order)."""
    columns = columns or ["id", "stage", "progress_pct", "reported_on", "created_at"]
    picked = (progress.groupBy("unit_id")
              .agg(F.min_by(F.struct(*columns), newest_first_key()).alias("r")))
    return picked.select("unit_id", *[F.col(f"r.{c}").alias(c) for c in columns])


def child_count(parent: DataFrame, child: DataFrame, fk: str, parent_key: str = "id") -> DataFrame:
    """``(parent_id, children)`` for every parent, 0 when it has none.

    Children are counted before the join, so the join sees one row per parent.
    """
    counts = child.groupBy(F.col(fk).alias("parent_id")).agg(F.count(F.lit(1)).alias("children"))
    return (parent.select(F.col(parent_key).alias("parent_id"))
            .join(counts, "parent_id", "left")
            .select("parent_id", F.coalesce("children", F.lit(0)).cast("long").alias("children")))


def refresh_touched(units: DataFrame, progress: DataFrame, touched: DataFrame) -> DataFrame:
    """Recompute capped progress only for touched units; others keep their stored value.

    Only reports of touched units are read into the aggregate (a semi join), so
    the cost follows the size of the change, not of the report table.
    """
    keys = touched.select(F.col(touched.columns[0]).alias("unit_id")).distinct()
    sums = report_sums(progress.join(keys, "unit_id", "left_semi"))
    return (units.select(F.col("id").alias("unit_id"), F.col("progress_pct").alias("stored"))
            .join(keys.withColumn("refreshed", F.lit(True)), "unit_id", "left")
            .join(sums, "unit_id", "left")
            .select("unit_id",
                    F.when(F.col("refreshed"), capped_percent("pct_sum"))
                    .otherwise(F.col("stored")).cast("short").alias("progress_pct"),
                    F.coalesce("refreshed", F.lit(False)).alias("refreshed")))
