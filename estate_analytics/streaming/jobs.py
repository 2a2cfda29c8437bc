"""Structured Streaming jobs: amount paid, unit progress, payment admission and request rates.

Each job reads an append-only folder of Parquet files as a stream, keeps its
state in the checkpoint folder and can be stopped and restarted at any point:
the checkpoint records which files were consumed and the state as of the last
committed micro-batch.

* Payments and reports may carry any date, so the roll-ups drop nothing as
  late: they use no watermark and keep one small state row per contract or
  unit, plus the ids already seen so that a repeated row counts once.
* Roll-ups run in update mode. The sink appends each micro-batch's changed
  rows tagged with the batch id; the current value of a key is its row from
  the latest batch. A replayed batch writes identical rows under the same id,
  so the result is exactly-once even though the sink is at-least-once.
* The request-rate report uses event-time windows with a three-hour watermark,
  emits each window once in append mode, and for a bounded run adds the
  windows still open at the end from a batch count of the tail.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from estate_analytics.functions.expr import build_status, capped_percent
from estate_analytics.operators.admission import (EXCEEDS, INVALID, OK, UNKNOWN, from_cents,
                                                  to_cents)
from estate_analytics.plans.payments import ADMIT_PAYMENTS_SQL
from estate_analytics.session import shared_dir
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.tables import load_tables

MONEY = T.DecimalType(15, 2)
SUM_MONEY = T.DecimalType(25, 2)


def read_feed(spark: SparkSession, folder: str, entity: str, files_per_batch: int | None = None,
              file_glob: str | None = None) -> DataFrame:
    """A table's Parquet files in ``folder`` read as a stream with the declared schema."""
    reader = spark.readStream.schema(SCHEMAS[entity])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def read_table_feed(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """The table ``entity`` of ``data_dir`` read as a stream, be it one Parquet file or a folder of them.

    As a pattern, the path may name either; a plain one must name a folder.
    """
    return read_feed(spark, os.path.join(data_dir, f"{entity}.parque[t]"), entity)


def _run(query_df: DataFrame, mode: str, checkpoint: str, sink, available_now: bool = True):
    writer = (query_df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


def _versioned_sink(out_dir: str):
    """Append a micro-batch's rows tagged with its batch id."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(out_dir)
    return sink


def latest_by_key(spark: SparkSession, out_dir: str, key: str, schema: T.StructType) -> DataFrame:
    """The newest version of each key among the appended micro-batch outputs."""
    full = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    rows = spark.read.schema(full).parquet(out_dir)
    cols = [f.name for f in schema.fields if f.name != key]
    return (rows.groupBy(key).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("r"))
            .select(key, *[F.col(f"r.{c}").alias(c) for c in cols]))


# --- amount paid ---------------------------------------------------------------------

PAID_SCHEMA = T.StructType([T.StructField("assignment_id", T.StringType()),
                            T.StructField("paid_total", SUM_MONEY),
                            T.StructField("payments", T.LongType())])


def paid_totals_stream(payments: DataFrame) -> DataFrame:
    """Running exact sum and count of distinct payment ids per contract."""
    return (payments.dropDuplicates(["id"])
            .groupBy("assignment_id")
            .agg(F.sum("amount").cast(SUM_MONEY).alias("paid_total"),
                 F.count(F.lit(1)).alias("payments")))


def stream_paid_totals(spark: SparkSession, feed: DataFrame, assignments: DataFrame,
                       checkpoint: str, out_dir: str) -> DataFrame:
    """Run the paid-total stream to the end of the available input; return the current totals."""
    _run(paid_totals_stream(feed), "update", checkpoint, _versioned_sink(out_dir))
    known = assignments.select(F.col("id").alias("assignment_id"), F.lit(True).alias("k"))
    return (latest_by_key(spark, out_dir, "assignment_id", PAID_SCHEMA)
            .join(known, "assignment_id", "left")
            .select("assignment_id", "paid_total", "payments",
                    F.coalesce("k", F.lit(False)).alias("known")))


# --- unit progress -------------------------------------------------------------------

PROGRESS_SCHEMA = T.StructType([T.StructField("unit_id", T.StringType()),
                                T.StructField("pct_sum", T.LongType()),
                                T.StructField("last_pct", T.ShortType())])


def unit_progress_stream(reports: DataFrame) -> DataFrame:
    """Running sum of distinct reports' percents and the last-written percent per unit."""
    return (reports.dropDuplicates(["id"])
            .groupBy("unit_id")
            .agg(F.sum("progress_pct").cast("long").alias("pct_sum"),
                 F.max_by("progress_pct", F.struct("seq", "id")).alias("last_pct")))


def stream_unit_progress(spark: SparkSession, feed: DataFrame, checkpoint: str,
                         out_dir: str) -> DataFrame:
    _run(unit_progress_stream(feed), "update", checkpoint, _versioned_sink(out_dir))
    cur = latest_by_key(spark, out_dir, "unit_id", PROGRESS_SCHEMA)
    return cur.select("unit_id", capped_percent("pct_sum").alias("capped_pct"),
                      build_status(capped_percent("pct_sum")).alias("capped_status"),
                      F.col("last_pct").cast("short").alias("last_write_pct"),
                      build_status("last_pct").alias("last_write_status"))


# --- payment admission ---------------------------------------------------------------

ADMIT_OUT = T.StructType([T.StructField("id", T.StringType()),
                          T.StructField("assignment_id", T.StringType()),
                          T.StructField("admitted", T.BooleanType()),
                          T.StructField("reason", T.StringType()),
                          T.StructField("paid_after_cents", T.LongType())])
ADMIT_STATE = T.StructType([T.StructField("paid_cents", T.LongType())])


def _admit_group(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Fold one contract's new payments (in seq order) from the admitted cents kept in state."""
    paid = state.get[0] if state.exists else 0
    pdf = pd.concat(list(batches), ignore_index=True).sort_values(["seq", "id"], kind="stable")
    known = bool(pdf["known"].iloc[0])
    ids, amounts, prices = pdf["id"].to_numpy(), pdf["amount_cents"].to_numpy(), pdf["price_cents"].to_numpy()
    admitted = np.zeros(len(pdf), dtype=bool)
    reason = np.empty(len(pdf), dtype=object)
    after = np.zeros(len(pdf), dtype=np.int64)
    for i in range(len(pdf)):
        if not known:
            reason[i] = UNKNOWN
        elif amounts[i] <= 0:
            reason[i] = INVALID
        elif paid + amounts[i] <= prices[i]:
            paid += int(amounts[i])
            admitted[i], reason[i] = True, OK
        else:
            reason[i] = EXCEEDS
        after[i] = paid
    state.update((paid,))
    yield pd.DataFrame({"id": ids, "assignment_id": key[0], "admitted": admitted, "reason": reason,
                        "paid_after_cents": after})


def admit_stream(payments: DataFrame, assignments: DataFrame) -> DataFrame:
    """Distinct payments joined to their contract's price and folded per contract with state."""
    prices = assignments.select(F.col("id").alias("assignment_id"),
                                to_cents(F.col("price")).alias("price_cents"))
    rows = (payments.dropDuplicates(["id"])
            .join(prices, "assignment_id", "left")
            .select("id", "assignment_id", "seq", to_cents(F.col("amount")).alias("amount_cents"),
                    F.coalesce("price_cents", F.lit(0)).alias("price_cents"),
                    F.col("price_cents").isNotNull().alias("known")))
    return rows.groupBy("assignment_id").applyInPandasWithState(
        _admit_group, ADMIT_OUT, ADMIT_STATE, "append", GroupStateTimeout.NoTimeout)


def stream_admit_payments(spark: SparkSession, feed: DataFrame, assignments: DataFrame,
                          checkpoint: str, out_dir: str) -> DataFrame:
    _run(admit_stream(feed, assignments), "append", checkpoint, _versioned_sink(out_dir))
    schema = T.StructType(ADMIT_OUT.fields + [T.StructField("_batch", T.LongType())])
    rows = spark.read.schema(schema).parquet(out_dir).dropDuplicates(["id"])
    return rows.select("id", "assignment_id", "admitted", "reason",
                       F.when(F.col("reason") != UNKNOWN, from_cents(F.col("paid_after_cents")))
                       .alias("paid_after"))


# --- request rate --------------------------------------------------------------------

RATE_SCHEMA = T.StructType([T.StructField("client_ip", T.StringType()),
                            T.StructField("window_start", T.TimestampType()),
                            T.StructField("window_end", T.TimestampType()),
                            T.StructField("requests", T.LongType())])


def rate_windows(requests: DataFrame, window: str = "1 minute", lateness: str = "3 hours") -> DataFrame:
    """Distinct requests counted per client and clock-aligned window, final once the watermark passes."""
    return (requests.withWatermark("ts", lateness)
            .dropDuplicates(["request_id", "ts"])
            .groupBy(F.window("ts", window).alias("w"), "client_ip")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("client_ip", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests"))


def batch_rate_windows(requests: DataFrame, window: str = "1 minute") -> DataFrame:
    return (requests.dropDuplicates(["request_id"])
            .groupBy(F.window("ts", window).alias("w"), "client_ip")
            .agg(F.count(F.lit(1)).alias("requests"))
            .select("client_ip", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests"))


def stream_rate_excess(spark: SparkSession, feed: DataFrame, source: DataFrame, checkpoint: str,
                       out_dir: str, limit: int = 100, window: str = "1 minute",
                       lateness: str = "3 hours") -> DataFrame:
    """Clients over ``limit`` requests in a window: the stream's final windows, plus,
    for this bounded run, the windows the watermark has not yet closed.

    ``source`` is the same feed read as a table; only rows of the open tail are
    read from it (the time filter reaches the Parquet scan).
    """
    over = rate_windows(feed, window, lateness).where(F.col("requests") > limit)
    _run(over, "append", checkpoint, _versioned_sink(out_dir))
    emitted = _read_or_empty(spark, out_dir, RATE_SCHEMA)
    closed_to = emitted.agg(F.max("window_end")).first()[0]
    tail = source
    if closed_to is not None:
        tail = source.where(F.col("ts") >= F.lit(closed_to))
    open_windows = batch_rate_windows(tail, window).where(F.col("requests") > limit)
    if closed_to is not None:
        open_windows = open_windows.where(F.col("window_start") >= F.lit(closed_to))
    return emitted.unionByName(open_windows).dropDuplicates(["client_ip", "window_start"])


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The appended micro-batch rows, or no rows when no batch has been written yet."""
    full = T.StructType(schema.fields + [T.StructField("_batch", T.LongType())])
    try:
        return spark.read.schema(full).parquet(path).drop("_batch")
    except AnalysisException:
        return spark.createDataFrame([], schema)


# --- jobs over a data folder: the table's file read as a stream ------------------------

def _feed_job_paths(spark: SparkSession, name: str, data_dir: str) -> tuple[str, str]:
    """Checkpoint and output folders fixed per job and input folder, so a re-run resumes."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    base = shared_dir(spark, "streams", name, key, stable=True)
    return os.path.join(base, "checkpoint"), os.path.join(base, "output")


def stream_paid_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _feed_job_paths(spark, "stream-paid-totals", data_dir)
    feed = read_table_feed(spark, data_dir, "payments")
    return stream_paid_totals(spark, feed, load_tables(spark, data_dir).assignments, ckpt, out)


def stream_unit_progress_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _feed_job_paths(spark, "stream-unit-progress", data_dir)
    feed = read_table_feed(spark, data_dir, "progress")
    return stream_unit_progress(spark, feed, ckpt, out)


def stream_admit_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _feed_job_paths(spark, "stream-admit-payments", data_dir)
    feed = read_table_feed(spark, data_dir, "payments")
    return stream_admit_payments(spark, feed, load_tables(spark, data_dir).assignments, ckpt, out)


def stream_rate_excess_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ckpt, out = _feed_job_paths(spark, "stream-rate-excess", data_dir)
    feed = read_table_feed(spark, data_dir, "api_requests")
    return stream_rate_excess(spark, feed, load_tables(spark, data_dir).api_requests, ckpt, out)


#: Final state of the paid-total stream: per contract named in the feed.
STREAM_PAID_TOTALS_SQL = """
WITH p AS (SELECT DISTINCT id, assignment_id, amount FROM payments)
SELECT p.assignment_id, sum(p.amount)::DECIMAL(25,2) AS paid_total, count(*)::BIGINT AS payments,
       p.assignment_id IN (SELECT id FROM assignments) AS known
FROM p GROUP BY p.assignment_id
"""

#: Final state of the unit-progress stream: per unit named in the feed.
STREAM_UNIT_PROGRESS_SQL = """
WITH r AS (SELECT unit_id, sum(progress_pct) AS s, arg_max(progress_pct, (seq, id)) AS last_pct
           FROM progress GROUP BY unit_id),
c AS (SELECT unit_id, least(s, 100)::SMALLINT AS capped_pct, last_pct::SMALLINT AS last_write_pct FROM r)
SELECT unit_id, capped_pct,
       CASE WHEN capped_pct = 0 THEN 'not_started' WHEN capped_pct = 100 THEN 'completed'
            ELSE 'in_progress' END AS capped_status,
       last_write_pct,
       CASE WHEN last_write_pct = 0 THEN 'not_started' WHEN last_write_pct = 100 THEN 'completed'
            ELSE 'in_progress' END AS last_write_status
FROM c
"""

#: Clients over 100 distinct requests in a clock-aligned minute.
STREAM_RATE_EXCESS_SQL = """
WITH r AS (SELECT DISTINCT request_id, ts, client_ip FROM api_requests)
SELECT client_ip, date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, count(*)::BIGINT AS requests
FROM r GROUP BY client_ip, date_trunc('minute', ts) HAVING count(*) > 100
"""

#: Final decisions of the admission stream: the batch fold's decisions without the amount.
STREAM_ADMIT_PAYMENTS_SQL = f"""
SELECT id, assignment_id, admitted, reason, paid_after FROM ({ADMIT_PAYMENTS_SQL})
"""
