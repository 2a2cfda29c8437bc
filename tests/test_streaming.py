"""Streams split into several micro-batches, stopped and restarted, equal the batch results."""

import os

import pytest
from pyspark.sql import functions as F

from estate_analytics.plans import payments as P
from estate_analytics.streaming import jobs as S
from estate_analytics.operators import rollups as R
from estate_analytics.sources.tables import load_tables


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files, ordered by seq-like key so arrival follows write order."""
    keys = ["seq", "id"] if "seq" in df.columns else ["ts", "request_id"]
    df.repartitionByRange(parts, *keys).write.mode("overwrite").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    # The file source takes files oldest first: stamp them in key order.
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))
    return files


def _stage(src, files, dst, upto):
    os.makedirs(dst, exist_ok=True)
    for f in files[:upto]:
        target = os.path.join(dst, f)
        if not os.path.exists(target):
            os.link(os.path.join(src, f), target)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def t(spark, sf_mid):
    return load_tables(spark, sf_mid)


def _two_runs(spark, tmp_path, table_df, entity, run):
    src, feed = str(tmp_path / "src"), str(tmp_path / "feed")
    files = _split(table_df, src, 5)
    ckpt, out = str(tmp_path / "ckpt"), str(tmp_path / "out")
    _stage(src, files, feed, 2)
    run(S.read_feed(spark, feed, entity, files_per_batch=1), ckpt, out)
    _stage(src, files, feed, len(files))
    return run(S.read_feed(spark, feed, entity, files_per_batch=1), ckpt, out)


def test_stream_paid_totals_equals_batch(spark, t, tmp_path):
    # Repeat some payments in a later file to check they count once.
    feed_df = t.payments.unionByName(t.payments.limit(50).withColumn("seq", F.col("seq") + 10**15))
    got = _two_runs(spark, tmp_path, feed_df, "payments",
                    lambda f, c, o: S.stream_paid_totals(spark, f, t.assignments, c, o))
    sums = R.paid_sums(t.payments)
    known = t.assignments.select(F.col("id").alias("assignment_id"), F.lit(True).alias("k"))
    want = (sums.join(known, "assignment_id", "left")
            .select("assignment_id", F.col("paid").alias("paid_total"), "payments",
                    F.coalesce("k", F.lit(False)).alias("known")))
    assert _rows(got) == _rows(want)


def test_stream_unit_progress_equals_batch(spark, t, tmp_path):
    got = _two_runs(spark, tmp_path, t.progress, "progress",
                    lambda f, c, o: S.stream_unit_progress(spark, f, c, o))
    capped = R.unit_progress_capped(t.units, t.progress).select(
        "unit_id", F.col("progress_pct").alias("capped_pct"), F.col("derived_status").alias("capped_status"))
    last = R.last_written_report(t.progress)
    want = (t.progress.select("unit_id").distinct().join(capped, "unit_id", "left")
            .join(last, "unit_id").select("unit_id", "capped_pct", "capped_status",
                                          F.col("last_pct").alias("last_write_pct"),
                                          S.build_status("last_pct").alias("last_write_status")))
    assert _rows(got) == _rows(want)


def test_stream_admission_equals_batch(spark, t, tmp_path):
    got = _two_runs(spark, tmp_path, t.payments, "payments",
                    lambda f, c, o: S.stream_admit_payments(spark, f, t.assignments, c, o))
    want = P.payment_decisions(t).select("id", "assignment_id", "admitted", "reason", "paid_after")
    assert _rows(got) == _rows(want)


def test_stream_rate_excess_equals_batch(spark, t, tmp_path):
    api = t.api_requests
    run = lambda f, c, o: S.stream_rate_excess(spark, f, api, c, o, limit=3)
    got = _two_runs(spark, tmp_path, api, "api_requests", run)
    want = S.batch_rate_windows(api).where("requests > 3")
    assert _rows(got) == _rows(want)
    assert got.count() > 0


def test_rate_excess_counts_late_lines_in_arrival_order(spark, t, tmp_path):
    api = t.api_requests
    # Files follow the stored (arrival) order, so out-of-order lines land in later micro-batches.
    src = str(tmp_path / "src")
    (api.withColumn("_pos", F.monotonically_increasing_id())
     .repartitionByRange(6, "_pos").sortWithinPartitions("_pos").drop("_pos")
     .write.mode("overwrite").parquet(src))
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    for i, f in enumerate(files):
        os.utime(os.path.join(src, f), (1_700_000_000 + i, 1_700_000_000 + i))
    feed = S.read_feed(spark, src, "api_requests", files_per_batch=1)
    got = S.stream_rate_excess(spark, feed, api, str(tmp_path / "ck"), str(tmp_path / "out"), limit=2)
    want = S.batch_rate_windows(api).where("requests > 2")
    assert _rows(got) == _rows(want)


def _as_folders(spark, data_dir, folder):
    """The tables that streams read or join, each as a folder of several files."""
    for name in ("payments", "assignments", "progress", "api_requests"):
        (spark.read.parquet(os.path.join(data_dir, f"{name}.parquet")).repartition(3)
         .write.parquet(str(folder / f"{name}.parquet")))
    return str(folder)


def _same_from_folders(spark, job, data_dir, folder):
    want = _rows(job(spark, data_dir))
    assert want and _rows(job(spark, _as_folders(spark, data_dir, folder))) == want


def test_admission_stream_reads_table_of_several_files(spark, sf_small, tmp_path):
    _same_from_folders(spark, S.stream_admit_payments_job, sf_small, tmp_path)


def test_paid_totals_stream_reads_table_of_several_files(spark, sf_small, tmp_path):
    _same_from_folders(spark, S.stream_paid_totals_job, sf_small, tmp_path)


def test_unit_progress_stream_reads_table_of_several_files(spark, sf_small, tmp_path):
    _same_from_folders(spark, S.stream_unit_progress_job, sf_small, tmp_path)


def test_request_stream_reads_table_of_several_files(spark, sf_small, tmp_path):
    folder = _as_folders(spark, sf_small, tmp_path)
    stream = S.read_table_feed(spark, folder, "api_requests").writeStream.format("memory").queryName("requests_read")
    stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    assert spark.table("requests_read").count() == spark.read.parquet(f"{sf_small}/api_requests.parquet").count()
