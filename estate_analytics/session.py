"""Spark session construction and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "estate_analytics", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library.

    UTC session time zone (all stored times are UTC instants), adaptive query
    execution with partition coalescing and skew-join splitting, Arrow for the
    few pandas steps, and the RocksDB state store with changelog checkpoints
    for streams, whose de-duplication state grows with the feed and must not
    live on the JVM heap. On a cluster, leave ``master`` and
    ``shuffle_partitions`` unset so the cluster's settings apply.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled",
                       "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession, *parts: str, stable: bool = False) -> str:
    """A folder under the cluster's shared checkpoint folder.

    The folder named by ``spark.checkpoint.dir`` is readable by every executor,
    so written intermediate tables and job outputs go there. By default each
    call gets a fresh folder; with ``stable`` the same parts always give the
    same folder, so a stream can resume from its checkpoint in a later
    session. Only a local session without that setting gets a private
    temporary folder; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="estate-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir() or base
    if stable:
        name = "-".join(parts)
    else:
        name = "-".join(parts + (uuid.uuid4().hex[:12],)) if parts else uuid.uuid4().hex
    return os.path.join(str(base), "estate_analytics", name)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            spark.sparkContext.setCheckpointDir(configured)
        else:
            shared_dir(spark)
