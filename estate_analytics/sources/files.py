"""Writing tables and documents to folders."""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.sources.schemas import SCHEMAS


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write Parquet to ``path``, appending or replacing, optionally split into folders.

    Files appear only when the job commits, so a failed append leaves the
    folder as it was. Replacing clears the folder first; :func:`write_snapshot`
    keeps the previous rows readable until the new ones are complete.
    """
    if mode not in ("append", "overwrite"):
        raise ValueError("mode must be 'append' or 'overwrite'")
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


VERSION = "version long, folders array<string>"


def _folders(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """The number of the latest version at ``path`` and the folders that hold its rows."""
    try:
        last = spark.read.schema(VERSION).parquet(os.path.join(path, "versions")).orderBy(F.desc("version")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.version, last.folders) if last else (0, [])


def write_snapshot(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``, or append to it, at once: readers see the whole change or none of it.

    The rows go to a folder of their own. Only then is one row added that names
    the folders of the new version, so a run that fails leaves the version
    before it as it was. One writer at a time; earlier versions stay on disk.
    """
    version, folders = _folders(df.sparkSession, path)
    folder = uuid.uuid4().hex
    write_table(df, os.path.join(path, "rows", folder), mode, partition_by)
    named = [(version + 1, [*(folders if mode == "append" else []), folder])]
    df.sparkSession.createDataFrame(named, VERSION).coalesce(1).write.mode("append").parquet(os.path.join(path, "versions"))


def read_snapshot(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """The latest version of the table that :func:`write_snapshot` keeps at ``path``; without one, no rows."""
    parts = [spark.read.schema(schema).parquet(os.path.join(path, "rows", f)) for f in _folders(spark, path)[1]]
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], schema)


def write_tables(out_dir: str, frames: dict[str, DataFrame]) -> dict[str, str]:
    """Write several tables as ``out_dir/<name>.parquet`` (readable again with
    :func:`estate_analytics.sources.tables.load_tables`); returns their paths."""
    paths = {}
    for name, df in frames.items():
        path = os.path.join(out_dir, f"{name}.parquet")
        write_table(df, path)
        paths[name] = path
    return paths


def write_json_lines(df: DataFrame, path: str, column: str = "document") -> None:
    """Write one JSON document per row (the text in ``column``) as JSON-lines files."""
    df.select(column).write.mode("overwrite").text(path)


def json_source(spark, path: str, entity: str, multi_line: bool = True):
    """Read JSON records of one entity with its declared schema (no inference).

    A file may hold one JSON array of records (``multi_line``) or one record
    per line. Records that do not parse keep their text in
    ``_corrupt_record`` instead of failing the read, so they can be
    quarantined.
    """
    schema = T.StructType(SCHEMAS[entity].fields + [T.StructField("_corrupt_record", T.StringType())])
    return (spark.read.schema(schema)
            .option("multiLine", str(multi_line).lower())
            .option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(path))
