"""Reading domain tables with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A stored file does not have the declared schema of its table."""


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    if isinstance(declared, T.TimestampType):
        # A UTC-adjusted Parquet timestamp; a wall-clock (NTZ) column is refused.
        return isinstance(stored, T.TimestampType)
    return stored == declared


def check_schema(spark: SparkSession, path: str, name: str) -> None:
    """Refuse a file whose column names or types differ from the declared schema.

    Only the Parquet footer is read.
    """
    stored = spark.read.parquet(path).schema
    declared = SCHEMAS[name]
    got = [(f.name, f.dataType) for f in stored.fields]
    want = [(f.name, f.dataType) for f in declared.fields]
    if [n for n, _ in got] != [n for n, _ in want] or not all(
            _same_type(g, w) for (_, g), (_, w) in zip(got, want)):
        raise SchemaMismatch(f"{path}: stored schema {stored.simpleString()} "
                             f"differs from declared {declared.simpleString()}")


def scan_table(spark: SparkSession, path: str, name: str, verify: bool = False) -> DataFrame:
    """Read one table with its declared schema (no inference).

    Filters and column selections applied later are pushed into the Parquet scan.
    """
    if verify:
        check_schema(spark, path, name)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazily opened domain tables of one data folder, by attribute or key."""

    def __init__(self, spark: SparkSession, data_dir: str, verify: bool = False,
                 overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.verify = verify
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            if name not in SCHEMAS:
                raise KeyError(name)
            self._cache[name] = scan_table(self.spark, table_path(self.data_dir, name), name,
                                           self.verify)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy of this set with some tables swapped for new DataFrames."""
        merged = {k: v for k, v in self._cache.items()}
        merged.update(frames)
        return Tables(self.spark, self.data_dir, self.verify, merged)


def load_tables(spark: SparkSession, data_dir: str, verify: bool = False) -> Tables:
    return Tables(spark, data_dir, verify)


def load_report(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] = tuple(SCHEMAS)) -> DataFrame:
    """Read every domain table with its declared schema and count what was loaded.

    One row per table: all stored rows (repeats included) and the distinct
    values of its first column. Files whose schema differs are refused.
    """
    parts = []
    for name in names:
        df = scan_table(spark, table_path(data_dir, name), name, verify=True)
        key = SCHEMAS[name].fields[0].name
        parts.append(df.agg(F.count(F.lit(1)).alias("rows"),
                            F.count_distinct(F.col(key)).alias("distinct_keys"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_keys"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_report(spark, data_dir)


#: Rows and distinct first-column values of every domain table.
LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*)::BIGINT AS rows, "
    f"count(DISTINCT {SCHEMAS[name].fields[0].name})::BIGINT AS distinct_keys FROM {name}"
    for name in SCHEMAS)
