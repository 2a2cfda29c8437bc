"""Helpers shared by the text operators: reading tables, adding columns from Arrow batches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, f"{table}.parquet"))


def column(name: str) -> Column:
    """A column by its exact name, also with dots or spaces in it."""
    return F.col(f"`{name.replace('`', '``')}`")


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` less the columns that a result is about to add under the same names."""
    taken = {n.lower() for n in names}
    return df.select(*[column(c) for c in df.columns if c.lower() not in taken])


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % divisor


@contextmanager
def rows_at_once(spark: SparkSession, rows: int) -> Iterator[None]:
    """Spark hands Python at most ``rows`` rows at once in jobs that run inside the block.

    A batch is held by Spark and by Python at the same time, so rows with long arrays or texts need small ones.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = int(spark.conf.get(name))
    spark.conf.set(name, min(rows, before) if before > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def add_columns(df: DataFrame, source: str, fields: str,
                compute: Callable[[], Callable[[list], list[list]]], rows: int = 1024,
                as_list: bool = True) -> DataFrame:
    """Append the columns declared in ``fields`` (DDL), computed from column ``source``.

    ``compute`` runs once per task and returns the function that turns a list
    of up to ``rows`` source values into one list per new column. Without ``as_list``, it
    takes them as an Arrow array. Other columns pass through as Arrow data. Columns of
    ``df`` that clash with new ones are replaced.
    """
    new = _parse_datatype_string(fields)
    values = df.select(column(source).alias("__source"), *without(df, new.names))
    kept = values.schema.fields[1:]
    schema = StructType([StructField(f.name, f.dataType, True) for f in kept] + new.fields)

    def run(batches):
        work = compute()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                added = work(part.column(0).to_pylist() if as_list else part.column(0))
                arrays = part.columns[1:] + [pa.array(v, type=t) for v, t in zip(added, types)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)

    from pyspark.sql.pandas.types import to_arrow_type
    types = [to_arrow_type(f.dataType) for f in new.fields]
    return values.mapInArrow(run, schema)
