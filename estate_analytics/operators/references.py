"""Following references to rows that were merged or removed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def renewed(df: DataFrame, changed: Column, as_of=None) -> dict[str, Column]:
    """A new ``updated_at`` for the ``changed`` rows of a table that has one."""
    if "updated_at" not in df.columns:
        return {}
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    return {"updated_at": F.when(changed, stamp).otherwise(F.col("updated_at"))}


def repoint(df: DataFrame, column: str, moved: DataFrame, as_of=None) -> DataFrame:
    """``df`` with each id of ``moved.old`` in ``column`` replaced by its ``new``, or cleared if that is null.

    Changed rows get a new ``updated_at``. Rows without a reference stay out of
    the join, where they would all meet in one task.
    """
    to = moved.dropDuplicates(["old"]).select(F.col("old").alias(column), F.struct("new").alias("_to"))
    changed = F.col("_to").isNotNull()
    values = {column: F.when(changed, F.col("_to.new")).otherwise(F.col(column)), **renewed(df, changed, as_of)}
    named = df.where(F.col(column).isNotNull()).join(to, column, "left").withColumns(values)
    return named.select(*df.columns).unionByName(df.where(F.col(column).isNull()))


def clear_references(df: DataFrame, column: str, removed: DataFrame, as_of=None) -> DataFrame:
    """``df`` without references to the rows whose ``id`` is in ``removed``."""
    return repoint(df, column, removed.select(F.col("id").alias("old"), F.lit(None).cast("string").alias("new")), as_of)
