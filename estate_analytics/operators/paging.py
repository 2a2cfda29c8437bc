"""Ordering, paging and positional ranks.

A page is a top-k: ``orderBy(...).offset(o).limit(n)`` is planned as
``TakeOrderedAndProject``, so each partition keeps only its best ``o + n`` rows
and nothing is sorted globally. Its total is a scalar subquery over the same
filtered rows. Every ordering ends on ``id`` ascending so that ties are stable.

A rank over *all* rows (not a page) cannot use an unpartitioned window, which
would pull every row into one task. :func:`rank_all` range-partitions on the
sort key, numbers rows inside each sorted partition and adds the row counts of
the earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.session import ensure_checkpoint_dir


def check_page(page: int, limit: int) -> None:
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")


def page_rows(df: DataFrame, order: list[Column], page: int = 1, limit: int = 20,
              with_total: bool = True) -> DataFrame:
    """Rows ``(page-1)*limit+1`` to ``page*limit`` of ``df`` in ``order``.

    Adds ``rank`` (one-based position in the whole ordering) and, when asked,
    ``total`` (matching rows before paging, the same on every row).
    """
    check_page(page, limit)
    offset = (page - 1) * limit
    top = df.orderBy(*order)
    if offset:
        top = top.offset(offset)
    top = top.limit(limit)
    # At most ``limit`` rows: numbering them in one task is cheap.
    ranked = top.withColumn("rank", (F.row_number().over(Window.orderBy(*order)) + F.lit(offset))
                            .cast("long"))
    if with_total:
        total = df.select(F.count(F.lit(1))).scalar()
        ranked = ranked.withColumn("total", total)
    return ranked


def page_meta(df: DataFrame, page: int = 1, limit: int = 20) -> DataFrame:
    """One row: the page, the limit, the total of matching rows and the number of pages."""
    check_page(page, limit)
    return df.agg(F.count(F.lit(1)).alias("total")).select(
        F.lit(page).alias("page"), F.lit(limit).alias("limit"), "total",
        F.ceil(F.col("total") / F.lit(limit)).cast("long").alias("pages"))


def rank_all(df: DataFrame, order: list[Column], key_cols: list[str],
             partitions: int | None = None) -> DataFrame:
    """Number every row of ``df`` by ``order`` (one-based ``rank``) without a single-task sort.

    ``key_cols`` name the columns ``order`` sorts on; ``order`` must be a total
    order (end it on a unique column).
    """
    return rank_within(df, [], order, partitions)


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column],
                partitions: int | None = None) -> DataFrame:
    """One-based ``rank`` of each row within its group by ``order``, for groups of any size.

    A window partitioned by the group would sort a whole group inside one task.
    Instead rows are range-partitioned on (group, order), so a large group is
    spread over several partitions, and numbered by their position inside each
    sorted partition; the rows of the same group in earlier partitions are
    added from a small per-(partition, group) count table. The numbered rows
    are checkpointed so the counts and the rows they are added to come from the
    same materialisation.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc_nulls_first() for c in group_cols] + list(order)
    numbered = (df.repartitionByRange(n, *keys)
                .sortWithinPartitions(*keys)
                .withColumn("_row", F.monotonically_increasing_id())
                .withColumn("_part", F.shiftright(F.col("_row"), 33))
                .withColumn("_local", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1)))
                .drop("_row")
                .checkpoint(eager=True))
    counts = (numbered.groupBy("_part", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    # One row per (partition, group): a group spans at most ``n`` rows here.
    w = Window.partitionBy(*group_cols).orderBy("_part") if group_cols else Window.orderBy("_part")
    offsets = counts.select("_part", *group_cols, "_first",
                            (F.sum("_n").over(w) - F.col("_n")).alias("_before"))
    join_keys = ["_part", *group_cols]
    return (numbered.join(offsets, [numbered[k].eqNullSafe(offsets[k]) for k in join_keys], "inner")
            .select(numbered["*"], offsets["_first"], offsets["_before"])
            .withColumn("rank", (F.col("_before") + F.col("_local") - F.col("_first") + F.lit(1))
                        .cast("long"))
            .drop("_part", "_local", "_first", "_before"))


def sort_dynamic_order(column: str, direction: str = "desc") -> list[Column]:
    """Caller-chosen order: ascending puts nulls last, descending nulls first; ties by id."""
    if direction not in ("asc", "desc"):
        raise ValueError("direction must be 'asc' or 'desc'")
    c = F.col(column)
    primary = c.asc_nulls_last() if direction == "asc" else c.desc_nulls_first()
    return [primary, F.col("id").asc()]
