"""Ranks over whole results and within groups, checked against a plain Python sort."""

import random

from pyspark.sql import functions as F

from estate_analytics.operators.paging import page_rows, rank_within


def _rows(n=400, seed=7):
    """Made-up rows for the test."""
    rnd = random.Random(seed)
    # One hot group holds most rows; a few small groups and a null group.
    groups = ["hot"] * 6 + ["a", "b", None]
    return [(f"id{i:04d}", rnd.choice(groups), rnd.randint(0, 20)) for i in range(n)]


def test_rank_within_spreads_a_hot_group(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, g string, v int")
    got = {r.id: r.rank for r in rank_within(df, ["g"], [F.col("v").desc(), F.col("id").asc()],
                                             partitions=5).collect()}
    want = {}
    for g in {r[1] for r in rows}:
        members = sorted((r for r in rows if r[1] == g), key=lambda r: (-r[2], r[0]))
        want.update({r[0]: i + 1 for i, r in enumerate(members)})
    assert got == want


def test_rank_without_groups_is_global(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, g string, v int")
    got = {r.id: r.rank for r in rank_within(df, [], [F.col("v").asc(), F.col("id").asc()],
                                             partitions=3).collect()}
    want = {r[0]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (r[2], r[0])))}
    assert got == want


def test_page_rows_ranks_and_total(spark):
    rows = _rows(50)
    df = spark.createDataFrame(rows, "id string, g string, v int")
    order = [F.col("v").desc(), F.col("id").asc()]
    page = page_rows(df, order, page=3, limit=7).orderBy("rank").collect()
    want = sorted(rows, key=lambda r: (-r[2], r[0]))[14:21]
    assert [r.id for r in page] == [r[0] for r in want]
    assert [r.rank for r in page] == list(range(15, 22))
    assert {r.total for r in page} == {50}
