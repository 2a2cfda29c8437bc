"""Comparing a Spark result with the same question asked of DuckDB in SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(sql: str, data_dir: str):
    """Run ``sql`` in DuckDB with every table of ``data_dir`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize() if v == v else v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, bool):
        return v
    if hasattr(v, "asDict"):
        # A nested struct compares by field name, as DuckDB returns structs as dicts.
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def spark_rows(df):
    return df.columns, [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same(df, sql: str, data_dir: str, ordered: bool = False) -> int:
    """The Spark DataFrame and the DuckDB query give the same rows (as a multiset)."""
    scols, srows = spark_rows(df)
    dcols, drows = duck(sql, data_dir)
    assert scols == dcols, (scols, dcols)
    drows = [tuple(norm(x) for x in r) for r in drows]
    key = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)
    if not ordered:
        srows, drows = sorted(srows, key=key), sorted(drows, key=key)
    if srows != drows:
        extra = [r for r in srows if r not in drows][:5]
        missing = [r for r in drows if r not in srows][:5]
        raise AssertionError(f"{len(srows)} vs {len(drows)} rows; only in Spark: {extra}; "
                             f"only in SQL: {missing}")
    return len(srows)
