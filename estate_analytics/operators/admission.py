"""Payment admission: a fold per contract, not a running sum.

In write order, a payment is admitted when the amount already admitted plus its
own stays within the contract's price; otherwise it is rejected and the amount
admitted stays as it was, so a later, smaller payment may still pass. With a
price of 100, payments of 60, 50 and 40 admit the first and the third.

Payments are decided in two stages:

* A contract whose valid payments together fit its price admits them all, so
  only their running sum is needed. Rows are range-partitioned by contract and
  order, which spreads a contract with very many payments over several tasks;
  each adds up its part, and the parts before it are added from one small row
  per task and contract.
* Where a price is passed, each decision depends on every earlier one. These
  contracts are folded in order: hash-partitioned by contract, sorted by Spark's
  spilling sorter, and read as Arrow batches that carry the open contract's
  amount along, so no contract is ever gathered in memory.

Money travels as integer cents, which keeps the arithmetic exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.operators.rollups import distinct_payments
from estate_analytics.session import ensure_checkpoint_dir

MONEY = T.DecimalType(15, 2)
OK, EXCEEDS, INVALID, UNKNOWN = "ok", "exceeds_price", "invalid_amount", "unknown_contract"

_FOLD_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("assignment_id", T.StringType()),
    T.StructField("amount_cents", T.LongType()),
    T.StructField("admitted", T.BooleanType()),
    T.StructField("reason", T.StringType()),
    T.StructField("paid_after_cents", T.LongType()),
    T.StructField("part", T.IntegerType()),
])


def to_cents(c: F.Column) -> F.Column:
    return (c * F.lit(100)).cast(T.LongType())


def from_cents(c: F.Column) -> F.Column:
    return (c.cast(T.DecimalType(20, 0)) / F.lit(100)).cast(MONEY)


def _fold_batch(pdf: pd.DataFrame, carry: dict) -> pd.DataFrame:
    """Decide one sorted batch; ``carry`` holds the open contract, its admitted
    cents and the last payment id seen."""
    ids = pdf["id"].to_numpy()
    # Whole copies of a payment share (contract, seq, id), so they sort next to
    # each other: keep the first of each run, also across batch boundaries.
    repeat = np.r_[ids[0] == carry["id"], ids[1:] == ids[:-1]]
    carry["id"] = ids[-1]
    pdf = pdf[~repeat]
    if not len(pdf):
        return pdf.iloc[:0][["id", "assignment_id"]].assign(
            amount_cents=np.int64(0), admitted=False, reason="", paid_after_cents=np.int64(0))
    keys = pdf["assignment_id"].to_numpy()
    amount = pdf["amount_cents"].to_numpy(dtype=np.int64)
    price = pdf["price_cents"].to_numpy(dtype=np.int64)
    n = len(pdf)
    admitted = np.zeros(n, dtype=bool)
    reason = np.empty(n, dtype=object)
    paid_after = np.zeros(n, dtype=np.int64)
    valid = amount > 0
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    ends = np.r_[starts[1:], n]
    for s, e in zip(starts, ends):
        key = keys[s]
        base = carry["paid"] if carry["key"] == key else 0
        v = valid[s:e]
        step = np.where(v, amount[s:e], 0)
        running = base + np.cumsum(step)
        if running[-1] <= price[s]:
            admitted[s:e] = v
            paid_after[s:e] = running
            paid = int(running[-1])
        else:
            paid = base
            for i in range(s, e):
                if valid[i] and paid + amount[i] <= price[i]:
                    paid += int(amount[i])
                    admitted[i] = True
                paid_after[i] = paid
        reason[s:e] = np.where(~v, INVALID, np.where(admitted[s:e], OK, EXCEEDS))
        carry["key"], carry["paid"] = key, paid
    return pd.DataFrame({"id": pdf["id"].to_numpy(), "assignment_id": keys,
                         "amount_cents": amount, "admitted": admitted, "reason": reason,
                         "paid_after_cents": paid_after})


def _fold_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    carry, part = {"key": None, "paid": 0, "id": None}, TaskContext.get().partitionId()
    for pdf in batches:
        if len(pdf):
            yield _fold_batch(pdf, carry).assign(part=np.int32(part))


def decide_in_order(known: DataFrame, order: tuple[str, ...] = ("seq", "id")) -> DataFrame:
    """Admission of payments with ``id``, ``assignment_id``, ``amount_cents``, ``price_cents`` and ``order``.

    Rows equal in id are copies and must be equal in ``order``, which ends on the id.
    ``part`` names the task that decided a row.
    """
    ensure_checkpoint_dir(known.sparkSession)
    n = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["assignment_id", *order]
    totals = known.groupBy("assignment_id").agg(F.sum(F.greatest("amount_cents", F.lit(0))).alias("asked"))
    rows = known.join(totals, "assignment_id").select(*keys, "amount_cents", "price_cents",
                                                      (F.col("asked") <= F.col("price_cents")).alias("fits"))
    spread = (rows.where("fits").repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .mapInPandas(_fold_partition, _FOLD_SCHEMA).checkpoint())
    parts = spread.groupBy("assignment_id", "part").agg(F.max("paid_after_cents").alias("sum"))
    before = F.sum("sum").over(Window.partitionBy("assignment_id").orderBy("part")) - F.col("sum")
    settled = (spread.join(parts.select("assignment_id", "part", before.alias("before")), ["assignment_id", "part"])
               .withColumn("paid_after_cents", F.col("paid_after_cents") + F.col("before"))
               .select(*_FOLD_SCHEMA.names))
    folded = (rows.where("not fits").repartition(n, "assignment_id").sortWithinPartitions(*keys)
              .mapInPandas(_fold_partition, _FOLD_SCHEMA))
    return settled.unionByName(folded)


def admit_payments(payments: DataFrame, assignments: DataFrame,
                   start_from_stored: bool = False) -> DataFrame:
    """Decide every distinct payment: admitted or not, why, and the contract's
    admitted amount after the decision.

    ``reason`` is ``unknown_contract`` when the contract does not exist (then
    ``paid_after`` is null), ``invalid_amount`` for an amount not above 0,
    otherwise ``ok`` or ``exceeds_price``. The fold starts from 0, or from the
    stored ``paid_total`` with ``start_from_stored``.
    """
    pays = payments.select("id", "assignment_id", "amount", "seq")
    contracts = assignments.select(
        F.col("id").alias("assignment_id"),
        to_cents(F.col("price") - (F.col("paid_total") if start_from_stored else F.lit(0)))
        .alias("price_cents"))
    known = pays.join(contracts, "assignment_id", "inner")
    folded = decide_in_order(known.select("id", "assignment_id", "seq", "price_cents",
                                          to_cents(F.col("amount")).alias("amount_cents")))
    if start_from_stored:
        stored = assignments.select(F.col("id").alias("assignment_id"),
                                    to_cents(F.col("paid_total")).alias("stored_cents"))
        folded = (folded.join(stored, "assignment_id", "inner")
                  .withColumn("paid_after_cents", F.col("paid_after_cents") + F.col("stored_cents"))
                  .drop("stored_cents"))
    decided = folded.select("id", "assignment_id", from_cents(F.col("amount_cents")).alias("amount"),
                            "admitted", "reason",
                            from_cents(F.col("paid_after_cents")).alias("paid_after"))
    unknown = (distinct_payments(pays.join(contracts, "assignment_id", "left_anti"))
               .select("id", "assignment_id", "amount", F.lit(False).alias("admitted"),
                       F.lit(UNKNOWN).alias("reason"), F.lit(None).cast(MONEY).alias("paid_after")))
    return decided.unionByName(unknown)
