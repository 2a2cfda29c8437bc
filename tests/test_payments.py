import datetime as dt
from decimal import Decimal

import pytest

from estate_analytics.operators.admission import admit_payments
from estate_analytics.plans import payments as P
from estate_analytics.session import shared_dir
from estate_analytics.sources.tables import load_tables

from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_admission_matches_recursive_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same(P.payment_decisions(load_tables(spark, path)), P.ADMIT_PAYMENTS_SQL, path)


def test_record_payments_matches_sql_and_writes(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    out = shared_dir(spark, "test-record")
    assert_same(P.record_payments(t, out), P.RECORD_PAYMENTS_SQL, sf_mid)
    ledger = spark.read.parquet(f"{out}/ledger")
    new = spark.read.parquet(f"{out}/assignments")
    assert new.count() == t.assignments.count()
    # Paid never exceeds price after admission.
    assert new.where("paid_total > price").count() == 0
    assert ledger.groupBy("id").count().where("count > 1").count() == 0


def _feed(spark, amounts, price="100.00", seq_start=1):
    rows = [(f"p{i}", "c1", Decimal(a), dt.date(2026, 1, 1), seq_start + i)
            for i, a in enumerate(amounts)]
    pays = spark.createDataFrame(rows, "id string, assignment_id string, amount decimal(15,2), "
                                       "paid_on date, seq long")
    contracts = spark.createDataFrame([("c1", Decimal(price), Decimal("0"))],
                                      "id string, price decimal(15,2), paid_total decimal(15,2)")
    return pays, contracts


def test_fold_is_not_a_running_sum(spark):
    pays, contracts = _feed(spark, ["60", "50", "40"])
    got = {r.id: (r.admitted, r.reason, r.paid_after)
           for r in admit_payments(pays, contracts).collect()}
    assert got == {"p0": (True, "ok", Decimal("60.00")),
                   "p1": (False, "exceeds_price", Decimal("60.00")),
                   "p2": (True, "ok", Decimal("100.00"))}


def test_fold_copies_invalid_and_unknown(spark):
    pays, contracts = _feed(spark, ["10", "-5", "0", "95"])
    pays = pays.unionByName(pays.limit(1))  # a whole repeated row
    extra = spark.createDataFrame([("x", "nope", Decimal("1"), dt.date(2026, 1, 1), 9)],
                                  pays.schema)
    got = {r.id: (r.admitted, r.reason, r.paid_after)
           for r in admit_payments(pays.unionByName(extra), contracts).collect()}
    assert got["p0"] == (True, "ok", Decimal("10.00"))
    assert got["p1"] == (False, "invalid_amount", Decimal("10.00"))
    assert got["p2"] == (False, "invalid_amount", Decimal("10.00"))
    assert got["p3"] == (False, "exceeds_price", Decimal("10.00"))
    assert got["x"] == (False, "unknown_contract", None)
    assert len(got) == 5


def test_fold_does_not_depend_on_partitioning(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    base = sorted(tuple(r) for r in P.payment_decisions(t).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    try:
        other = sorted(tuple(r) for r in P.payment_decisions(t.replace(
            payments=t.payments.repartition(7))).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == other


def test_fold_carries_state_across_arrow_batches(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    base = sorted(tuple(r) for r in P.payment_decisions(t).collect())
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    try:
        small = sorted(tuple(r) for r in P.payment_decisions(t).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert base == small


def test_admitted_plus_rejected_cover_the_feed(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    totals = P.contract_totals(t, P.payment_decisions(t))
    counted = totals.agg({"admitted": "sum", "rejected": "sum"}).first()
    known = t.payments.dropDuplicates(["id"]).join(
        t.assignments.select(t.assignments.id.alias("assignment_id")), "assignment_id", "left_semi").count()
    assert counted[0] + counted[1] == known
