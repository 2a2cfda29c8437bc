from decimal import Decimal

import pytest

from estate_analytics.plans import expand as X
from estate_analytics.sources.tables import load_tables

from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_expansions_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    t = load_tables(spark, path)
    assert_same(X.expand_payment_plan(t.assignments), X.EXPAND_PAYMENT_PLAN_SQL, path)
    assert_same(X.expand_milestones(t.units, X.REPORTED_STAGES), X.EXPAND_MILESTONES_SQL, path)
    assert_same(X.expand_unit_plan(t.clusters, X.PLANNED_TYPES), X.EXPAND_UNIT_PLAN_SQL, path)


def test_instalments_have_no_remainder_correction(spark):
    rows = [("a", Decimal("350000000"), "instalment", 24), ("b", Decimal("350000000"), "mortgage", 180),
            ("c", Decimal("0"), "cash", None), ("d", Decimal("10"), "instalment", 2),
            ("e", Decimal("10"), "instalment", None)]
    df = spark.createDataFrame(rows, "id string, price decimal(15,2), payment_method string, "
                                     "term_months int")
    out = X.expand_payment_plan(df).collect()
    a = [r for r in out if r.assignment_id == "a"]
    assert len(a) == 8 and {r.amount for r in a} == {Decimal("14583333.00")}
    assert a[0].note.startswith("Instalment ") and a[0].note.endswith(" of 24")
    b = [r for r in out if r.assignment_id == "b"]
    assert [(r.n, r.amount, r.note) for r in b] == [(1, Decimal("70000000.00"), "Down payment")]
    assert {r.assignment_id for r in out} == {"a", "b"}


# Made up: seven stages in steps of ten percent, and the rest.
STAGES = [(f"stage {k}", 10 * k) for k in range(1, 7)] + [("done", 100)]


def test_milestones_below_first_stage_yield_nothing(spark):
    df = spark.createDataFrame([("u1", 9), ("u2", 45), ("u3", 100)], "id string, progress_pct short")
    got = {}
    for r in X.expand_milestones(df, STAGES).collect():
        got.setdefault(r.unit_id, []).append(r.stage_no)
    assert got == {"u2": [1, 2, 3, 4], "u3": list(range(1, 8))}
