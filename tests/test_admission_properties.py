"""The admission fold against a plain Python fold on random feeds, including a hot contract."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from estate_analytics.operators.admission import admit_payments


def brute_force(payments, prices):
    out, paid = {}, {}
    seen = set()
    for pid, cid, amount, seq in sorted(payments, key=lambda p: (p[3], p[0])):
        if pid in seen:
            continue
        seen.add(pid)
        if cid not in prices:
            out[pid] = (False, "unknown_contract", None)
            continue
        so_far = paid.get(cid, Decimal("0"))
        if amount <= 0:
            out[pid] = (False, "invalid_amount", so_far)
        elif so_far + amount <= prices[cid]:
            paid[cid] = so_far + amount
            out[pid] = (True, "ok", paid[cid])
        else:
            out[pid] = (False, "exceeds_price", so_far)
    return out


amounts = st.integers(min_value=-5, max_value=60).map(lambda x: Decimal(x) + Decimal("0.25"))
feeds = st.lists(st.tuples(st.sampled_from(["hot", "hot", "hot", "c1", "c2", "ghost"]), amounts),
                 min_size=1, max_size=60)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feed=feeds, repeat=st.integers(min_value=0, max_value=3))
def test_fold_matches_python(spark, feed, repeat):
    prices = {"hot": Decimal("100.00"), "c1": Decimal("50.00"), "c2": Decimal("0.00")}
    rows = [(f"p{i}", cid, amt, 1000 - i if i % 2 else i) for i, (cid, amt) in enumerate(feed)]
    rows += rows[:repeat]  # whole repeated payments
    pays = spark.createDataFrame(
        [(p, c, a, dt.date(2026, 1, 1), s) for p, c, a, s in rows],
        "id string, assignment_id string, amount decimal(15,2), paid_on date, seq long").repartition(3)
    contracts = spark.createDataFrame([(k, v, Decimal("0")) for k, v in prices.items()],
                                      "id string, price decimal(15,2), paid_total decimal(15,2)")
    got = {r.id: (r.admitted, r.reason, r.paid_after) for r in admit_payments(pays, contracts).collect()}
    assert got == brute_force(rows, prices)
