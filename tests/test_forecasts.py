"""Forecasts: accuracy on what the tables tell later, and what an estimate may not depend on."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from statistics import mean, median

from pyspark.sql import functions as F

from estate_analytics.plans import forecasts
from estate_analytics.sources.tables import load_tables

from tests.test_ordered_changes import table

DAY = dt.timedelta(days=1)


def test_handovers_are_forecast_within_two_weeks(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    got = {r.unit_id: r for r in forecasts.handover_forecast(t).collect()}
    known = t.replace(progress=t.progress.where(F.col("reported_on") <= F.lit(forecasts.AS_OF)))
    assert got == {r.unit_id: r for r in forecasts.handover_forecast(known).collect()}
    assert all(r.expected_on > forecasts.AS_OF for r in got.values())
    reports, handed = {}, {}
    for r in t.progress.collect():
        if r.reported_on <= forecasts.AS_OF:
            reports[r.unit_id] = max(r.reported_on, reports.get(r.unit_id, r.reported_on))
        if " ".join(r.stage.lower().split()).startswith("handover check"):
            handed[r.unit_id] = min(r.reported_on, handed.get(r.unit_id, r.reported_on))
    units = {r.id for r in t.units.collect()}
    open_units = {u: d for u, d in reports.items() if u in units and handed.get(u, dt.date.max) > forecasts.AS_OF}
    assert {u: r.last_report_on for u, r in got.items()} == open_units
    errors = [abs((r.expected_on - handed[u]).days) for u, r in got.items() if u in handed]
    assert errors and mean(errors) <= 14


def test_late_stopped_and_unknown_stages(spark, sf_small):
    as_of = dt.date(2026, 6, 30)
    ago = lambda n: as_of - n * DAY
    reports = [("done", "Walls", ago(130)), ("done", "Roof", ago(100)), ("done", " HANDOVER  check 1", ago(80)),
               ("slow", "Roof", ago(100)), ("slow", "handover check", ago(60)), ("early", "ROOF", ago(10)), ("late", "Roof", ago(35)),
               ("stopped", "Roof", ago(300)), ("odd", "Garden", ago(5)), ("future", "Walls", as_of + DAY),
               ("gone", "Roof", ago(1)), ("early", "Handover check", as_of + 9 * DAY)]
    t = load_tables(spark, sf_small).replace(
        units=table(spark, "units", [{"id": u} for u in ("done", "slow", "early", "late", "stopped", "odd", "future", "silent")]),
        progress=table(spark, "progress", [{"id": str(k), "unit_id": u, "stage": s, "reported_on": d}
                                           for k, (u, s, d) in enumerate(reports)]))
    forecast = lambda t: {r.unit_id: r.expected_on and (r.expected_on - as_of).days
                          for r in forecasts.handover_forecast(t, as_of).collect()}
    # From the roof, finished units took 20 and 40 days; from their first report 50 and 40.
    assert forecast(t) == {"early": 20, "late": 1, "stopped": 30, "odd": 40}
    nothing_done = t.replace(progress=t.progress.where("unit_id not in ('done', 'slow')"))
    assert set(forecast(nothing_done).values()) == {None}
    assert forecast(t.replace(progress=t.progress.limit(0))) == {}


def test_prices_are_closer_than_the_median(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    rows = forecasts.unit_price_estimates(t).collect()
    estimate = {r.unit_id: r.estimated_price for r in rows}
    assert len(rows) == t.units.count() and all(e > 0 for e in estimate.values())
    sales = [r for r in t.assignments.collect() if r.price > 0 and r.unit_id in estimate]
    middle = median(r.price for r in sales)
    assert mean(abs(r.price - estimate[r.unit_id]) for r in sales) <= mean(abs(r.price - middle) for r in sales) / 2
    last = {r.unit_id: r.price for r in sorted(sales, key=lambda r: (r.purchased_on, r.id))}
    assert {r.unit_id: r.sold_price for r in rows if r.sold_price is not None} == last


def test_own_sales_leave_no_trace(spark, sf_small):
    units = [("a", "36/72", 36), ("b", " 36/72", 36), ("c", None, 36), ("d", "", None), ("e", "Shop", 180), ("f", "Shop", None)]
    day = dt.date(2026, 1, 1)
    sales = [("1", "a", 100, day), ("2", "a", 300, day), ("3", "b", 200, day), ("4", "e", 900, day), ("5", "e", 0, day + DAY),
             ("6", "missing", 5, day)]
    tables = load_tables(spark, sf_small).replace(
        units=table(spark, "units", [{"id": u, "house_type": k, "building_area": a and Decimal(a)} for u, k, a in units]))

    def prices(sales):
        t = tables.replace(assignments=table(spark, "assignments", [
            {"id": i, "unit_id": u, "price": Decimal(p), "purchased_on": d} for i, u, p, d in sales]))
        return {r.unit_id: (r.estimated_price, r.sold_price) for r in forecasts.unit_price_estimates(t).collect()}

    got = prices(sales)
    assert [round(got[u][0]) for u in "abcdef"] == [200, 173, 182, 271, 182, 900]
    assert [got[u][1] for u in "abcdef"] == [300, 200, None, None, 900, None]
    for unit in "abe":
        assert prices([s for s in sales if s[1] != unit])[unit] == (got[unit][0], None)
        assert prices([(i, u, 7 if u == unit else p, d) for i, u, p, d in sales])[unit][0] == got[unit][0]
    only = prices([("1", "a", 100, day)])
    assert only["a"] == (None, 100) and all(only[u][0] == 100 for u in "bcdef")
    assert set(prices([]).values()) == {(None, None)}
