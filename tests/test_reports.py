"""Reports and account merging: SQL over the stored tables, and made-up edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from estate_analytics.plans import access_log, accounts, collections, site_stages, unit_files
from estate_analytics.session import shared_dir
from estate_analytics.sources.tables import load_tables

from tests.oracle import assert_same
from tests.test_ordered_changes import table

CASES = {
    "sales": (collections.monthly_sales_report_job, collections.MONTHLY_SALES_REPORT_SQL),
    "arrears": (collections.payment_arrears_job, collections.PAYMENT_ARREARS_SQL),
    "settlement": (collections.instalment_settlement_job, collections.INSTALMENT_SETTLEMENT_SQL),
    "stages": (site_stages.stage_normalization_job, site_stages.STAGE_NORMALIZATION_SQL),
    "durations": (site_stages.stage_durations_job, site_stages.STAGE_DURATIONS_SQL),
    "curve": (site_stages.project_progress_curve_job, site_stages.PROJECT_PROGRESS_CURVE_SQL),
    "foreign reads": (access_log.cross_tenant_reads_job, access_log.CROSS_TENANT_READS_SQL),
    "endpoints": (access_log.endpoint_health_job, access_log.ENDPOINT_HEALTH_SQL),
    "accounts": (accounts.merge_duplicate_accounts_job, accounts.MERGE_DUPLICATE_ACCOUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_report_matches_sql(spark, request, folder, name):
    path = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert assert_same(job(spark, path), sql, path)


def _contract(i, price, method="instalment", term=None, on=dt.date(2026, 1, 31)):
    return {"id": i, "user_id": "b", "unit_id": "u", "status": "active", "price": Decimal(price), "paid_total": Decimal(0),
            "payment_method": method, "term_months": term, "purchased_on": on}


def test_arrears_at_month_ends_and_last_instalment(spark, sf_small):
    t = load_tables(spark, sf_small).replace(
        assignments=table(spark, "assignments", [
            _contract("even", 100, term=3), _contract("tiny", 1, term=4), _contract("cash", 90, "cash"),
            _contract("later", 90, "cash", on=dt.date(2026, 5, 1)), _contract("none", 90), _contract("zero", 90, term=0),
            _contract("half", 15, "mortgage")]),
        payments=table(spark, "payments", [{"id": "p", "assignment_id": "even", "amount": Decimal(33), "seq": 1,
                                            "paid_on": dt.date(2026, 3, 1)}]))
    at = lambda day: {r.assignment_id: (r.due, r.arrears, r.overdue_since)
                      for r in collections.payment_arrears(t, day, Decimal("0.5")).collect()}
    february, april = dt.date(2026, 2, 28), dt.date(2026, 4, 30)
    assert at(dt.date(2026, 2, 27))["even"] == (0, 0, None)
    assert at(february)["even"] == (33, 33, february)
    assert at(dt.date(2026, 3, 30))["even"] == (33, 0, None)
    got = at(april)
    assert got["even"] == (100, 67, dt.date(2026, 3, 31))
    assert got["tiny"] == (0, 0, None) and at(dt.date(2026, 5, 31))["tiny"] == (1, 1, dt.date(2026, 5, 31))
    assert got["cash"] == (90, 90, dt.date(2026, 1, 31)) and got["later"] == (0, 0, None)
    assert got["none"] == got["zero"] == (None, None, None) and got["half"] == (8, 8, dt.date(2026, 1, 31))


def test_stages_fold_and_end_at_a_later_day(spark, sf_small):
    written = [" ROOF ", "Roof – tahap 5", "roof-tahap12", "Roof  —  Tahap 1", "roof tahap 5", "Roof - tahap", "Dach é"]
    folded = spark.createDataFrame([(s,) for s in written], "s string").select(site_stages.fold_stage(F.col("s"))).collect()
    assert [r[0] for r in folded] == ["roof"] * 4 + ["roof tahap 5", "roof - tahap", "dach é"]
    day = lambda n: dt.date(2026, 1, n)
    reports = [("u1", "Walls", day(1)), ("u1", "Roof", day(1)), ("u1", "walls ", day(9)), ("u1", "Paint", day(5)),
               ("u2", "Walls", day(1)), ("u2", "Paint", day(4)), ("u3", "Walls", day(2)), ("u4", "Walls", day(1))]
    t = load_tables(spark, sf_small).replace(
        projects=table(spark, "projects", [{"id": "p", "company_id": "c"}]), clusters=table(spark, "clusters", [{"id": "k", "project_id": "p"}]),
        units=table(spark, "units", [{"id": u, "cluster_id": "k"} for u in ("u1", "u2", "u3")]),
        progress=table(spark, "progress", [{"id": str(k), "unit_id": u, "stage": s, "reported_on": d}
                                           for k, (u, s, d) in enumerate(reports)]))
    got = {r.stage: (r.units, r.median_days, r.longest_days) for r in site_stages.stage_durations(t).collect()}
    assert got == {"walls": (2, 3.5, 4), "roof": (1, 4.0, 4)}


def test_ids_are_taken_from_paths(spark, sf_small):
    """Made-up log lines: only exact paths and parameters name a record."""
    paths = ["/api/assignments/a/payments", "/api/assignments/a/payments?page=2", "/api/assignments/a", "/api/assignments/a/payments/1",
             "/api/progress?unit_id=u", "/api/progress?page=1&unit_id=u&x=1", "/api/progress?old_unit_id=u", "/api/progress/u?unit_id=u"]
    lines = [{"request_id": str(k), "user_id": who, "path": p, "method": "GET", "status": 200, "ts": dt.datetime(2026, 1, 1)}
             for n, who in enumerate(("buyer", "other", "admin")) for k, p in enumerate(paths, 100 * n)]
    t = load_tables(spark, sf_small).replace(
        projects=table(spark, "projects", [{"id": "p", "company_id": "c"}]), clusters=table(spark, "clusters", [{"id": "k", "project_id": "p"}]),
        units=table(spark, "units", [{"id": "u", "cluster_id": "k"}]), api_requests=table(spark, "api_requests", lines),
        assignments=table(spark, "assignments", [{"id": "a", "unit_id": "u", "user_id": "buyer", "status": "inactive"}]),
        users=table(spark, "users", [{"id": u, "role": r} for u, r in (("buyer", "customer"), ("other", "customer"), ("admin", "admin"))]))
    got = {r.user_id: (r.reads, r.records) for r in access_log.cross_tenant_reads(t).collect()}
    # The buyer's contract is no longer active, so only reads of its payments remain theirs.
    assert got == {"buyer": (2, 1), "other": (4, 2), "admin": (4, 2)}


def test_merged_accounts_keep_every_contract(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    out = shared_dir(spark, "merged")
    merged = accounts.merge_duplicate_accounts(t, out).collect()
    assert merged
    new = t.replace(**{n: spark.read.parquet(f"{out}/{n}.parquet") for n in ("users", "assignments", "projects", "payments",
                                                                            "progress", "media")})
    assert new.users.count() == t.users.count() - len(merged)
    assert all(new[n].count() == t[n].count() for n in ("assignments", "payments", "progress", "media", "projects"))
    gone = {r.user_id for r in merged}
    assert not new.assignments.where(F.col("user_id").isin(*gone) | F.col("created_by").isin(*gone)).count()
    assert accounts.merge_duplicate_accounts(new).collect() == []


def test_unit_files_name_faulty_fields(spark):
    """Made-up files: a broken one, text after the array, and elements of the wrong kind."""
    good = '{"cluster_id": "c", "unit_number": "1", "land_area": 45.005, "building_area": 36, "x": 1}'
    files = {"good": f'[{good},\nnull, 5, {{"house_type": null, "land_area": "45.5", "building_area": 1e12, "unit_number": 7}}]',
             "broken": f"[{good}, {{]", "after": f"[{good}] x", "two": f"[{good}], [{good}]", "empty": "[]"}
    folder, aside = shared_dir(spark, "files"), shared_dir(spark, "aside")
    spark.createDataFrame(list(files.items()), "batch_id string, value string").write.partitionBy("batch_id").text(folder)
    got = {(r.batch_id, r.position): tuple(r)[2:] for r in unit_files.import_unit_files(spark, folder, aside).collect()}
    missing = ["building_area", "cluster_id", "land_area", "unit_number"]
    assert got == {("good", 1): ("c", "1", None, Decimal("45.01"), Decimal(36), []),
                   ("good", 2): (None,) * 5 + (missing,), ("good", 3): (None,) * 5 + (missing,),
                   ("good", 4): (None,) * 5 + (sorted([*missing, "house_type"]),)}
    assert {r.batch_id for r in spark.read.parquet(aside).collect()} == {"broken", "after", "two"}
