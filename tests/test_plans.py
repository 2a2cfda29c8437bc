"""Physical-plan checks: filters reach the scan, pages are top-k, batch plans stay in the JVM."""

import datetime as dt

import pytest

from estate_analytics.operators.scope import GROUP
from estate_analytics.plans import audits, listings, rollups, views
from estate_analytics.sources.tables import load_tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def t(spark, sf_small):
    return load_tables(spark, sf_small)


def test_pages_are_top_k(t):
    for df in (listings.contract_search(t, GROUP, page=3), listings.user_directory(t, GROUP),
               listings.cluster_listing(t, GROUP), listings.progress_feed(t),
               listings.media_listing(t, GROUP)):
        assert "TakeOrderedAndProject" in _plan(df)


def test_scans_read_only_needed_columns(t):
    plan = _plan(rollups.unit_progress_capped(t))
    assert "ReadSchema: struct<unit_id:string,progress_pct:smallint>" in plan


@pytest.mark.parametrize("build", [views.contract_detail, views.progress_detail,
                                   audits.reference_checks, rollups.refresh_paid_totals,
                                   rollups.unit_progress_last_write, rollups.latest_report_per_unit])
def test_batch_plans_run_no_python(t, build):
    plan = _plan(build(t))
    assert not any(node in plan for node in PYTHON_NODES)


def test_latest_report_uses_aggregate_not_window(t):
    plan = _plan(rollups.latest_report_per_unit(t))
    assert "Window" not in plan
    # A partial aggregate runs before the shuffle (sort-based for struct orderings).
    assert "partial_min_by" in plan
