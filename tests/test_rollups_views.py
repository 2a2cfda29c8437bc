import pytest
from pyspark.sql import functions as F

from estate_analytics.plans import rollups, views
from estate_analytics.sources.tables import load_tables

from tests.oracle import assert_same

CASES = [
    (rollups.refresh_paid_totals, rollups.REFRESH_PAID_TOTALS_SQL),
    (rollups.unit_progress_capped, rollups.UNIT_PROGRESS_CAPPED_SQL),
    (rollups.unit_progress_last_write, rollups.UNIT_PROGRESS_LAST_WRITE_SQL),
    (rollups.latest_report_per_unit, rollups.LATEST_REPORT_PER_UNIT_SQL),
    (rollups.child_counts, rollups.CHILD_COUNTS_SQL),
    (rollups.stale_cache_audit, rollups.STALE_CACHE_AUDIT_SQL),
    (rollups.derive_build_status, rollups.DERIVE_BUILD_STATUS_SQL),
    (views.unit_detail, views.UNIT_DETAIL_VIEW_SQL),
    (views.contract_detail, views.CONTRACT_DETAIL_VIEW_SQL),
    (views.progress_detail, views.PROGRESS_DETAIL_VIEW_SQL),
    (views.media_detail, views.MEDIA_DETAIL_VIEW_SQL),
]


@pytest.mark.parametrize("build,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_matches_sql(spark, request, folder, build, sql):
    path = request.getfixturevalue(folder)
    assert_same(build(load_tables(spark, path)), sql, path)


def test_register_views_counts(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    out = views.view_row_counts(spark, views.register_views(t))
    assert_same(out, views.REGISTER_VIEWS_SQL, sf_mid)
    # The views accept SQL with bound parameters.
    n = spark.sql("SELECT count(*) FROM unit_detail WHERE progress_pct >= :p", args={"p": 50}).first()[0]
    assert n == views.unit_detail(t).where(F.col("progress_pct") >= 50).count()
