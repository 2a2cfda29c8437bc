import pytest

from estate_analytics.plans import audits as A
from estate_analytics.sources.tables import load_tables

from tests.oracle import assert_same

CASES = [
    (A.domain_checks, A.DOMAIN_CHECKS_SQL),
    (A.range_checks, A.RANGE_CHECKS_SQL),
    (A.reference_checks, A.REFERENCE_CHECKS_SQL),
    (A.uniqueness_checks, A.UNIQUENESS_CHECKS_SQL),
    (lambda t: A.single_active_owner(t.assignments), A.SINGLE_ACTIVE_OWNER_SQL),
    (A.tenant_isolation_audit, A.TENANT_ISOLATION_AUDIT_SQL),
]
NAMES = ["domain", "range", "reference", "uniqueness", "single_active_owner", "tenant_isolation"]


@pytest.mark.parametrize("build,sql", CASES, ids=NAMES)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_audit_matches_sql(spark, request, folder, build, sql):
    path = request.getfixturevalue(folder)
    assert_same(build(load_tables(spark, path)), sql, path)


def test_single_active_owner_keeps_earliest(spark):
    # Made-up contracts: two active on u1 (seq 5 and 3) and one inactive.
    rows = [("a", "u1", "active", 5), ("b", "u1", "active", 3), ("c", "u1", "inactive", 1),
            ("d", "u2", "active", 1)]
    df = spark.createDataFrame(rows, "id string, unit_id string, status string, seq long")
    out = A.single_active_owner(df).collect()
    assert [(r.unit_id, r.active_contracts, r.keeper_id) for r in out] == [("u1", 2, "b")]
