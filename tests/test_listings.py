import pytest
from pyspark.sql import functions as F

from estate_analytics.operators.scope import GROUP, Principal
from estate_analytics.plans import listings as L
from estate_analytics.sources.tables import load_tables

from tests.oracle import assert_same

CASES = [
    (lambda t: L.list_companies(t, GROUP), L.LIST_COMPANIES_SQL, True),
    (lambda t: L.user_directory(t, GROUP), L.USER_DIRECTORY_SQL, True),
    (lambda t: L.project_listing(t, GROUP), L.PROJECT_LISTING_SQL, False),
    (lambda t: L.cluster_listing(t, GROUP), L.CLUSTER_LISTING_SQL, False),
    (lambda t: L.unit_listing(t, GROUP), L.UNIT_LISTING_SQL, False),
    (lambda t: L.contract_search(t, GROUP), L.CONTRACT_SEARCH_SQL, False),
    (lambda t: L.sorted_contracts(t), L.SORTED_CONTRACTS_SQL, False),
    (lambda t: L.progress_feed(t), L.PROGRESS_FEED_SQL, True),
    (lambda t: L.media_listing(t, GROUP), L.MEDIA_LISTING_SQL, True),
    (lambda t: L.unit_summary(t), L.UNIT_SUMMARY_SQL, False),
    (lambda t: L.reports_in_date_range(t), L.REPORTS_IN_DATE_RANGE_SQL, False),
    (lambda t: L.visible_rows(t, GROUP), L.VISIBLE_ROWS_SQL, False),
]
NAMES = ["list_companies", "user_directory", "project_listing", "cluster_listing", "unit_listing",
         "contract_search", "sorted_contracts", "progress_feed", "media_listing", "unit_summary",
         "reports_in_date_range", "visible_rows"]


@pytest.mark.parametrize("build,sql,ordered", CASES, ids=NAMES)
@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_group_listing_matches_sql(spark, request, folder, build, sql, ordered):
    path = request.getfixturevalue(folder)
    assert_same(build(load_tables(spark, path)), sql, path, ordered=ordered)


@pytest.fixture(scope="module")
def t(spark, sf_mid):
    return load_tables(spark, sf_mid)


def _an_admin(t):
    row = t.users.where("role = 'admin' AND company_id IS NOT NULL").orderBy("id").first()
    return Principal("admin", row.company_id, row.id)


def test_admin_directory_sees_customers_and_own_company(t):
    who = _an_admin(t)
    out = L.user_directory(t, who, limit=100000)
    expected = t.users.where((F.col("role") == "customer") | (F.col("company_id") == who.company_id))
    assert out.count() == expected.count()
    assert out.select("total").distinct().count() == 1


def test_search_wildcards_and_literal(spark):
    # Made-up users for the test.
    rows = [("u1", None, "A-1 House", "x@y.example", None, "customer", "active"),
            ("u2", None, "a_1 flat", "q@y.example", None, "customer", "active"),
            ("u3", None, "B 2", "a1@y.example", None, "customer", "active")]
    users = spark.createDataFrame(rows, "id string, company_id string, name string, email string, "
                                        "phone string, role string, status string") \
        .withColumn("created_at", F.current_timestamp()).withColumn("updated_at", F.current_timestamp()) \
        .withColumn("seq", F.lit(1).cast("long"))
    from estate_analytics.sources.tables import Tables
    tt = Tables(spark, "/nonexistent", overrides={"users": users})
    wild = {r.id for r in L.user_directory(tt, GROUP, search="a_1").collect()}
    lit = {r.id for r in L.user_directory(tt, GROUP, search="a_1", literal=True).collect()}
    assert wild == {"u1", "u2"}
    assert lit == {"u2"}
    assert L.user_directory(tt, GROUP, page=5, limit=1).count() == 0


def test_page_past_end_is_empty(t):
    assert L.contract_search(t, GROUP, page=10**6).count() == 0


def test_customer_contracts_only_own(t):
    buyer = t.assignments.orderBy("id").first().user_id
    who = Principal("customer", None, buyer)
    out = L.contract_search(t, who, user_id="someone-else", limit=10**6)
    assert {r.user_id for r in out.collect()} == {buyer}


def test_unit_listing_policies(t):
    buyer = t.assignments.where("status = 'active'").orderBy("id").first().user_id
    who = Principal("customer", None, buyer)
    strict = L.unit_listing(t, who)
    as_coded = L.unit_listing(t, who, policy="as_coded")
    owned = t.assignments.where((F.col("status") == "active") & (F.col("user_id") == buyer))
    assert strict.count() == owned.select("unit_id").distinct().count()
    assert as_coded.count() == L.unit_listing(t, GROUP).count()


def test_rank_all_is_a_permutation(t):
    out = L.sorted_contracts(t, "price", "asc")
    n = t.assignments.count()
    ranks = sorted(r.rank for r in out.select("rank").collect())
    assert ranks == list(range(1, n + 1))
    prices = [r.price for r in out.orderBy("rank").collect()]
    non_null = [p for p in prices if p is not None]
    assert non_null == sorted(non_null)
