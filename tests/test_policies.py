"""Row visibility and change authorization under the strict and legacy (as_coded) policies."""

import pytest
from pyspark.sql import functions as F

from estate_analytics.operators.authorize import authorize_changes
from estate_analytics.operators.scope import Principal
from estate_analytics.plans import listings as L
from estate_analytics.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, sf_mid):
    return load_tables(spark, sf_mid)


def _visible(t, who, policy):
    out = {}
    for r in L.visible_rows(t, who, policy).collect():
        out.setdefault(r.table_name, set()).add(r.id)
    return out


def test_customer_strict_sees_own_units_and_their_reports(t):
    buyer = t.assignments.where("status = 'active'").orderBy("id").first().user_id
    who = Principal("customer", None, buyer)
    strict, legacy = _visible(t, who, "strict"), _visible(t, who, "as_coded")
    owned = {r.unit_id for r in t.assignments.where((F.col("status") == "active")
                                                    & (F.col("user_id") == buyer)).collect()}
    assert strict.get("units", set()) == owned
    reports = {r.id for r in t.progress.where(F.col("unit_id").isin(list(owned))).collect()}
    assert strict.get("progress", set()) == reports
    assert legacy["units"] == {r.id for r in t.units.collect()}
    assert "projects" not in strict and "projects" not in legacy
    mine = {r.id for r in t.assignments.where(F.col("user_id") == buyer).collect()}
    assert strict["assignments"] == mine == legacy["assignments"]


def test_admin_strict_is_confined_to_company(t):
    admin = t.users.where("role = 'admin' AND company_id IS NOT NULL").orderBy("id").first()
    who = Principal("admin", admin.company_id, admin.id)
    strict, legacy = _visible(t, who, "strict"), _visible(t, who, "as_coded")
    own_projects = {r.id for r in t.projects.where(F.col("company_id") == admin.company_id).collect()}
    assert strict.get("projects", set()) == own_projects == legacy.get("projects", set())
    assert len(legacy["payments"]) == t.payments.select("id").distinct().count()
    assert strict.get("units", set()) <= legacy["units"]


def test_nobody_role_sees_nothing(t):
    assert L.visible_rows(t, Principal("guest"), "strict").count() == 0


def test_strict_refuses_cross_tenant_report_writes(spark, t):
    admin = t.users.where("role = 'admin' AND company_id IS NOT NULL").orderBy("id").first()
    foreign_unit = (t.units.join(t.clusters.select(F.col("id").alias("cluster_id"), "project_id"), "cluster_id")
                    .join(t.projects.select(F.col("id").alias("project_id"), "company_id"), "project_id")
                    .where(F.col("company_id") != admin.company_id).first().id)
    # A made-up report insert by an admin on another company's unit.
    body = f'{{"unit_id": "{foreign_unit}", "stage": "S", "progress_pct": 5, "reported_on": "2026-01-02"}}'
    cr = spark.createDataFrame([("x1", "b", 1, "progress", "insert", None, admin.id, body)],
                               "request_id string, batch_id string, seq long, entity string, op string, "
                               "target_id string, actor_id string, body string") \
        .withColumn("submitted_at", F.current_timestamp())
    tt = t.replace(change_requests=cr)
    strict = authorize_changes(tt, cr, "strict").first()
    legacy = authorize_changes(tt, cr, "as_coded").first()
    assert (strict.allowed, strict.reason) == (False, "tenant")
    assert legacy.allowed
