import datetime as dt

from pyspark.sql import functions as F

from estate_analytics.operators.changes import assign_row_ids
from estate_analytics.operators.authorize import authorize_changes
from estate_analytics.plans import apply as P
from estate_analytics.sources.tables import load_tables

CR = ("request_id string, batch_id string, seq long, entity string, op string, target_id string, "
      "actor_id string, body string")


def _with_requests(spark, t, rows):
    cr = spark.createDataFrame(rows, CR).withColumn("submitted_at", F.current_timestamp())
    return t.replace(change_requests=cr)


def test_authorization_rules(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    admin = t.users.where("role = 'admin' AND status = 'active' AND company_id IS NOT NULL").orderBy("id").first()
    sa = t.users.where("role = 'super_admin'").first()
    other_project = t.projects.where(F.col("company_id") != admin.company_id).first()
    own_project = t.projects.where(F.col("company_id") == admin.company_id).first()
    # Made-up requests against real rows.
    rows = [("a1", "b", 1, "projects", "delete", other_project.id, admin.id, None),
            ("a2", "b", 2, "projects", "patch", own_project.id if own_project else "x", admin.id, '{"name": "Abc"}'),
            ("a3", "b", 3, "projects", "insert", None, sa.id, '{"name": "Abc", "location": "Xyz"}'),
            ("a4", "b", 4, "users", "insert", None, None, '{"name": "Ab", "email": "a@b.co"}'),
            ("a5", "b", 5, "users", "insert", None, None, '{"name": "Ab", "email": "a@b.co", "role": "admin"}'),
            ("a6", "b", 6, "units", "delete", "x", admin.id, None)]
    tt = _with_requests(spark, t, rows)
    got = {r.request_id: r.reason for r in authorize_changes(tt, tt.change_requests).collect()}
    assert got["a1"] == "tenant" and got["a3"] == "role" and got["a4"] is None
    assert got["a5"] == "no_actor" and got["a6"] == "unsupported"
    if own_project:
        assert got["a2"] is None


def test_contract_patches_keep_price_above_paid(spark, sf_mid, tmp_path):
    t = load_tables(spark, sf_mid)
    sa = t.users.where("role = 'super_admin'").first().id
    paid = t.assignments.where("paid_total > 0").orderBy("id").first()
    active = t.assignments.where((F.col("status") == "active") & (F.col("id") != paid.id)).orderBy("id").first()
    # Made-up patches of real contracts.
    rows = [("p1", "b", 1, "assignments", "patch", paid.id, sa, f'{{"price": {float(paid.paid_total) - 1}}}'),
            ("p2", "b", 2, "assignments", "patch", active.id, sa, '{"mortgage_note": null}'),
            ("p3", "b", 3, "assignments", "patch", "missing", sa, '{"status": "inactive"}')]
    tt = _with_requests(spark, t, rows)
    out = {r.request_id: (r.applied, r.error) for r in
           P.apply_entity_changes(tt, "assignments", as_of=dt.datetime(2027, 1, 1),
                                  out_dir=str(tmp_path / "o")).collect()}
    assert out["p1"] == (False, "VALIDATION_ERROR")
    assert out["p2"] == (True, None)
    assert out["p3"] == (False, "NOT_FOUND")
    written = spark.read.parquet(str(tmp_path / "o" / "assignments.parquet"))
    assert written.where(F.col("id") == active.id).first().mortgage_note is None
    assert written.count() == t.assignments.count()
    assert written.where(F.col("id") == paid.id).first().price == paid.price


def test_change_set_keeps_constraints(spark, sf_mid, tmp_path):
    t = load_tables(spark, sf_mid)
    out = P.apply_change_set(t, as_of=dt.datetime(2027, 1, 1), out_dir=str(tmp_path / "cs"))
    n = t.change_requests.select("request_id").distinct().count()
    results = out.collect()
    assert len({r.request_id for r in results}) == len(results)
    assert {r.error for r in results} <= {None, "FORBIDDEN", "VALIDATION_ERROR", "NOT_FOUND", "CONFLICT"}
    new = load_tables(spark, str(tmp_path / "cs"))
    # Constraints that applied changes must keep.
    assert new.assignments.where("status = 'active'").groupBy("unit_id").count().where("count > 1").count() <= \
        t.assignments.where("status = 'active'").groupBy("unit_id").count().where("count > 1").count()
    assert new.assignments.where("paid_total > price").count() == t.assignments.where("paid_total > price").count()
    assert n == len(results)
    for name in ("companies", "units", "media"):
        added = {r.new_id for r in results if r.entity == name and r.op == "insert" and r.applied}
        assert added <= {r.id for r in new[name].select("id").collect()}


def test_a_valid_patch_survives_an_invalid_one(spark, sf_mid, tmp_path):
    t = load_tables(spark, sf_mid)
    sa = t.users.where("role = 'super_admin'").first().id
    paid = t.assignments.where("paid_total > 0").orderBy("id").first()
    # Made-up patches of one real contract.
    rows = [("q1", "b", 1, "assignments", "patch", paid.id, sa, '{"mortgage_note": "n"}'),
            ("q2", "b", 2, "assignments", "patch", paid.id, sa, f'{{"price": {float(paid.paid_total) - 1}}}')]
    tt = _with_requests(spark, t, rows)
    out = {r.request_id: r.applied for r in P.apply_entity_changes(tt, "assignments").collect()}
    assert out == {"q1": True, "q2": False}


def test_never_null_columns_stay_set(spark, sf_mid):
    """Made-up patches: a null name is refused, a null description clears the column."""
    t = load_tables(spark, sf_mid)
    admins = t.users.where("role = 'admin' AND status = 'active'").select("company_id", F.col("id").alias("admin"))
    row = t.projects.where("length(trim(name)) > 3").join(admins, "company_id").orderBy("id", "admin").first()
    admin = row.admin
    tt = _with_requests(spark, t, [
        ("null-name", "b1", 1, "projects", "patch", row.id, admin, '{"name": null, "status": null}'),
        ("null-text", "b2", 2, "projects", "patch", row.id, admin, '{"description": null}')])
    rows = P.apply_entity_changes(tt, "projects").collect()
    assert {r.request_id: r.error for r in rows} == {"null-name": "VALIDATION_ERROR", "null-text": None}


def test_new_ids_differ_for_requests_in_one_place(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    tt = _with_requests(spark, t, [(f"twin-{k}", "b1", 1, "projects", "insert", None, None, "{}") for k in range(2)])
    assert len({r.new_id for r in assign_row_ids(tt.change_requests).collect()}) == 2


def test_change_set_keeps_queue_order_and_later_patches(spark, sf_mid, tmp_path):
    """Made-up requests: a buyer deleted before and after the buyer's contract, and a patched unit."""
    t = load_tables(spark, sf_mid)
    sa = t.users.where("role = 'super_admin' AND status = 'active'").orderBy("id").first().id
    single = t.assignments.groupBy("user_id").agg(F.count("*").alias("n"), F.min("id").alias("contract")).where("n = 1")
    buyer = single.join(t.users.select(F.col("id").alias("user_id")), "user_id").orderBy("user_id").first()
    place = (t.units.alias("u").join(t.clusters.alias("c"), F.expr("c.id = u.cluster_id"))
             .join(t.projects.alias("p"), F.expr("p.id = c.project_id"))
             .join(t.users.alias("a"), F.expr("a.company_id = p.company_id AND a.role = 'admin'"))
             .selectExpr("u.id AS unit", "c.id AS cluster", "a.id AS admin").orderBy("unit", "admin").first())
    unit = '{"cluster_id": "%s", "unit_number": "%s", "land_area": 90, "building_area": %d}'
    rows = [("early", "b1", 1, "users", "delete", buyer.user_id, sa, None),
            ("contract", "b1", 2, "assignments", "delete", buyer.contract, sa, None),
            ("late", "b1", 3, "users", "delete", buyer.user_id, sa, None),
            ("report", "b1", 4, "progress", "insert", None, place.admin,
             '{"unit_id": "%s", "stage": "Roof", "progress_pct": 5, "reported_on": "2026-01-02"}' % place.unit),
            ("unit", "b1", 5, "units", "patch", place.unit, place.admin, '{"progress_pct": 77}'),
            ("new-1", "b2", 6, "units", "insert", None, place.admin, unit % (place.cluster, "made-up-1", 40)),
            ("bad-1", "b3", 7, "units", "insert", None, place.admin, unit % (place.cluster, "made-up-2", 40)),
            ("bad-2", "b3", 8, "units", "insert", None, place.admin, unit % (place.cluster, "made-up-3", -1)),
            ("none", "b4", 9, "units", "delete", place.unit, place.admin, None)]
    report = t.progress.where(F.col("unit_id") != place.unit).orderBy("id").first().id
    rows.append(("gone", "b5", 10, "progress", "delete", report, sa, None))
    out = P.apply_change_set(_with_requests(spark, t, rows), as_of=dt.datetime(2027, 1, 1), out_dir=str(tmp_path / "o"))
    got = {r.request_id: r.error for r in out.collect()}
    assert len(got) == len(rows) == out.count()
    assert {k: got[k] for k in ("early", "contract", "late")} == {"early": "CONFLICT", "contract": None, "late": None}
    assert (got["new-1"], got["bad-1"], got["bad-2"]) == (None, "VALIDATION_ERROR", "VALIDATION_ERROR")
    assert got["unit"] is None and got["none"] == "FORBIDDEN"
    new = load_tables(spark, str(tmp_path / "o"))
    assert new.units.where(F.col("id") == place.unit).first().progress_pct == 77
    assert [r.unit_number for r in new.units.where("unit_number LIKE 'made-up-%'").collect()] == ["made-up-1"]


def test_second_run_adds_no_row(spark, sf_mid, tmp_path):
    """A made-up project insert, applied again over the tables that the first run wrote."""
    t = load_tables(spark, sf_mid)
    admin = t.users.where("role = 'admin' AND status = 'active' AND company_id IS NOT NULL").orderBy("id").first().id
    tt = _with_requests(spark, t, [("again", "b1", 1, "projects", "insert", None, admin, 
                                 '{"name": "Made-up Park", "location": "Made-up Road"}')])
    first = P.apply_entity_changes(tt, "projects", out_dir=str(tmp_path / "one")).first()
    stored = spark.read.parquet(str(tmp_path / "one" / "projects.parquet"))
    second = P.apply_entity_changes(tt.replace(projects=stored), "projects", out_dir=str(tmp_path / "two")).first()
    assert first.applied and first == second
    assert spark.read.parquet(str(tmp_path / "two" / "projects.parquet")).count() == t.projects.count() + 1


def test_unit_patches_and_queued_payments(spark, sf_mid):
    """Made-up requests: a unit patch, a unit delete, which does not exist, and two payments."""
    t = load_tables(spark, sf_mid)
    root = t.users.where("role = 'super_admin'").first().id
    admins = t.users.where("role = 'admin' AND status = 'active'").select("company_id", F.col("id").alias("admin"))
    unit, admin = (t.units.select(F.col("id").alias("unit_id"), "cluster_id")
                   .join(t.clusters.select(F.col("id").alias("cluster_id"), "project_id"), "cluster_id")
                   .join(t.projects.select(F.col("id").alias("project_id"), "company_id"), "project_id")
                   .join(admins, "company_id").select("unit_id", "admin").first())
    deal = t.assignments.where("price > paid_total + 10").orderBy("id").first()
    tt = _with_requests(spark, t, [
        ("u1", "b1", 1, "units", "patch", unit, admin, '{"house_type": "made-up"}'),
        ("u2", "b1", 2, "units", "delete", unit, admin, None),
        ("p1", "b1", 3, "payments", "insert", None, root, f'{{"assignment_id": "{deal.id}", "amount": 5}}'),
        ("p2", "b1", 4, "payments", "insert", None, root,
         f'{{"assignment_id": "{deal.id}", "amount": {float(deal.price)}}}')])
    units = {r.request_id: r.applied for r in P.apply_entity_changes(tt, "units").collect()}
    payments = {r.request_id: r.applied for r in P.apply_entity_changes(tt, "payments").collect()}
    assert units == {"u1": True, "u2": False}
    assert payments == {"p1": True, "p2": False}


def test_stored_steps_join_large_tables_without_shuffling_them(spark):
    rows = spark.range(10_000_000)
    few = P._freeze(rows.where("id % 4000000 = 3"))
    kept = rows.join(few, "id", "left_anti")
    assert few.count() == 3
    assert "BroadcastHashJoin" in kept._jdf.queryExecution().executedPlan().toString()
