
import os

import pytest
from pyspark.sql import functions as F

from estate_analytics.plans import deletes as D
from estate_analytics.session import shared_dir
from estate_analytics.sources.tables import load_tables


@pytest.fixture(scope="module")
def t(spark, sf_mid):
    return load_tables(spark, sf_mid)


def _ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "id string")


def test_delete_clusters(spark, t):
    empty = (t.clusters.join(t.units.select(F.col("cluster_id").alias("id")), "id", "left_anti")
             .first().id)
    full = t.units.first().cluster_id
    out_dir = shared_dir(spark, "test-del-clusters")
    got = {r.cluster_id: (r.outcome, r.units) for r in
           D.delete_clusters(t, _ids(spark, [empty, full, full, "nope"]), out_dir).collect()}
    n_full = t.units.where(F.col("cluster_id") == full).count()
    assert got == {empty: ("removed", 0), full: ("blocked", n_full), "nope": ("not_found", 0)}
    left = spark.read.parquet(f"{out_dir}/clusters.parquet")
    assert left.count() == t.clusters.count() - 1


def test_delete_users_restricts_buyers_and_clears_authors(spark, t):
    buyer = t.assignments.first().user_id
    author = (t.progress.where("created_by IS NOT NULL")
              .join(t.assignments.select(F.col("user_id").alias("created_by")), "created_by", "left_anti")
              .first().created_by)
    out_dir = shared_dir(spark, "test-del-users")
    got = {r.user_id: (r.outcome, r.cleared_refs) for r in
           D.delete_users(t, _ids(spark, [buyer, author, "nope"]), out_dir).collect()}
    assert got[buyer] == ("blocked", 0) and got["nope"] == ("not_found", 0)
    assert got[author][0] == "removed" and got[author][1] > 0
    for name in ("projects", "assignments", "payments", "progress", "media"):
        written = spark.read.parquet(f"{out_dir}/{name}.parquet")
        assert written.where(F.col("created_by") == author).count() == 0
        assert written.count() == t[name].count()
    assert spark.read.parquet(f"{out_dir}/users.parquet").where(F.col("id") == author).count() == 0


def test_delete_projects_cascade_keeps_sold_projects(spark, t):
    ids = [r.id for r in t.projects.collect()] + ["nope"]
    out_dir = shared_dir(spark, "test-del-projects")
    out = D.delete_projects_cascade(t, _ids(spark, ids), out_dir)
    blocked = {r.id for r in out.where("outcome = 'blocked'").collect()}
    sold_projects = {r.project_id for r in t.assignments.join(
        t.units.select(F.col("id").alias("unit_id"), "cluster_id"), "unit_id")
        .join(t.clusters.select(F.col("id").alias("cluster_id"), "project_id"), "cluster_id")
        .select("project_id").distinct().collect()}
    assert blocked == sold_projects
    # Nothing orphaned in the tables after the run (a table that lost nothing is not rewritten).
    def after(name):
        path = f"{out_dir}/{name}.parquet"
        return spark.read.parquet(path) if os.path.exists(path.split(":", 1)[-1]) else t[name]
    units = after("units")
    clusters = after("clusters")
    assert units.join(clusters.select(F.col("id").alias("cluster_id")), "cluster_id", "left_anti").count() == 0


def test_delete_progress_reports_refreshes_units(spark, tmp_path):
    # Made-up units, reports and files.
    units = spark.createDataFrame([("u1", 90), ("u2", 5)], "id string, progress_pct short")
    progress = spark.createDataFrame([("r1", "u1", 60), ("r2", "u1", 30), ("r3", "u2", 5)],
                                     "id string, unit_id string, progress_pct short")
    media = spark.createDataFrame([("m1", "u1", "r1"), ("m2", "u1", None), ("m3", "u2", "r3")],
                                  "id string, unit_id string, progress_id string")
    from estate_analytics.sources.tables import Tables
    tt = Tables(spark, str(tmp_path), overrides={"units": units, "progress": progress, "media": media})
    out_dir = str(tmp_path / "out")
    got = {r.unit_id: (r.removed, r.progress_pct, r.files_unlinked)
           for r in D.delete_progress_reports(tt, _ids(spark, ["r1", "r3", "zz"]), out_dir).collect()}
    assert got == {"u1": (1, 30, 1), "u2": (1, 0, 1)}
    m = {r.id: r.progress_id for r in spark.read.parquet(f"{out_dir}/media.parquet").collect()}
    assert m == {"m1": None, "m2": None, "m3": None}


def test_cascade_removes_unsold_project_and_unlinks_files(spark, tmp_path):
    from estate_analytics.sources.tables import Tables
    # Made-up hierarchy: p1 has a sold unit, p2 does not.
    projects = spark.createDataFrame([("p1",), ("p2",)], "id string")
    clusters = spark.createDataFrame([("c1", "p1"), ("c2", "p2")], "id string, project_id string")
    units = spark.createDataFrame([("u1", "c1"), ("u2", "c2"), ("u3", "c2")], "id string, cluster_id string")
    assignments = spark.createDataFrame([("a1", "u1")], "id string, unit_id string")
    progress = spark.createDataFrame([("r1", "u1"), ("r2", "u2")], "id string, unit_id string")
    media = spark.createDataFrame([("m1", "u2", "r2"), ("m2", "u1", "r2"), ("m3", "u1", "r1")],
                                  "id string, unit_id string, progress_id string")
    tt = Tables(spark, str(tmp_path), overrides={
        "projects": projects, "clusters": clusters, "units": units, "assignments": assignments,
        "progress": progress, "media": media})
    out_dir = str(tmp_path / "out")
    got = {(r.table_name, r.id): (r.root_project_id, r.outcome) for r in
           D.delete_projects_cascade(tt, _ids(spark, ["p1", "p2", "p2", "zz"]), out_dir).collect()}
    assert got == {("projects", "p1"): ("p1", "blocked"), ("projects", "p2"): ("p2", "removed"),
                   ("clusters", "c2"): ("p2", "removed"), ("units", "u2"): ("p2", "removed"),
                   ("units", "u3"): ("p2", "removed"), ("progress", "r2"): ("p2", "removed"),
                   ("media", "m1"): ("p2", "removed")}
    left = {name: {tuple(r) for r in spark.read.parquet(f"{out_dir}/{name}.parquet").collect()}
            for name in ("projects", "clusters", "units", "progress", "media")}
    assert left["projects"] == {("p1",)} and left["units"] == {("u1", "c1")}
    # m2 belonged to a sold unit but pointed at a removed report: it stays, unlinked.
    assert left["media"] == {("m2", "u1", None), ("m3", "u1", "r1")}
