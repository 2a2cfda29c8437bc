"""Deletes with referential actions: restrict, cascade and set-null.

Requested keys arrive as a DataFrame. Every decision is a semi or anti join
against the key sets, carried down the chain project - cluster - unit -
report/file. Blocked roots are found before anything is removed, so a
restricted child keeps its whole subtree. Each function returns one row per
decision and, given an output folder, always writes the same tables: those that
can lose rows or references, also when none does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions.expr import capped_percent
from estate_analytics.operators.references import clear_references, renewed
from estate_analytics.operators.rollups import distinct_payments
from estate_analytics.sources.files import write_tables
from estate_analytics.sources.schemas import AUTHORED_TABLES
from estate_analytics.sources.tables import Tables


def _keys(requested: DataFrame, name: str) -> DataFrame:
    return requested.select(F.col(requested.columns[0]).alias(name)).distinct()


def _stored(out: DataFrame, out_dir: str) -> DataFrame:
    """Write the decisions once and read them back, so the table rewrites that
    follow reuse them instead of re-deriving them each time."""
    path = os.path.join(out_dir, "decisions.parquet")
    out.write.mode("overwrite").parquet(path)
    return out.sparkSession.read.parquet(path)


def delete_clusters(t: Tables, ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove requested clusters that hold no unit; refuse the others."""
    keys = _keys(ids, "cluster_id")
    exists = t.clusters.select(F.col("id").alias("cluster_id"), F.lit(True).alias("found"))
    counts = (t.units.join(keys, "cluster_id", "left_semi")
              .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n")))
    out = (keys.join(exists, "cluster_id", "left").join(counts, "cluster_id", "left")
           .select("cluster_id",
                   F.when(F.col("found").isNull(), F.lit("not_found"))
                   .when(F.col("n") > 0, F.lit("blocked")).otherwise(F.lit("removed"))
                   .alias("outcome"),
                   F.when(F.col("found").isNotNull(), F.coalesce("n", F.lit(0))).otherwise(F.lit(0))
                   .cast("long").alias("units")))
    if out_dir is not None:
        out = _stored(out, out_dir)
        removed = out.where(F.col("outcome") == "removed").select(F.col("cluster_id").alias("id"))
        write_tables(out_dir, {"clusters": t.clusters.join(removed, "id", "left_anti")})
    return out


def delete_users(t: Tables, ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove requested users who hold no contract; clear their author references."""
    keys = _keys(ids, "user_id")
    exists = t.users.select(F.col("id").alias("user_id"), F.lit(True).alias("found"))
    buyers = t.assignments.select("user_id").distinct().withColumn("buyer", F.lit(True))
    decided = (keys.join(exists, "user_id", "left").join(buyers, "user_id", "left")
               .withColumn("outcome", F.when(F.col("found").isNull(), F.lit("not_found"))
                           .when(F.col("buyer"), F.lit("blocked")).otherwise(F.lit("removed"))))
    removed = decided.where(F.col("outcome") == "removed").select(F.col("user_id").alias("created_by"))
    refs = None
    for name in AUTHORED_TABLES:
        rows = distinct_payments(t[name]) if name == "payments" else t[name]
        part = rows.select("created_by").join(removed, "created_by", "left_semi")
        refs = part if refs is None else refs.unionByName(part)
    counts = refs.groupBy(F.col("created_by").alias("user_id")).agg(F.count(F.lit(1)).alias("n"))
    out = (decided.join(counts, "user_id", "left")
           .select("user_id", "outcome",
                   F.when(F.col("outcome") == "removed", F.coalesce("n", F.lit(0)))
                   .otherwise(F.lit(0)).cast("long").alias("cleared_refs")))
    if out_dir is not None:
        out = _stored(out, out_dir)
        removed = out.where(F.col("outcome") == "removed").select(F.col("user_id").alias("id"))
        frames = {"users": t.users.join(removed, "id", "left_anti")}
        for name in AUTHORED_TABLES:
            frames[name] = clear_references(t[name], "created_by", removed)
        write_tables(out_dir, frames)
    return out


def delete_projects_cascade(t: Tables, ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove requested projects with their clusters, units, reports and files.

    A project is blocked, with everything under it, when any of its units has a
    contract of any status. Files of surviving units that pointed at a removed
    report lose the link.
    """
    roots = _keys(ids, "root_project_id").join(
        t.projects.select(F.col("id").alias("root_project_id")), "root_project_id", "left_semi")
    clusters = (t.clusters.select(F.col("id").alias("cluster_id"), F.col("project_id").alias("root_project_id"))
                .join(roots, "root_project_id", "left_semi"))
    units = (t.units.select(F.col("id").alias("unit_id"), "cluster_id")
             .join(clusters, "cluster_id", "inner"))
    blocked = (units.join(t.assignments.select("unit_id"), "unit_id", "left_semi")
               .select("root_project_id").distinct())
    go = roots.join(blocked, "root_project_id", "left_anti")
    gone_units = units.join(go, "root_project_id", "left_semi").select("unit_id", "root_project_id")
    reports = t.progress.select(F.col("id"), "unit_id").join(gone_units, "unit_id", "inner")
    files = t.media.select(F.col("id"), "unit_id").join(gone_units, "unit_id", "inner")
    listed = [
        go.select(F.lit("projects").alias("table_name"), F.col("root_project_id").alias("id"),
                  "root_project_id"),
        clusters.join(go, "root_project_id", "left_semi")
        .select(F.lit("clusters").alias("table_name"), F.col("cluster_id").alias("id"), "root_project_id"),
        gone_units.select(F.lit("units").alias("table_name"), F.col("unit_id").alias("id"),
                          "root_project_id"),
        reports.select(F.lit("progress").alias("table_name"), "id", "root_project_id"),
        files.select(F.lit("media").alias("table_name"), "id", "root_project_id"),
    ]
    out = listed[0]
    for part in listed[1:]:
        out = out.unionByName(part)
    out = out.withColumn("outcome", F.lit("removed")).unionByName(
        blocked.select(F.lit("projects").alias("table_name"), F.col("root_project_id").alias("id"),
                       "root_project_id", F.lit("blocked").alias("outcome")))
    if out_dir is not None:
        out = _stored(out, out_dir)

        def without(df, table):
            return df.join(out.where((F.col("table_name") == table) & (F.col("outcome") == "removed"))
                           .select("id"), "id", "left_anti")
        media = clear_references(without(t.media, "media"), "progress_id", out.where(
            (F.col("table_name") == "progress") & (F.col("outcome") == "removed")))
        frames = {"projects": without(t.projects, "projects"),
                  "clusters": without(t.clusters, "clusters"),
                  "units": without(t.units, "units"),
                  "progress": without(t.progress, "progress"),
                  "media": media}
        write_tables(out_dir, frames)
    return out


def delete_progress_reports(t: Tables, ids: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Remove requested reports, unlink their files and refresh each affected unit.

    Only the units that lost a report are re-aggregated: their remaining
    reports are selected with a semi join before the sum.
    """
    keys = _keys(ids, "id")
    removed = t.progress.join(keys, "id", "left_semi").select("id", "unit_id")
    touched = removed.groupBy("unit_id").agg(F.count(F.lit(1)).alias("removed"))
    remaining = (t.progress.join(keys, "id", "left_anti")
                 .join(touched.select("unit_id"), "unit_id", "left_semi")
                 .groupBy("unit_id").agg(F.sum("progress_pct").alias("s")))
    unlinked = (t.media.select("progress_id").join(removed.withColumnRenamed("id", "progress_id"),
                                                   "progress_id", "inner")
                .groupBy("unit_id").agg(F.count(F.lit(1)).alias("files")))
    out = (touched.join(remaining, "unit_id", "left").join(unlinked, "unit_id", "left")
           .select("unit_id", F.col("removed").cast("long"),
                   capped_percent("s").alias("progress_pct"),
                   F.coalesce("files", F.lit(0)).cast("long").alias("files_unlinked")))
    if out_dir is not None:
        out = _stored(out, out_dir)
        media = clear_references(t.media, "progress_id", removed)
        fresh = out.select(F.col("unit_id").alias("id"), F.col("progress_pct").alias("fresh"))
        units = (t.units.join(fresh, "id", "left")
                 .withColumns({**renewed(t.units, F.col("fresh") != F.col("progress_pct")),
                               "progress_pct": F.coalesce("fresh", "progress_pct")})
                 .select(*t.units.columns))
        write_tables(out_dir, {"progress": t.progress.join(keys, "id", "left_anti"),
                               "media": media, "units": units})
    return out
