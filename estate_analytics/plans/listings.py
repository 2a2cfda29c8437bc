"""Scoped listings, searches and lookups.

Every listing follows the same plan: join child to parent, apply the
principal's scope and the optional exact filters (pushed into the Parquet scan
where they touch a stored column), apply the search predicate, then either
take one page as a top-k with a scalar-subquery total, or rank the whole result
with a range-partitioned rank. Lookups take a DataFrame of requested keys and
use a semi join, so repeated or unknown keys neither duplicate nor fail.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.expr import number_or_zero, percent_paid, search_match
from estate_analytics.operators.paging import page_rows, rank_all, rank_within, sort_dynamic_order
from estate_analytics.operators.scope import (AS_CODED, GROUP, Principal, check_policy, nothing,
                                              scope_contracts, scope_directory, scope_tenant,
                                              tenant_condition)
from estate_analytics.operators import rollups as R
from estate_analytics.sources.tables import Tables, load_tables



def newest() -> list:
    """Newest first by creation time, ties by id ascending."""
    return [F.col("created_at").desc(), F.col("id").asc()]


def _keys(requested: DataFrame, name: str) -> DataFrame:
    """The requested keys as one column ``name``, each once."""
    return requested.select(F.col(requested.columns[0]).alias(name)).distinct()


def filter_optional(df: DataFrame, **equals) -> DataFrame:
    """AND one equality per supplied argument; ``None`` or an empty string means no filter."""
    for column, value in equals.items():
        if value is not None and value != "":
            df = df.where(F.col(column) == F.lit(value))
    return df


# --- companies and users -------------------------------------------------------------

def list_companies(t: Tables, who: Principal) -> DataFrame:
    """All companies by name (code-point order, ties by id) for a super admin; nothing otherwise."""
    cols = ["id", "name", "code", "address", "logo_url", "created_at", "updated_at"]
    rows = t.companies.select(*cols)
    if not who.is_super_admin:
        rows = nothing(rows)
    return rows.orderBy(F.col("name").asc(), F.col("id").asc())


def user_directory(t: Tables, who: Principal, search: str | None = None, page: int = 1,
                   limit: int = 15, literal: bool = False) -> DataFrame:
    """Searchable, paged directory with a total; no credential column exists to leak."""
    users = scope_directory(t.users, who)
    users = users.where(search_match(["name", "email"], search, literal))
    cols = ["rank", "id", "company_id", "name", "email", "phone", "role", "status", "created_at",
            "total"]
    return page_rows(users, newest(), page, limit).select(*cols)


def user_profiles(t: Tables, ids: DataFrame) -> DataFrame:
    """Profile fields of each requested user that exists (exact, case-sensitive ids)."""
    return (t.users.join(_keys(ids, "id"), "id", "left_semi")
            .select("id", "name", "email", "phone", "role", "status", "company_id", "created_at"))


# --- projects and clusters -----------------------------------------------------------

def visible_projects(t: Tables, who: Principal) -> DataFrame:
    return scope_tenant(t.projects, who)


def project_listing(t: Tables, who: Principal, ids: DataFrame | None = None) -> DataFrame:
    """Visible projects, newest first, optionally only the requested ids, with their rank."""
    projects = visible_projects(t, who)
    if ids is not None:
        projects = projects.join(_keys(ids, "id"), "id", "left_semi")
    cols = ["id", "company_id", "name", "location", "description", "status", "created_by",
            "created_at", "updated_at"]
    ranked = rank_all(projects.select(*cols), newest(), ["created_at", "id"])
    return ranked.select("rank", *cols)


def cluster_rows(t: Tables, who: Principal) -> DataFrame:
    """Clusters joined to their (visible) project's name, location and company."""
    projects = visible_projects(t, who).select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"),
        F.col("location").alias("project_location"), "company_id")
    return t.clusters.join(projects, "project_id", "inner")


def cluster_listing(t: Tables, who: Principal, project_id: str | None = None,
                    search: str | None = None, page: int = 1, limit: int = 12,
                    literal: bool = False) -> DataFrame:
    rows = filter_optional(cluster_rows(t, who), project_id=project_id)
    rows = rows.where(search_match(["name"], search, literal))
    cols = ["rank", "id", "name", "planned_units", "project_id", "project_name", "project_location",
            "company_id", "created_at", "updated_at", "total"]
    return page_rows(rows, newest(), page, limit).select(*cols)


def cluster_lookup(t: Tables, who: Principal, ids: DataFrame) -> DataFrame:
    """Requested clusters within the tenant, each with its project nested as one object."""
    rows = cluster_rows(t, who).join(_keys(ids, "id"), "id", "left_semi")
    return rows.select("id", "name", "planned_units", "created_at",
                       F.struct(F.col("project_id").alias("id"), F.col("project_name").alias("name"),
                                F.col("project_location").alias("location"),
                                "company_id").alias("project"))


def clusters_of_project(t: Tables, who: Principal, project_id: str) -> DataFrame:
    """All clusters of one visible project by name (code points, ties by id), unpaged."""
    rows = cluster_rows(t, who).where(F.col("project_id") == F.lit(project_id))
    cols = ["id", "name", "planned_units", "project_id", "project_name", "company_id", "created_at"]
    ranked = rank_all(rows.select(*cols), [F.col("name").asc(), F.col("id").asc()], ["name", "id"])
    return ranked.select("rank", *cols)


def project_overview(t: Tables, who: Principal, status: str | None = None) -> DataFrame:
    """Visible projects with cluster and unit counts and their clusters (planned and actual units)."""
    projects = filter_optional(visible_projects(t, who), status=status)
    actual = R.child_count(t.clusters, t.units, "cluster_id").withColumnRenamed("parent_id", "cid")
    clusters = (t.clusters.select(F.col("id").alias("cid"), "name", "planned_units", "project_id")
                .join(actual, "cid", "left"))
    per_project = (clusters.groupBy("project_id")
                   .agg(F.count(F.lit(1)).alias("cluster_count"),
                        F.sum("children").alias("unit_count"),
                        F.array_sort(F.collect_list(F.struct(
                            F.col("name").alias("sort_name"), F.col("cid").alias("sort_id"),
                            F.struct(F.col("cid").alias("id"), "name", "planned_units",
                                     F.col("children").alias("actual_units")).alias("c"))))
                        .alias("sorted")))
    return (projects.select("id", "name", "location", "status", "company_id")
            .join(per_project.withColumnRenamed("project_id", "id"), "id", "left")
            .select("id", "name", "location", "status", "company_id",
                    F.coalesce("cluster_count", F.lit(0)).cast("long").alias("cluster_count"),
                    F.coalesce("unit_count", F.lit(0)).cast("long").alias("unit_count"),
                    F.coalesce(F.transform("sorted", lambda s: s["c"]),
                               F.array().cast("array<struct<id:string,name:string,"
                                              "planned_units:int,actual_units:long>>"))
                    .alias("clusters")))


# --- units ---------------------------------------------------------------------------

def unit_rows(t: Tables) -> DataFrame:
    clusters = t.clusters.select(F.col("id").alias("cluster_id"), F.col("name").alias("cluster_name"),
                                 "project_id")
    projects = t.projects.select(F.col("id").alias("project_id"),
                                 F.col("name").alias("project_name"), "company_id")
    return t.units.join(clusters, "cluster_id", "inner").join(projects, "project_id", "inner")


def owned_unit_ids(t: Tables, user_id: str | None) -> DataFrame:
    """Units on which ``user_id`` holds an active contract."""
    a = t.assignments.where((F.col("status") == "active") & (F.col("user_id") == F.lit(user_id)))
    return a.select("unit_id").distinct()


def unit_listing(t: Tables, who: Principal, policy: str = "strict", cluster_id: str | None = None,
                 project_id: str | None = None, build_status: str | None = None) -> DataFrame:
    check_policy(policy)
    rows = filter_optional(unit_rows(t), cluster_id=cluster_id, project_id=project_id,
                           build_status=build_status)
    if policy != AS_CODED:
        if who.is_customer and who.user_id is not None:
            rows = rows.join(owned_unit_ids(t, who.user_id).withColumnRenamed("unit_id", "id"),
                             "id", "left_semi")
        elif not who.is_customer:
            rows = scope_tenant(rows, who)
        else:
            rows = nothing(rows)
    return rows.select("id", "unit_number", "house_type", "land_area", "building_area",
                       "build_status", "progress_pct", "cluster_id", "cluster_name", "project_id",
                       "project_name", "company_id")


def customer_units(t: Tables, user_ids: DataFrame) -> DataFrame:
    """Each requested customer's actively owned units with contract and hierarchy."""
    a = (t.assignments.where(F.col("status") == "active")
         .join(_keys(user_ids, "user_id"), "user_id", "left_semi")
         .join(t.users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
         .select("user_id", F.col("id").alias("assignment_id"), "unit_id", "purchased_on", "price"))
    units = unit_rows(t).select(F.col("id").alias("unit_id"), "unit_number", "house_type",
                                "build_status", "progress_pct", "cluster_name", "project_name",
                                "company_id")
    return (a.join(units, "unit_id", "inner")
            .select("user_id", "assignment_id", "unit_id", "unit_number", "house_type",
                    "build_status", "progress_pct", "cluster_name", "project_name", "company_id",
                    "purchased_on", "price"))


def unit_summary(t: Tables) -> DataFrame:
    """Each unit with its hierarchy, latest report (by report date) and number of files."""
    latest = R.latest_report(t.progress, ["id", "stage", "progress_pct", "reported_on"]).select(
        "unit_id", F.col("id").alias("latest_report_id"), F.col("stage").alias("latest_stage"),
        F.col("progress_pct").alias("latest_pct"), F.col("reported_on").alias("latest_reported_on"))
    files = R.child_count(t.units, t.media, "unit_id").withColumnRenamed("parent_id", "unit_id")
    return (unit_rows(t).withColumnRenamed("id", "unit_id")
            .join(latest, "unit_id", "left")
            .join(files, "unit_id", "left")
            .select("unit_id", "unit_number", "cluster_name", "project_name", "company_id",
                    "build_status", "progress_pct", "latest_report_id", "latest_stage",
                    "latest_pct", "latest_reported_on",
                    F.coalesce("children", F.lit(0)).cast("long").alias("file_count")))


def unit_timeline(t: Tables, unit_ids: DataFrame) -> DataFrame:
    """Per requested unit, its reports oldest first, each with its attached files.

    Files are gathered per report and reports per unit only for the requested
    units (semi joins first), so the nested lists are built for those units alone.
    """
    wanted = _keys(unit_ids, "unit_id").join(
        t.units.select(F.col("id").alias("unit_id")), "unit_id", "left_semi")
    reports = t.progress.join(wanted, "unit_id", "left_semi")
    file_struct = "array<struct<id:string,kind:string,url:string,file_name:string,size_bytes:bigint>>"
    files = (t.media.join(reports.select(F.col("id").alias("progress_id")), "progress_id", "left_semi")
             .groupBy("progress_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.struct("created_at", "id").alias("k"),
                 F.struct("id", "kind", "url", "file_name", "size_bytes").alias("f")))).alias("fs"))
             .select(F.col("progress_id").alias("id"),
                     F.transform("fs", lambda s: s["f"]).alias("files")))
    with_files = (reports.join(files, "id", "left")
                  .withColumn("files", F.coalesce("files", F.array().cast(file_struct))))
    per_unit = (with_files.groupBy("unit_id")
                .agg(F.array_sort(F.collect_list(F.struct(
                    F.struct("reported_on", "created_at", "id").alias("k"),
                    F.struct("id", "stage", "progress_pct", "reported_on", "note", "created_at",
                             "files").alias("r")))).alias("rs"))
                .select("unit_id", F.transform("rs", lambda s: s["r"]).alias("reports")))
    report_type = (f"array<struct<id:string,stage:string,progress_pct:smallint,reported_on:date,"
                   f"note:string,created_at:timestamp,files:{file_struct}>>")
    return (wanted.join(per_unit, "unit_id", "left")
            .select("unit_id", F.coalesce("reports", F.array().cast(report_type)).alias("reports")))


# --- contracts and payments ----------------------------------------------------------

def contract_rows(t: Tables) -> DataFrame:
    """Contracts with buyer, unit, cluster and project; a missing link drops the contract."""
    buyers = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("buyer_name"),
                            F.col("email").alias("buyer_email"), F.col("phone").alias("buyer_phone"))
    units = unit_rows(t).select(F.col("id").alias("unit_id"), "unit_number", "house_type",
                                "cluster_id", "cluster_name", "project_id", "project_name",
                                "company_id")
    return (t.assignments.join(units, "unit_id", "inner").join(buyers, "user_id", "inner")
            .withColumn("percent_paid", percent_paid("paid_total", "price")))


def contract_search(t: Tables, who: Principal, user_id: str | None = None,
                    unit_id: str | None = None, status: str | None = None,
                    search: str | None = None, page: int = 1, limit: int = 15,
                    literal: bool = False) -> DataFrame:
    rows = contract_rows(t)
    if who.is_customer:
        user_id = None  # a customer's own id always applies instead
    rows = scope_contracts(filter_optional(rows, user_id=user_id, unit_id=unit_id, status=status),
                           who)
    rows = rows.where(search_match(["buyer_name", "unit_number", "cluster_name"], search, literal))
    cols = ["rank", "id", "user_id", "buyer_name", "unit_id", "unit_number", "house_type",
            "cluster_name", "project_name", "company_id", "purchased_on", "status",
            "payment_method", "price", "paid_total", "percent_paid", "term_months",
            "mortgage_note", "created_at", "total"]
    return page_rows(rows, newest(), page, limit).select(*cols)


def contract_lookup(t: Tables, who: Principal, ids: DataFrame) -> DataFrame:
    rows = scope_contracts(contract_rows(t).join(_keys(ids, "id"), "id", "left_semi"), who)
    return rows.select(
        "id", "status", "purchased_on", "payment_method", "price", "paid_total", "percent_paid",
        "term_months", "mortgage_note",
        F.struct(F.col("user_id").alias("id"), F.col("buyer_name").alias("name"),
                 F.col("buyer_email").alias("email"), F.col("buyer_phone").alias("phone"))
        .alias("buyer"),
        F.struct(F.col("unit_id").alias("id"), "unit_number", "house_type", "cluster_name",
                 "project_name", "company_id").alias("unit"))


def payment_history(t: Tables, contract_ids: DataFrame) -> DataFrame:
    """Payments of the requested contracts, newest first, ranked within each contract.

    The per-contract rank comes from a range-partitioned rank, so a contract
    with very many payments is spread over several tasks.
    """
    pays = (R.distinct_payments(t.payments)
            .join(_keys(contract_ids, "assignment_id"), "assignment_id", "left_semi"))
    recorders = t.users.select(F.col("id").alias("created_by"),
                               F.col("name").alias("recorded_by_name"))
    order = [F.col("paid_on").desc(), F.col("created_at").desc(), F.col("id").asc()]
    return (rank_within(pays.join(recorders, "created_by", "left"), ["assignment_id"], order)
            .select("assignment_id", "rank", "id", "amount", "paid_on", "note", "created_by",
                    "recorded_by_name", "created_at"))


def sorted_contracts(t: Tables, sort: str = "created_at", direction: str = "desc") -> DataFrame:
    allowed = ("created_at", "purchased_on", "price", "term_months", "status")
    if sort not in allowed:
        raise ValueError(f"sort must be one of {allowed}")
    cols = ["id", "created_at", "purchased_on", "price", "term_months", "status"]
    ranked = rank_all(t.assignments.select(*cols), sort_dynamic_order(sort, direction), [sort, "id"])
    return ranked.select("rank", *cols)


# --- reports and files ---------------------------------------------------------------

def progress_feed(t: Tables, unit_id: str | None = None, stage: str | None = None, page: int = 1,
                  limit: int = 20, literal: bool = False) -> DataFrame:
    """Paged reports, newest report date first, readable by every principal. No total."""
    units = unit_rows(t).select(F.col("id").alias("unit_id"), "unit_number", "cluster_name",
                                "project_name", "company_id")
    authors = t.users.select(F.col("id").alias("created_by"), F.col("name").alias("author_name"))
    rows = filter_optional(t.progress, unit_id=unit_id)
    rows = rows.where(search_match(["stage"], stage, literal))
    rows = rows.join(units, "unit_id", "inner")
    order = [F.col("reported_on").desc(), F.col("created_at").desc(), F.col("id").asc()]
    page_df = page_rows(rows, order, page, limit, with_total=False)
    return (page_df.join(authors, "created_by", "left")
            .select("rank", "id", "unit_id", "unit_number", "cluster_name", "project_name",
                    "company_id", "stage", "progress_pct", "reported_on", "note", "created_by",
                    "author_name", "created_at")
            .orderBy("rank"))


def media_listing(t: Tables, who: Principal, unit_id: str | None = None,
                  progress_id: str | None = None, kind: str | None = None, page: int = 1,
                  limit: int = 20) -> DataFrame:
    """Paged files, newest first, with a total. Admins with a company see their
    company's files; everyone else who is not a super admin sees all files."""
    units = unit_rows(t).select(F.col("id").alias("unit_id"), "unit_number", "company_id")
    rows = filter_optional(t.media, unit_id=unit_id, progress_id=progress_id, kind=kind)
    rows = rows.join(units, "unit_id", "inner")
    if who.is_admin and who.company_id is not None:
        rows = scope_tenant(rows, who)
    # The total needs neither optional join, so it is counted before them.
    page_df = page_rows(rows, newest(), page, limit)
    stages = t.progress.select(F.col("id").alias("progress_id"), "stage")
    uploaders = t.users.select(F.col("id").alias("created_by"), F.col("name").alias("uploader_name"))
    return (page_df.join(stages, "progress_id", "left").join(uploaders, "created_by", "left")
            .select("rank", "id", "unit_id", "unit_number", "company_id", "progress_id", "stage",
                    "kind", "url", "file_name", number_or_zero("size_bytes", "long").alias("size_bytes"),
                    "uploader_name", "created_at", "total")
            .orderBy("rank"))


def reports_in_date_range(t: Tables, start: date | None = None, end: date | None = None) -> DataFrame:
    rows = t.progress
    if start is not None:
        rows = rows.where(F.col("reported_on") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("reported_on") <= F.lit(end))
    return rows.select("id", "unit_id", "stage", "progress_pct", "reported_on", "created_at")


# --- row visibility ------------------------------------------------------------------

def visible_rows(t: Tables, who: Principal, policy: str = "strict") -> DataFrame:
    """``(table_name, id)`` of every row a principal may read under a policy."""
    check_policy(policy)
    as_coded = policy == AS_CODED
    clusters = t.clusters.select(F.col("id").alias("cluster_id"), "project_id")
    projects = t.projects.select(F.col("id").alias("project_id"), "company_id")
    unit_co = (t.units.select(F.col("id").alias("unit_id"), "cluster_id")
               .join(clusters, "cluster_id", "left").join(projects, "project_id", "left")
               .select("unit_id", "company_id"))
    contracts = t.assignments.select("id", "user_id", "unit_id", "status").join(
        unit_co, "unit_id", "left")
    payments = (R.distinct_payments(t.payments.select("id", "assignment_id"))
                .join(contracts.select(F.col("id").alias("assignment_id"), "company_id", "user_id"),
                      "assignment_id", "left"))
    reports = t.progress.select("id", "unit_id").join(unit_co, "unit_id", "left")
    files = t.media.select("id", "unit_id").join(unit_co, "unit_id", "left")
    units = unit_co.select(F.col("unit_id").alias("id"), "unit_id", "company_id")
    proj = t.projects.select("id", "company_id")
    clus = clusters.join(projects, "project_id", "left").select(F.col("cluster_id").alias("id"),
                                                                "company_id")
    parts: dict[str, DataFrame] = {"projects": proj, "clusters": clus, "units": units,
                                   "assignments": contracts, "payments": payments,
                                   "progress": reports, "media": files}

    def tenant(df):
        cond = tenant_condition(who)
        return df if cond is None else df.where(cond)

    if who.is_super_admin:
        chosen = parts
    elif who.is_admin:
        chosen = {"projects": tenant(proj), "clusters": tenant(clus),
                  "assignments": tenant(contracts), "media": tenant(files) if who.company_id
                  else (files if as_coded else nothing(files))}
        for name in ("units", "payments", "progress"):
            chosen[name] = parts[name] if as_coded else tenant(parts[name])
    elif who.is_customer and who.user_id is not None:
        own = F.col("user_id") == F.lit(who.user_id)
        chosen = {"projects": nothing(proj), "clusters": nothing(clus),
                  "assignments": contracts.where(own)}
        if as_coded:
            for name in ("units", "payments", "progress", "media"):
                chosen[name] = parts[name]
        else:
            owned = owned_unit_ids(t, who.user_id)
            chosen["units"] = units.join(owned, "unit_id", "left_semi")
            chosen["payments"] = payments.where(own)
            chosen["progress"] = reports.join(owned, "unit_id", "left_semi")
            chosen["media"] = files.join(owned, "unit_id", "left_semi")
    else:
        chosen = {name: nothing(df) for name, df in parts.items()}
    out = None
    for name in ("projects", "clusters", "units", "assignments", "payments", "progress", "media"):
        part = chosen[name].select(F.lit(name).alias("table_name"), "id")
        out = part if out is None else out.unionByName(part)
    return out


# --- jobs over a data folder, run for the whole group ----------------------------------

def list_companies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_companies(load_tables(spark, data_dir), GROUP)


def user_directory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_directory(load_tables(spark, data_dir), GROUP)


def project_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_listing(load_tables(spark, data_dir), GROUP)


def cluster_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cluster_listing(load_tables(spark, data_dir), GROUP)


def unit_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_listing(load_tables(spark, data_dir), GROUP)


def contract_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_search(load_tables(spark, data_dir), GROUP)


def sorted_contracts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sorted_contracts(load_tables(spark, data_dir))


def progress_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress_feed(load_tables(spark, data_dir))


def media_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_listing(load_tables(spark, data_dir), GROUP)


def unit_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_summary(load_tables(spark, data_dir))


def project_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_overview(load_tables(spark, data_dir), GROUP)


def reports_in_date_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports_in_date_range(load_tables(spark, data_dir))


def visible_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return visible_rows(load_tables(spark, data_dir), GROUP)


# --- the same questions in SQL, for the group principal and default parameters -------

LIST_COMPANIES_SQL = """
SELECT id, name, code, address, logo_url, created_at, updated_at FROM companies
ORDER BY name COLLATE "C", id
"""

USER_DIRECTORY_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS rank, id, company_id, name, email,
       phone, role, status, created_at, (SELECT count(*) FROM users)::BIGINT AS total
FROM users ORDER BY created_at DESC, id LIMIT 15
"""

PROJECT_LISTING_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS rank, id, company_id, name, location,
       description, status, created_by, created_at, updated_at
FROM projects
"""

CLUSTER_LISTING_SQL = """
WITH r AS (SELECT c.*, p.name AS project_name, p.location AS project_location, p.company_id
           FROM clusters c JOIN projects p ON c.project_id = p.id)
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS rank, id, name, planned_units,
       project_id, project_name, project_location, company_id, created_at, updated_at,
       (SELECT count(*) FROM r)::BIGINT AS total
FROM r ORDER BY created_at DESC, id LIMIT 12
"""

UNIT_LISTING_SQL = """
SELECT u.id, u.unit_number, u.house_type, u.land_area, u.building_area, u.build_status,
       u.progress_pct, u.cluster_id, c.name AS cluster_name, c.project_id,
       p.name AS project_name, p.company_id
FROM units u JOIN clusters c ON u.cluster_id = c.id JOIN projects p ON c.project_id = p.id
"""

CONTRACT_SEARCH_SQL = """
WITH r AS (
  SELECT a.*, us.name AS buyer_name, u.unit_number, u.house_type, c.name AS cluster_name,
         p.name AS project_name, p.company_id,
         (((a.paid_total * 100)::HUGEINT * 20000 + (a.price * 100)::HUGEINT)
           // nullif(2 * (a.price * 100)::HUGEINT, 0) / 100)::DECIMAL(5,2) AS percent_paid
  FROM assignments a JOIN users us ON a.user_id = us.id JOIN units u ON a.unit_id = u.id
  JOIN clusters c ON u.cluster_id = c.id JOIN projects p ON c.project_id = p.id)
SELECT row_number() OVER (ORDER BY created_at DESC, id) AS rank, id, user_id, buyer_name, unit_id,
       unit_number, house_type, cluster_name, project_name, company_id, purchased_on, status,
       payment_method, price, paid_total, percent_paid, term_months, mortgage_note, created_at,
       (SELECT count(*) FROM r)::BIGINT AS total
FROM r ORDER BY created_at DESC, id LIMIT 15
"""

SORTED_CONTRACTS_SQL = """
SELECT row_number() OVER (ORDER BY created_at DESC NULLS FIRST, id) AS rank, id, created_at,
       purchased_on, price, term_months, status
FROM assignments
"""

PROGRESS_FEED_SQL = """
SELECT row_number() OVER (ORDER BY pr.reported_on DESC, pr.created_at DESC, pr.id) AS rank,
       pr.id, pr.unit_id, u.unit_number, c.name AS cluster_name, p.name AS project_name,
       p.company_id, pr.stage, pr.progress_pct, pr.reported_on, pr.note, pr.created_by,
       us.name AS author_name, pr.created_at
FROM progress pr JOIN units u ON pr.unit_id = u.id JOIN clusters c ON u.cluster_id = c.id
JOIN projects p ON c.project_id = p.id LEFT JOIN users us ON us.id = pr.created_by
ORDER BY pr.reported_on DESC, pr.created_at DESC, pr.id LIMIT 20
"""

MEDIA_LISTING_SQL = """
WITH r AS (SELECT m.*, u.unit_number, p.company_id FROM media m JOIN units u ON m.unit_id = u.id
           JOIN clusters c ON u.cluster_id = c.id JOIN projects p ON c.project_id = p.id)
SELECT row_number() OVER (ORDER BY r.created_at DESC, r.id) AS rank, r.id, r.unit_id,
       r.unit_number, r.company_id, r.progress_id, pr.stage, r.kind, r.url, r.file_name,
       coalesce(r.size_bytes, 0) AS size_bytes, us.name AS uploader_name, r.created_at,
       (SELECT count(*) FROM r)::BIGINT AS total
FROM r LEFT JOIN progress pr ON pr.id = r.progress_id LEFT JOIN users us ON us.id = r.created_by
ORDER BY r.created_at DESC, r.id LIMIT 20
"""

UNIT_SUMMARY_SQL = """
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_id
             ORDER BY reported_on DESC, created_at DESC, id) AS rn FROM progress) WHERE rn = 1)
SELECT u.id AS unit_id, u.unit_number, c.name AS cluster_name, p.name AS project_name,
       p.company_id, u.build_status, u.progress_pct, l.id AS latest_report_id,
       l.stage AS latest_stage, l.progress_pct AS latest_pct, l.reported_on AS latest_reported_on,
       (SELECT count(*) FROM media m WHERE m.unit_id = u.id)::BIGINT AS file_count
FROM units u JOIN clusters c ON u.cluster_id = c.id JOIN projects p ON c.project_id = p.id
LEFT JOIN l ON l.unit_id = u.id
"""

REPORTS_IN_DATE_RANGE_SQL = """
SELECT id, unit_id, stage, progress_pct, reported_on, created_at FROM progress
"""

VISIBLE_ROWS_SQL = """
SELECT 'projects' AS table_name, id FROM projects
UNION ALL SELECT 'clusters', id FROM clusters
UNION ALL SELECT 'units', id FROM units
UNION ALL SELECT 'assignments', id FROM assignments
UNION ALL SELECT DISTINCT 'payments', id FROM payments
UNION ALL SELECT 'progress', id FROM progress
UNION ALL SELECT 'media', id FROM media
"""

PROJECT_OVERVIEW_SQL = """
SELECT p.id, p.name, p.location, p.status, p.company_id,
       (SELECT count(*) FROM clusters c WHERE c.project_id = p.id)::BIGINT AS cluster_count,
       (SELECT count(*) FROM units u JOIN clusters c ON u.cluster_id = c.id
        WHERE c.project_id = p.id)::BIGINT AS unit_count,
       coalesce((SELECT list({'id': c.id, 'name': c.name, 'planned_units': c.planned_units,
                              'actual_units': (SELECT count(*) FROM units u
                                               WHERE u.cluster_id = c.id)::BIGINT}
                             ORDER BY c.name, c.id)
                 FROM clusters c WHERE c.project_id = p.id), []) AS clusters
FROM projects p
"""
