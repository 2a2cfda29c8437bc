"""Applying queued inserts that have all-or-nothing or first-come rules.

* Company inserts: only super admins; a company code must stay unique, and
  among requests for the same new code the earliest valid one wins.
* Bulk unit loads: a batch is applied only if every unit in it is valid and its
  number is free in its cluster, including numbers taken by earlier applied
  batches.
* Media uploads: a batch of file metadata is accepted whole, within the upload
  limits, or not at all.

"Earliest wins" is an aggregate per key (the smallest (seq, id) among the
claimants), never a pairing of claimants, so a key claimed many times costs
one grouped row.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions import body as B
from estate_analytics.functions.expr import NOT_STARTED, is_uuid
from estate_analytics.operators import changes as C
from estate_analytics.operators.authorize import authorize_changes
from estate_analytics.session import ensure_checkpoint_dir, shared_dir
from estate_analytics.sources.files import write_tables
from estate_analytics.sources.schemas import MAX_FILE_BYTES, MAX_FILES_PER_UPLOAD, SCHEMAS
from estate_analytics.sources.tables import Tables, load_tables

FORBIDDEN, VALIDATION, CONFLICT, NOT_FOUND = "FORBIDDEN", "VALIDATION_ERROR", "CONFLICT", "NOT_FOUND"


def _requests(t: Tables, entity: str, op: str) -> DataFrame:
    reqs = C.parse_bodies(C.distinct_requests(
        t.change_requests.where((F.col("entity") == entity) & (F.col("op") == op))))
    actors = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                            F.col("company_id").alias("actor_company_id"))
    return reqs.join(actors, "actor_id", "left")


def _stamp(as_of) -> Column:
    return (F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp())


def _new_ids(t: Tables) -> DataFrame:
    return C.assign_row_ids(t.change_requests).select("request_id", "new_id")


# --- companies -------------------------------------------------------------------------

def decide_companies(t: Tables) -> DataFrame:
    """Company inserts with ``error``: FORBIDDEN, VALIDATION_ERROR, CONFLICT or null if applied."""
    r = _requests(t, "companies", C.INSERT)
    v = F.col("v")
    name = B.text_value(v, "name")
    code = B.text_value(v, "code")
    forbidden = F.coalesce(F.col("actor_role") != "super_admin", F.lit(True))
    invalid = ~F.col("is_object") | name.isNull() | code.isNull()
    r = r.withColumn("code_value", code).withColumn("name_value", name).withColumn(
        "first_error", F.when(forbidden, F.lit(FORBIDDEN)).when(invalid, F.lit(VALIDATION)))
    taken = t.companies.select(F.col("code").alias("code_value"), F.lit(True).alias("taken")).distinct()
    passing = r.where(F.col("first_error").isNull())
    winners = (passing.groupBy("code_value")
               .agg(F.min_by("request_id", F.struct("seq", "request_id")).alias("winner")))
    return (r.join(taken, "code_value", "left").join(winners, "code_value", "left")
            .withColumn("error", F.coalesce(
                F.col("first_error"),
                F.when(F.col("taken") | (F.col("winner") != F.col("request_id")), F.lit(CONFLICT)))))


def company_rows(applied: DataFrame, as_of=None) -> DataFrame:
    """Table rows of applied company inserts that have their ``new_id``."""
    v, stamp = F.col("v"), _stamp(as_of)
    return applied.select(F.col("new_id").alias("id"), F.col("name_value").alias("name"),
                          F.col("code_value").alias("code"),
                          B.text_value(v, "address").alias("address"),
                          B.text_value(v, "logo_url").alias("logo_url"),
                          stamp.alias("created_at"), stamp.alias("updated_at"), "seq")


def apply_company_changes(t: Tables, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Decide each company insert: FORBIDDEN, VALIDATION_ERROR, CONFLICT or applied."""
    decided = decide_companies(t)
    if out_dir is not None:
        applied = decided.where(F.col("error").isNull()).join(_new_ids(t), "request_id", "inner")
        write_tables(out_dir, {"companies": t.companies.unionByName(company_rows(applied, as_of))})
    return decided.select("request_id", "seq", F.col("error").isNull().alias("applied"), "error")


def with_batch_errors(requests: DataFrame) -> DataFrame:
    """Add ``error`` to requests of all-or-nothing batches: a request's ``own_error``, or else
    that of the first failing request of its batch."""
    first = (requests.where(F.col("own_error").isNotNull()).groupBy("batch_id")
             .agg(F.min_by("own_error", F.struct("seq", "request_id")).alias("batch_error")))
    return (requests.join(first, "batch_id", "left")
            .withColumn("error", F.coalesce("own_error", "batch_error")).drop("batch_error"))


# --- bulk unit loads ---------------------------------------------------------------------

def _positive_number(field: str) -> Column:
    v = F.col("v")
    x = B.get_as(v, field, "decimal(38,10)")
    return B.is_number(v, field) & F.coalesce(x > 0, F.lit(False))


def unit_insert_checks(t: Tables, auth: DataFrame | None = None) -> DataFrame:
    """Unit insert requests with their key and whether they fail on their own.

    With ``auth`` (``request_id``, ``allowed``), requests that it does not allow fail too.
    """
    r = _requests(t, "units", C.INSERT)
    denied = F.coalesce(F.col("actor_role") != "admin", F.lit(True))
    if auth is not None:
        r = r.join(auth.select("request_id", "allowed"), "request_id", "left")
        denied = denied | ~F.coalesce("allowed", F.lit(False))
    v = F.col("v")
    present = lambda f: B.has_key(F.col("keys"), f)
    cluster = F.when(B.is_text(v, "cluster_id"), B.get_as(v, "cluster_id", "string"))
    number = F.when(B.is_text(v, "unit_number"), B.get_as(v, "unit_number", "string"))
    pct = B.get_as(v, "progress_pct", "decimal(38,10)")
    clusters = t.clusters.select(F.col("id").alias("cluster_id"), F.lit(True).alias("cluster_ok"))
    existing = t.units.select("cluster_id", "unit_number", F.lit(True).alias("number_taken")).distinct()
    r = (r.withColumn("cluster_id", cluster).withColumn("unit_number", number)
         .join(clusters, "cluster_id", "left")
         .join(existing, ["cluster_id", "unit_number"], "left"))
    invalid = (~F.col("is_object") | ~is_uuid(F.col("cluster_id"))
               | ~F.coalesce(F.length("unit_number") >= 1, F.lit(False))
               | ~_positive_number("land_area") | ~_positive_number("building_area")
               | (present("house_type") & ~B.is_text(v, "house_type"))
               | (present("progress_pct") & ~(B.is_number(v, "progress_pct")
                                              & F.coalesce((pct >= 0) & (pct <= 100), F.lit(False)))))
    first_error = (F.when(denied, F.lit(FORBIDDEN)).when(invalid, F.lit(VALIDATION))
                   .when(F.col("cluster_ok").isNull(), F.lit(NOT_FOUND))
                   .when(F.col("number_taken"), F.lit(CONFLICT)))
    dup = (r.where(F.col("unit_number").isNotNull() & F.col("cluster_id").isNotNull())
           .groupBy("batch_id", "cluster_id", "unit_number").agg(F.count(F.lit(1)).alias("dups")))
    return (r.join(dup, ["batch_id", "cluster_id", "unit_number"], "left")
            .withColumn("own_error", F.coalesce(first_error, F.when(F.col("dups") > 1, F.lit(CONFLICT))))
            .withColumn("own_fail", F.col("own_error").isNotNull()))


def resolve_batches(keys: DataFrame, batches: DataFrame) -> DataFrame:
    """Decide batches in order when a key taken by an earlier applied batch conflicts.

    ``batches`` holds ``(batch_id, ord, ok)``: its order and whether it passes on
    its own; ``keys`` holds ``(batch_id, key)``. Each round decides every batch
    that has no undecided earlier claimant on any of its keys: rejected if an
    earlier applied batch holds one of its keys, applied otherwise. The
    earliest undecided batch is always decided, so the loop ends; a batch with
    no contested key is decided in the first round. Per key only the smallest
    claimant orders are aggregated, so no claimants are paired. The small
    state table is checkpointed each round to keep the plan short.
    """
    spark = batches.sparkSession
    ensure_checkpoint_dir(spark)
    state = batches.select("batch_id", "ord",
                           F.when(F.col("ok"), F.lit("undecided")).otherwise(F.lit("rejected"))
                           .alias("status")).checkpoint()
    claims = keys.join(batches.where(F.col("ok")).select("batch_id", "ord"), "batch_id", "inner")
    while state.where(F.col("status") == "undecided").limit(1).count():
        per_key = (claims.join(state.select("batch_id", "status"), "batch_id", "inner")
                   .groupBy("key")
                   .agg(F.min(F.when(F.col("status") == "applied", F.col("ord"))).alias("first_applied"),
                        F.min(F.when(F.col("status") == "undecided", F.col("ord"))).alias("first_open")))
        verdict = (claims.join(per_key, "key", "inner")
                   .groupBy("batch_id")
                   .agg(F.max(F.coalesce(F.col("first_applied") < F.col("ord"), F.lit(False))).alias("blocked"),
                        F.max(F.coalesce(F.col("first_open") < F.col("ord"), F.lit(False))).alias("waiting")))
        state = (state.join(verdict, "batch_id", "left")
                 .select("batch_id", "ord",
                         F.when(F.col("status") != "undecided", F.col("status"))
                         .when(F.coalesce("blocked", F.lit(False)), F.lit("rejected"))
                         .when(F.coalesce("waiting", F.lit(False)), F.lit("undecided"))
                         .otherwise(F.lit("applied")).alias("status"))
                 .checkpoint())
    return state


def decide_unit_batches(t: Tables, auth: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Unit inserts with ``own_error``, and the batches with their ``status``.

    The checked requests feed the batch table, the key table, every resolution
    round and the final decisions, so they are materialised once.
    """
    ensure_checkpoint_dir(t.spark)
    checked = unit_insert_checks(t, auth).checkpoint(eager=True)
    batches = (checked.groupBy("batch_id")
               .agg(F.min("seq").alias("first_seq"), F.max(F.col("own_fail")).alias("any_fail"))
               .select("batch_id", F.struct("first_seq", "batch_id").alias("ord"),
                       (~F.col("any_fail")).alias("ok")))
    keys = (checked.where(F.col("cluster_id").isNotNull() & F.col("unit_number").isNotNull())
            .select("batch_id", F.struct("cluster_id", "unit_number").alias("key")).distinct())
    state = resolve_batches(keys, batches)
    applied = state.where(F.col("status") == "applied").select("batch_id", "ord")
    first_applied = (keys.join(applied, "batch_id").groupBy("key")
                     .agg(F.min("ord").alias("taken_from")))
    reqs = (checked.join(batches.select("batch_id", "ord"), "batch_id")
            .withColumn("key", F.struct("cluster_id", "unit_number"))
            .join(first_applied, "key", "left")
            .withColumn("own_error", F.coalesce("own_error", F.when(
                F.col("taken_from") < F.col("ord"), F.lit(CONFLICT)))))
    return reqs, state


def unit_rows(applied: DataFrame, as_of=None) -> DataFrame:
    """Table rows of applied unit inserts that have their ``new_id``; construction has not started."""
    v, stamp, area = F.col("v"), _stamp(as_of), T.DecimalType(10, 2)
    return applied.select(
        F.col("new_id").alias("id"), "cluster_id", "unit_number",
        F.when(B.is_text(v, "house_type"), B.get_as(v, "house_type", "string")).alias("house_type"),
        B.get_as(v, "land_area", "decimal(38,10)").cast(area).alias("land_area"),
        B.get_as(v, "building_area", "decimal(38,10)").cast(area).alias("building_area"),
        F.lit(NOT_STARTED).alias("build_status"), F.lit(0).cast("short").alias("progress_pct"),
        stamp.alias("created_at"), stamp.alias("updated_at"), "seq")


def bulk_unit_load(t: Tables, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Per batch of unit inserts: requests, failing requests and whether it was applied."""
    reqs, state = decide_unit_batches(t)
    out = (reqs.groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("requests"), F.count("own_error").alias("failed"))
           .join(state.select("batch_id", (F.col("status") == "applied").alias("applied")), "batch_id")
           .select("batch_id", "requests", "failed", "applied"))
    if out_dir is not None:
        applied = state.where(F.col("status") == "applied").select("batch_id")
        new_units = unit_rows(reqs.join(applied, "batch_id", "left_semi")
                              .join(_new_ids(t), "request_id", "inner"), as_of)
        write_tables(out_dir, {"units": t.units.unionByName(new_units)})
    return out


# --- media uploads -----------------------------------------------------------------------

def upload_checks(t: Tables) -> DataFrame:
    """Media inserts with ``fail``: whether a file's metadata breaks a rule on its own."""
    r = _requests(t, "media", C.INSERT)
    v = F.col("v")
    present = lambda f: B.has_key(F.col("keys"), f)
    units = t.units.select(F.col("id").alias("unit_ref"), F.lit(True).alias("unit_ok"))
    reports = t.progress.select(F.col("id").alias("report_ref"), F.lit(True).alias("report_ok"))
    size = B.get_as(v, "size_bytes", "decimal(38,10)")
    r = (r.withColumn("unit_ref", F.when(B.is_text(v, "unit_id"), B.get_as(v, "unit_id", "string")))
         .withColumn("report_ref", F.when(B.is_text(v, "progress_id"), B.get_as(v, "progress_id", "string")))
         .join(units, "unit_ref", "left").join(reports, "report_ref", "left"))
    whole_size = (B.is_number(v, "size_bytes") & F.coalesce((size == F.floor(size)) & (size >= 0)
                                                            & (size <= MAX_FILE_BYTES), F.lit(False)))
    fail = (~F.coalesce(F.col("actor_role").isin("admin", "super_admin"), F.lit(False))
            | ~F.col("is_object")
            | ~F.coalesce(F.col("unit_ok"), F.lit(False))
            | ~F.coalesce(B.text_value(v, "kind").isin("photo", "video", "document")
                          & B.is_text(v, "kind"), F.lit(False))
            | ~(present("url") & ~B.is_json_null(v, "url"))
            | (present("size_bytes") & ~whole_size)
            | (present("progress_id") & ~B.is_json_null(v, "progress_id")
               & ~F.coalesce(F.col("report_ok"), F.lit(False))))
    return r.withColumn("fail", fail)


def upload_rows(accepted: DataFrame, as_of=None) -> DataFrame:
    """Table rows of accepted files that have their ``new_id``."""
    v, stamp = F.col("v"), _stamp(as_of)
    return accepted.select(
        F.col("new_id").alias("id"), F.col("unit_ref").alias("unit_id"),
        F.col("report_ref").alias("progress_id"), B.text_value(v, "kind").alias("kind"),
        B.text_value(v, "url").alias("url"), B.text_value(v, "storage_key").alias("storage_key"),
        B.text_value(v, "file_name").alias("file_name"),
        B.get_as(v, "size_bytes", "decimal(38,10)").try_cast("long").alias("size_bytes"),
        F.col("actor_id").alias("created_by"), stamp.alias("created_at"), "seq")


def media_upload_intake(t: Tables, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Per upload batch: files, total bytes and whether the whole batch is accepted.

    Given ``out_dir``, writes ``media`` with the accepted files and without those whose
    deletion an authorised actor asked for, and ``purge``, the storage keys of these.
    """
    r, v = upload_checks(t), F.col("v")
    size = B.get_as(v, "size_bytes", "decimal(38,10)")
    bytes_ = F.coalesce(F.when(B.is_number(v, "size_bytes"), size.try_cast("long")), F.lit(0))
    out = (r.groupBy("batch_id")
           .agg(F.count(F.lit(1)).alias("files"), F.sum(bytes_).cast("long").alias("total_bytes"),
                F.max("fail").alias("any_fail"))
           .select("batch_id", "files", "total_bytes",
                   ((F.col("files") >= 1) & (F.col("files") <= MAX_FILES_PER_UPLOAD)
                    & ~F.col("any_fail")).alias("accepted")))
    if out_dir is not None:
        accepted = out.where(F.col("accepted")).select("batch_id")
        new_rows = upload_rows(r.join(accepted, "batch_id", "left_semi")
                               .join(_new_ids(t), "request_id", "inner"), as_of)
        # Files that an earlier run stored are there already.
        new_rows = new_rows.join(t.media.select("id"), "id", "left_anti")
        asked = C.distinct_requests(t.change_requests.where((F.col("entity") == "media") & (F.col("op") == C.DELETE)))
        allowed = authorize_changes(t, asked).where("allowed").select("request_id")
        deletes = asked.join(allowed, "request_id").select(F.col("target_id").alias("id"))
        purge = t.media.join(deletes, "id", "left_semi").select("id", "storage_key")
        write_tables(out_dir, {"media": t.media.join(deletes, "id", "left_anti")
                               .unionByName(new_rows.select(*SCHEMAS["media"].fieldNames())),
                               "purge": purge})
    return out


def apply_company_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_company_changes(load_tables(spark, data_dir), None, shared_dir(spark, "companies"))


def bulk_unit_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk_unit_load(load_tables(spark, data_dir), None, shared_dir(spark, "bulk-units"))


def media_upload_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_upload_intake(load_tables(spark, data_dir), None, shared_dir(spark, "media-intake"))


#: Company inserts in SQL: first failing check, earliest valid request per new code wins.
APPLY_COMPANY_CHANGES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM change_requests
           WHERE entity = 'companies' AND op = 'insert'),
j AS (SELECT r.*, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj,
             us.role AS actor_role FROM r LEFT JOIN users us ON us.id = r.actor_id),
v AS (SELECT *,
             CASE WHEN obj THEN json_extract_string(body, '$.code') END AS code_value,
             CASE WHEN coalesce(actor_role <> 'super_admin', true) THEN 'FORBIDDEN'
                  WHEN NOT obj OR coalesce(json_type(body, '$.name'), 'NULL') = 'NULL'
                       OR coalesce(json_type(body, '$.code'), 'NULL') = 'NULL' THEN 'VALIDATION_ERROR'
             END AS first_error FROM j),
w AS (SELECT code_value, arg_min(request_id, (seq, request_id)) AS winner
      FROM v WHERE first_error IS NULL GROUP BY code_value)
SELECT v.request_id, v.seq,
       coalesce(v.first_error, CASE WHEN v.code_value IN (SELECT code FROM companies WHERE code IS NOT NULL)
                                         OR w.winner <> v.request_id THEN 'CONFLICT' END) IS NULL AS applied,
       coalesce(v.first_error, CASE WHEN v.code_value IN (SELECT code FROM companies WHERE code IS NOT NULL)
                                         OR w.winner <> v.request_id THEN 'CONFLICT' END) AS error
FROM v LEFT JOIN w ON w.code_value = v.code_value
"""

#: Media upload batches in SQL.
MEDIA_UPLOAD_INTAKE_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM change_requests WHERE entity = 'media' AND op = 'insert'),
j AS (SELECT r.*, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj,
             us.role AS actor_role FROM r LEFT JOIN users us ON us.id = r.actor_id),
f AS (SELECT *,
             CASE WHEN obj THEN json_type(body, '$.unit_id') END AS tu,
             CASE WHEN obj THEN json_extract_string(body, '$.unit_id') END AS vu,
             CASE WHEN obj THEN json_type(body, '$.kind') END AS tk,
             CASE WHEN obj THEN json_extract_string(body, '$.kind') END AS vk,
             CASE WHEN obj THEN json_type(body, '$.url') END AS turl,
             CASE WHEN obj THEN json_type(body, '$.size_bytes') END AS tsz,
             CASE WHEN obj AND json_type(body, '$.size_bytes') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  THEN json_extract(body, '$.size_bytes')::DOUBLE END AS vsz,
             CASE WHEN obj THEN json_type(body, '$.progress_id') END AS tpr,
             CASE WHEN obj THEN json_extract_string(body, '$.progress_id') END AS vpr
      FROM j),
c AS (SELECT batch_id, request_id, coalesce(vsz, 0) AS bytes,
             coalesce(actor_role NOT IN ('admin', 'super_admin'), true)
             OR NOT obj
             OR NOT coalesce(tu = 'VARCHAR' AND vu IN (SELECT id FROM units), false)
             OR NOT coalesce(tk = 'VARCHAR' AND vk IN ('photo', 'video', 'document'), false)
             OR coalesce(turl, 'NULL') = 'NULL'
             OR (tsz IS NOT NULL AND NOT coalesce(vsz = floor(vsz) AND vsz BETWEEN 0 AND 52428800, false))
             OR (tpr IS NOT NULL AND tpr <> 'NULL'
                 AND NOT coalesce(tpr = 'VARCHAR' AND vpr IN (SELECT id FROM progress), false)) AS fail
      FROM f)
SELECT batch_id, count(*)::BIGINT AS files, sum(bytes)::BIGINT AS total_bytes,
       count(*) BETWEEN 1 AND 10 AND NOT bool_or(fail) AS accepted
FROM c GROUP BY batch_id
"""


#: Bulk unit loads in SQL: request checks, then a recursive walk over batches in order
#: that carries the unit numbers taken by batches applied so far.
BULK_UNIT_LOAD_SQL = r"""
WITH RECURSIVE r AS (SELECT DISTINCT ON (request_id) * FROM change_requests
                     WHERE entity = 'units' AND op = 'insert'),
j AS (SELECT r.*, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj,
             us.role AS actor_role FROM r LEFT JOIN users us ON us.id = r.actor_id),
f AS (SELECT *,
        CASE WHEN obj AND json_type(body, '$.cluster_id') = 'VARCHAR'
             THEN json_extract_string(body, '$.cluster_id') END AS cid,
        CASE WHEN obj AND json_type(body, '$.unit_number') = 'VARCHAR'
             THEN json_extract_string(body, '$.unit_number') END AS num,
        CASE WHEN obj THEN json_type(body, '$.land_area') END AS tla,
        CASE WHEN obj AND json_type(body, '$.land_area') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN json_extract(body, '$.land_area')::DOUBLE END AS vla,
        CASE WHEN obj AND json_type(body, '$.building_area') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN json_extract(body, '$.building_area')::DOUBLE END AS vba,
        CASE WHEN obj THEN json_type(body, '$.house_type') END AS tht,
        CASE WHEN obj THEN json_type(body, '$.progress_pct') END AS tpp,
        CASE WHEN obj AND json_type(body, '$.progress_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
             THEN json_extract(body, '$.progress_pct')::DOUBLE END AS vpp
      FROM j),
k AS (SELECT *, CASE WHEN cid IS NOT NULL AND num IS NOT NULL THEN cid || chr(31) || num END AS key,
             count(*) OVER (PARTITION BY batch_id, cid, num) AS dups FROM f),
c AS (SELECT *,
        coalesce(actor_role <> 'admin', true)
        OR NOT obj
        OR NOT coalesce(regexp_full_match(cid, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
                        AND cid IN (SELECT id FROM clusters), false)
        OR NOT coalesce(length(num) >= 1, false)
        OR NOT coalesce(vla > 0, false) OR NOT coalesce(vba > 0, false)
        OR (tht IS NOT NULL AND tht <> 'VARCHAR')
        OR (tpp IS NOT NULL AND NOT coalesce(vpp BETWEEN 0 AND 100, false))
        OR coalesce((cid, num) IN (SELECT (cluster_id, unit_number) FROM units), false)
        OR (cid IS NOT NULL AND num IS NOT NULL AND dups > 1) AS own_fail
      FROM k),
b AS (SELECT batch_id, row_number() OVER (ORDER BY min(seq), batch_id) AS n, NOT bool_or(own_fail) AS ok,
             list(DISTINCT key) FILTER (WHERE key IS NOT NULL) AS keys
      FROM c GROUP BY batch_id),
walk(n, batch_id, applied, taken_before, taken_after) AS (
  SELECT 0, NULL::VARCHAR, false, []::VARCHAR[], []::VARCHAR[]
  UNION ALL
  SELECT b.n, b.batch_id,
         b.ok AND NOT list_has_any(w.taken_after, coalesce(b.keys, [])),
         w.taken_after,
         CASE WHEN b.ok AND NOT list_has_any(w.taken_after, coalesce(b.keys, []))
              THEN list_concat(w.taken_after, coalesce(b.keys, [])) ELSE w.taken_after END
  FROM walk w JOIN b ON b.n = w.n + 1)
SELECT c.batch_id, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE c.own_fail OR coalesce(list_contains(w.taken_before, c.key), false))::BIGINT AS failed,
       any_value(w.applied) AS applied
FROM c JOIN walk w ON w.batch_id = c.batch_id
GROUP BY c.batch_id
"""
