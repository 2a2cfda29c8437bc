"""Jobs over the queue of change requests: intake, checks, outcomes and merged patches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions import body as B
from estate_analytics.operators import changes as C
from estate_analytics.session import shared_dir
from estate_analytics.sources.schemas import ENTITIES, writable_columns
from estate_analytics.sources.tables import Tables, load_tables


def change_request_intake(t: Tables, quarantine_dir: str | None = None) -> DataFrame:
    """Parsed requests with the fields each body sets; bodies that are not JSON
    objects are written to ``quarantine_dir`` when one is given."""
    r = C.intake(t.change_requests)
    if quarantine_dir is not None:
        (r.where(~F.col("body_ok"))
         .select(*t.change_requests.columns)
         .write.mode("overwrite").parquet(quarantine_dir))
    return r.select("request_id", "batch_id", "seq", "entity", "op", "body_ok", "fields",
                    "unknown_fields")


def validate_user_registrations(t: Tables) -> DataFrame:
    out = C.validated(t.change_requests, "users", C.INSERT, C.user_registration_errors())
    return out.select("request_id", "errors", "valid")


def validate_progress_requests(t: Tables) -> DataFrame:
    out = C.validated(t.change_requests, "progress", C.INSERT, C.progress_request_errors())
    return out.select("request_id", "errors", "valid")


def change_outcomes(t: Tables) -> DataFrame:
    return C.change_outcomes(t, t.change_requests)


def merge_unit_patches(t: Tables) -> DataFrame:
    """Per unit, all queued patches merged field by field (house type and percent)."""
    units = t.units.select(F.col("id").alias("target_id"), "house_type", "progress_pct")
    patches = (C.parse_bodies(C.distinct_requests(
        t.change_requests.where((F.col("entity") == "units") & (F.col("op") == C.PATCH))))
        .where(F.col("is_object"))
        .join(units.select("target_id"), "target_id", "left_semi"))
    v = F.col("v")
    percent = B.get_as(v, "progress_pct", "decimal(38,10)")
    fields = {
        "house_type": F.when(B.is_text(v, "house_type"), B.get_as(v, "house_type", "string")),
        "progress_pct": F.when(B.is_number(v, "progress_pct") & (percent == F.floor(percent)), percent.try_cast("int")),
    }
    merged = C.merge_patches(patches, fields)
    out = merged.join(units, "target_id", "inner")
    pick = lambda name, stored: F.when(F.col(f"_{name}_set"), F.col(f"_{name}.x")).otherwise(stored)
    return out.select(F.col("target_id").alias("unit_id"),
                      pick("house_type", F.col("house_type")).alias("house_type"),
                      pick("progress_pct", F.col("progress_pct").cast("int")).cast("int")
                      .alias("progress_pct"),
                      F.col("patches").cast("long"))


def assign_row_ids(t: Tables) -> DataFrame:
    return C.assign_row_ids(t.change_requests)


def conform_records(t: Tables, as_of=None) -> DataFrame:
    """Every request body as a typed row of its entity, shown as JSON with nulls kept.

    ``record`` holds the conformed columns (numeric text coerced, insert
    defaults filled, unknown fields dropped); ``set_fields`` the known keys the
    body set; ``type_errors`` the fields whose value could not be converted.
    """
    parts = []
    for entity in ENTITIES:
        typed = C.conform(t.change_requests, entity, as_of)
        columns = [c for c in typed.columns if c not in (
            "request_id", "batch_id", "seq", "entity", "op", "target_id", "actor_id", "is_object",
            "set_fields", "type_errors")]
        parts.append(typed.select(
            "request_id", "entity", "op", "is_object", "set_fields", "type_errors",
            F.to_json(F.struct(*columns), {"ignoreNullFields": "false"}).alias("record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def change_request_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_request_intake(load_tables(spark, data_dir),
                                 os.path.join(shared_dir(spark, "intake"), "quarantine"))


def validate_user_registrations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_user_registrations(load_tables(spark, data_dir))


def validate_progress_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validate_progress_requests(load_tables(spark, data_dir))


def change_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_outcomes(load_tables(spark, data_dir))


def merge_unit_patches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_unit_patches(load_tables(spark, data_dir))


def assign_row_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_row_ids(load_tables(spark, data_dir))


def conform_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_records(load_tables(spark, data_dir))


def _known_lists_sql() -> str:
    cases = " ".join(
        f"WHEN '{e}' THEN [{', '.join(repr(c) for c in writable_columns(e))}]" for e in ENTITIES)
    return f"CASE r.entity {cases} END"


#: Outcome of each patch and delete, with the body read by DuckDB's JSON functions.
CHANGE_OUTCOMES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM change_requests WHERE op IN ('patch', 'delete')),
ids AS ({" UNION ALL ".join(f"SELECT DISTINCT '{e}' AS entity, id FROM {e}" for e in ENTITIES)}),
k AS (SELECT r.*, CASE WHEN json_valid(r.body) THEN CASE WHEN json_type(r.body) = 'OBJECT'
                       THEN json_keys(r.body) END END AS body_keys FROM r)
SELECT r.request_id, r.entity, r.op,
       CASE WHEN NOT EXISTS (SELECT 1 FROM ids WHERE ids.entity = r.entity AND ids.id = r.target_id)
            THEN 'not_found'
            WHEN r.op = 'patch' AND NOT coalesce(list_has_any(r.body_keys, {_known_lists_sql()}), false)
            THEN 'empty'
            ELSE 'applicable' END AS outcome
FROM k r
"""


#: User registration checks in SQL; the email rule is split into a full-match
#: pattern plus "no leading dot" and "no two dots in a row".
VALIDATE_USER_REGISTRATIONS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM change_requests
           WHERE entity = 'users' AND op = 'insert'),
j AS (SELECT request_id, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj FROM r),
f AS (SELECT request_id, obj,
             CASE WHEN obj THEN json_type(body, '$.name') END AS tn,
             CASE WHEN obj THEN json_extract_string(body, '$.name') END AS vn,
             CASE WHEN obj THEN json_type(body, '$.email') END AS te,
             CASE WHEN obj THEN json_extract_string(body, '$.email') END AS ve,
             CASE WHEN obj THEN json_type(body, '$.phone') END AS tp,
             CASE WHEN obj THEN json_extract_string(body, '$.phone') END AS vp,
             CASE WHEN obj THEN json_type(body, '$.role') END AS tr,
             CASE WHEN obj THEN json_extract_string(body, '$.role') END AS vr
      FROM j),
e AS (SELECT request_id,
        CASE WHEN NOT obj THEN ['body'] ELSE list_sort(list_filter([
          CASE WHEN NOT coalesce(tn = 'VARCHAR' AND length(vn) >= 2, false) THEN 'name' END,
          CASE WHEN NOT coalesce(te = 'VARCHAR'
                                 AND regexp_full_match(ve, '[A-Za-z0-9_''+\-.]*[A-Za-z0-9_+\-]@([A-Za-z0-9][A-Za-z0-9\-]*\.)+[A-Za-z]{2,}')
                                 AND NOT starts_with(ve, '.') AND NOT contains(ve, '..'), false)
               THEN 'email' END,
          CASE WHEN tp IS NOT NULL AND NOT coalesce(tp = 'VARCHAR' AND regexp_full_match(vp, '[0-9]+'), false)
               THEN 'phone' END,
          CASE WHEN tr IS NOT NULL AND NOT coalesce(tr = 'VARCHAR' AND vr IN ('super_admin', 'admin', 'customer'), false)
               THEN 'role' END], lambda x: x IS NOT NULL)) END AS errors
      FROM f)
SELECT request_id, errors, len(errors) = 0 AS valid FROM e
"""

#: Site-report insert checks in SQL.
VALIDATE_PROGRESS_REQUESTS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, body FROM change_requests
           WHERE entity = 'progress' AND op = 'insert'),
j AS (SELECT request_id, body, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj FROM r),
f AS (SELECT request_id, obj,
             CASE WHEN obj THEN json_type(body, '$.unit_id') END AS tu,
             CASE WHEN obj THEN json_extract_string(body, '$.unit_id') END AS vu,
             CASE WHEN obj THEN json_type(body, '$.stage') END AS ts,
             CASE WHEN obj THEN json_extract_string(body, '$.stage') END AS vs,
             CASE WHEN obj THEN json_type(body, '$.progress_pct') END AS tp,
             CASE WHEN obj AND json_type(body, '$.progress_pct') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                  THEN json_extract(body, '$.progress_pct')::DOUBLE END AS vp,
             CASE WHEN obj THEN json_type(body, '$.reported_on') END AS td,
             CASE WHEN obj THEN json_extract_string(body, '$.reported_on') END AS vd,
             CASE WHEN obj THEN json_type(body, '$.note') END AS tnote
      FROM j),
e AS (SELECT request_id,
        CASE WHEN NOT obj THEN ['body'] ELSE list_sort(list_filter([
          CASE WHEN NOT coalesce(tu = 'VARCHAR' AND regexp_full_match(vu,
                 '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'), false)
               THEN 'unit_id' END,
          CASE WHEN NOT coalesce(ts = 'VARCHAR' AND length(vs) >= 1, false) THEN 'stage' END,
          CASE WHEN NOT coalesce(vp = floor(vp) AND vp BETWEEN 0 AND 100, false) THEN 'progress_pct' END,
          CASE WHEN NOT coalesce(td = 'VARCHAR' AND regexp_full_match(vd, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                 AND try_strptime(vd, '%Y-%m-%d') IS NOT NULL, false)
               THEN 'reported_on' END,
          CASE WHEN tnote IS NOT NULL AND tnote <> 'VARCHAR' THEN 'note' END], lambda x: x IS NOT NULL)) END AS errors
      FROM f)
SELECT request_id, errors, len(errors) = 0 AS valid FROM e
"""


def _known_fields_sql(entity_col: str) -> str:
    cases = " ".join(
        f"WHEN '{e}' THEN [{', '.join(repr(c) for c in writable_columns(e))}]" for e in ENTITIES)
    return f"coalesce(CASE {entity_col} {cases} END, []::VARCHAR[])"


#: Intake in SQL: body status, sorted keys (null-valued ones included) and unknown keys.
CHANGE_REQUEST_INTAKE_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM change_requests),
j AS (SELECT *, coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS obj FROM r),
k AS (SELECT *, CASE WHEN op = 'delete' THEN body IS NULL
                     ELSE op IN ('insert', 'patch') AND obj END AS body_ok FROM j)
SELECT request_id, batch_id, seq, entity, op, body_ok,
       CASE WHEN body_ok AND op <> 'delete' THEN list_sort(list_distinct(json_keys(body)))
            ELSE []::VARCHAR[] END AS fields,
       CASE WHEN body_ok AND op <> 'delete'
            THEN list_sort(list_distinct(list_filter(json_keys(body),
                   lambda x: NOT list_contains({_known_fields_sql("entity")}, x))))
            ELSE []::VARCHAR[] END AS unknown_fields
FROM k
"""


#: Field-by-field merge of unit patches in SQL; arg_max_null keeps an explicit null.
MERGE_UNIT_PATCHES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM change_requests WHERE entity = 'units' AND op = 'patch'),
o AS (SELECT * FROM r WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
                        AND target_id IN (SELECT id FROM units)),
f AS (SELECT target_id, seq, request_id,
             json_type(body, '$.house_type') AS tht, json_extract_string(body, '$.house_type') AS vht,
             json_type(body, '$.progress_pct') AS tpp, json_extract(body, '$.progress_pct') AS vpp FROM o)
SELECT u.id AS unit_id,
       CASE WHEN count(tht) > 0
            THEN arg_max_null(CASE WHEN tht = 'VARCHAR' THEN vht END, (f.seq, f.request_id)) FILTER (WHERE tht IS NOT NULL)
            ELSE any_value(u.house_type) END AS house_type,
       CASE WHEN count(tpp) > 0
            THEN arg_max_null(CASE WHEN tpp IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND vpp::DOUBLE = trunc(vpp::DOUBLE)
                                   THEN vpp::DOUBLE::INTEGER END,
                              (f.seq, f.request_id)) FILTER (WHERE tpp IS NOT NULL)
            ELSE any_value(u.progress_pct)::INTEGER END AS progress_pct,
       count(*)::BIGINT AS patches
FROM f JOIN units u ON u.id = f.target_id
GROUP BY u.id
"""
