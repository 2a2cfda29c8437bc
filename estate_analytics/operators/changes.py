"""Queued change requests: intake, validation, conforming, patch merging and ids.

A request is ``(request_id, batch_id, seq, entity, op, target_id, actor_id,
body, submitted_at)``. Whole repeated requests collapse to one. Bodies are JSON
objects read through :mod:`estate_analytics.functions.body`, so "absent",
"null", "text" and "number" stay distinct: a patch keeps absent fields and
clears explicit nulls, and validation can refuse ``"45.5"`` where a number is
required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions import body as B
from estate_analytics.functions.expr import is_uuid, stable_uuid
from estate_analytics.sources.schemas import ENTITIES, SCHEMAS, writable_columns

INSERT, PATCH, DELETE = "insert", "patch", "delete"

#: Email: a local part of letters, digits and _ ' + - . not starting with a dot,
#: without two dots in a row and not ending in a dot or apostrophe; '@'; labels
#: (letter or digit, then letters, digits or hyphens) each followed by a dot;
#: then two or more letters.
EMAIL_REGEX = (r"\A(?!\.)(?!.*\.\.)[A-Za-z0-9_'+\-.]*[A-Za-z0-9_+\-]"
               r"@([A-Za-z0-9][A-Za-z0-9\-]*\.)+[A-Za-z]{2,}\z")
DIGITS_REGEX = r"\A[0-9]+\z"
ISO_DATE_REGEX = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
ROLES = ("super_admin", "admin", "customer")


def distinct_requests(changes: DataFrame) -> DataFrame:
    """One row per request id (rows equal in request id are whole copies)."""
    return changes.dropDuplicates(["request_id"])


def known_fields_map() -> Column:
    """entity -> array of the columns a body may set."""
    pairs = []
    for e in ENTITIES:
        pairs += [F.lit(e), F.array(*[F.lit(c) for c in writable_columns(e)])]
    return F.create_map(*pairs)


def parse_bodies(changes: DataFrame) -> DataFrame:
    """Add ``keys`` (top-level keys, null values included), ``v`` (the parsed body)
    and ``is_object``."""
    return (changes.withColumn("keys", B.body_keys("body"))
            .withColumn("is_object", B.is_object("body"))
            .withColumn("v", B.parsed("body")))


def intake(changes: DataFrame) -> DataFrame:
    """Distinct requests with body status, the fields each body sets and the unknown ones."""
    r = parse_bodies(distinct_requests(changes))
    body_ok = F.when(F.col("op") == DELETE, F.col("body").isNull()).otherwise(
        F.col("op").isin(INSERT, PATCH) & F.col("is_object"))
    fields = F.when(body_ok & (F.col("op") != DELETE),
                    F.array_sort(F.array_distinct(F.col("keys")))).otherwise(
        F.array().cast("array<string>"))
    known = F.coalesce(F.element_at(known_fields_map(), F.col("entity")),
                       F.array().cast("array<string>"))
    return (r.withColumn("body_ok", body_ok).withColumn("fields", fields)
            .withColumn("unknown_fields", F.array_sort(F.array_except("fields", known))))


# --- field checks ----------------------------------------------------------------------

def _err(cond: Column, name: str) -> Column:
    return F.when(cond, F.lit(name))


def _errors(body_is_object: Column, checks: list[Column]) -> Column:
    """Sorted names of failing fields; only 'body' when the body is not an object."""
    listed = F.array_sort(F.array_compact(F.array(*checks)))
    return F.when(~body_is_object, F.array(F.lit("body"))).otherwise(listed)


def _present(field: str) -> Column:
    return B.has_key(F.col("keys"), field)


def _text(field: str) -> Column:
    return F.when(B.is_text(F.col("v"), field), B.get_as(F.col("v"), field, "string"))


def user_registration_errors() -> Column:
    """Field errors of a user insert: name, email, phone, role."""
    v = F.col("v")
    name_ok = B.is_text(v, "name") & (F.length(_text("name")) >= 2)
    email_ok = B.is_text(v, "email") & F.coalesce(_text("email").rlike(EMAIL_REGEX), F.lit(False))
    phone_ok = B.is_text(v, "phone") & F.coalesce(_text("phone").rlike(DIGITS_REGEX), F.lit(False))
    role_ok = B.is_text(v, "role") & F.coalesce(_text("role").isin(*ROLES), F.lit(False))
    return _errors(F.col("is_object"), [
        _err(~name_ok, "name"), _err(~email_ok, "email"),
        _err(_present("phone") & ~phone_ok, "phone"), _err(_present("role") & ~role_ok, "role")])


def _whole_number_in(field: str, lo: int, hi: int) -> Column:
    v = F.col("v")
    x = B.get_as(v, field, "decimal(38,10)")
    return (B.is_number(v, field) & x.isNotNull() & (x == F.floor(x)) & (x >= lo) & (x <= hi))


def real_iso_date(c: Column) -> Column:
    """A YYYY-MM-DD text naming a real calendar day ('2024-02-30' fails)."""
    return F.coalesce(c.rlike(ISO_DATE_REGEX) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def progress_request_errors() -> Column:
    """Field errors of a site-report insert: unit id, stage, percent, date, note."""
    v = F.col("v")
    unit_ok = B.is_text(v, "unit_id") & is_uuid(_text("unit_id"))
    stage_ok = B.is_text(v, "stage") & (F.length(_text("stage")) >= 1)
    pct_ok = _whole_number_in("progress_pct", 0, 100)
    date_ok = B.is_text(v, "reported_on") & real_iso_date(_text("reported_on"))
    note_ok = B.is_text(v, "note")
    return _errors(F.col("is_object"), [
        _err(~unit_ok, "unit_id"), _err(~stage_ok, "stage"), _err(~pct_ok, "progress_pct"),
        _err(~date_ok, "reported_on"), _err(_present("note") & ~note_ok, "note")])


def validated(changes: DataFrame, entity: str, op: str, errors: Column) -> DataFrame:
    """Distinct requests of one entity and operation with their ``errors`` and ``valid`` flag."""
    r = parse_bodies(distinct_requests(changes.where((F.col("entity") == entity)
                                                     & (F.col("op") == op))))
    return (r.withColumn("errors", errors)
            .withColumn("valid", F.size("errors") == 0))


# --- typed values ----------------------------------------------------------------------

def typed_value(field: str, dtype: T.DataType) -> Column:
    """A body field as ``dtype``, coercing numeric text ("45.5") for numeric columns.

    Integer columns refuse fractions (12.5 is null, not 12); dates accept only
    real ISO days. Absent, null and unconvertible values are null.
    """
    v = F.col("v")
    if isinstance(dtype, (T.ShortType, T.IntegerType, T.LongType)):
        x = F.coalesce(F.when(B.is_number(v, field), B.get_as(v, field, "decimal(38,10)")),
                       F.when(B.is_text(v, field), _text(field).try_cast("decimal(38,10)")))
        return F.when(x == F.floor(x), x).try_cast(dtype)
    if isinstance(dtype, T.DecimalType):
        x = F.coalesce(F.when(B.is_number(v, field), B.get_as(v, field, "decimal(38,10)")),
                       F.when(B.is_text(v, field), _text(field).try_cast("decimal(38,10)")))
        return x.try_cast(dtype)
    if isinstance(dtype, T.DateType):
        s = _text(field)
        return F.when(real_iso_date(s), F.try_to_date(s, "yyyy-MM-dd"))
    if isinstance(dtype, T.BooleanType):
        return B.get_as(v, field, "boolean")
    return _text(field)


def convertible(field: str, dtype: T.DataType) -> Column:
    """True when a present, non-null field converts to ``dtype``."""
    return typed_value(field, dtype).isNotNull()


#: Values filled in on insert when the body does not give them.
INSERT_DEFAULTS = {
    "users": {"role": "customer", "status": "active"},
    "projects": {"status": "active"},
    "clusters": {"planned_units": 0},
    "units": {"build_status": "not_started", "progress_pct": 0},
    "assignments": {"status": "active", "paid_total": 0, "term_months": 0},
    "progress": {"progress_pct": 0},
}

#: Date columns that default to the day of the run on insert.
TODAY_DEFAULTS = {"assignments": "purchased_on", "payments": "paid_on", "progress": "reported_on"}


def conform(changes: DataFrame, entity: str, as_of=None) -> DataFrame:
    """Typed rows of one entity from request bodies.

    Each writable column becomes a typed value; for inserts, absent columns get
    their defaults (today for the business date); unknown fields are dropped.
    ``set_fields`` lists the body's known keys (what a patch changes) and
    ``type_errors`` the present, non-null fields that failed to convert.
    """
    schema = SCHEMAS[entity]
    cols = [f for f in schema.fields if f.name in writable_columns(entity)]
    r = parse_bodies(distinct_requests(changes.where(F.col("entity") == entity)))
    is_insert = F.col("op") == INSERT
    today = F.lit(as_of).cast("date") if as_of is not None else F.current_date()
    out = []
    errs = []
    for f in cols:
        value = typed_value(f.name, f.dataType)
        default = INSERT_DEFAULTS.get(entity, {}).get(f.name)
        if TODAY_DEFAULTS.get(entity) == f.name:
            value = F.when(is_insert & ~_present(f.name), today).otherwise(value)
        elif default is not None:
            value = F.when(is_insert & ~_present(f.name), F.lit(default).cast(f.dataType)).otherwise(value)
        if entity == "projects" and f.name == "description":
            value = F.when(is_insert, F.nullif(value, F.lit(""))).otherwise(value)
        out.append(value.cast(f.dataType).alias(f.name))
        bad = _present(f.name) & ~B.is_json_null(F.col("v"), f.name) & ~convertible(f.name, f.dataType)
        errs.append(_err(bad, f.name))
    known = F.array(*[F.lit(f.name) for f in cols])
    return r.select("request_id", "batch_id", "seq", "entity", "op", "target_id", "actor_id",
                    "is_object", *out,
                    F.array_sort(F.array_intersect(F.coalesce("keys", F.array().cast("array<string>")),
                                                   known)).alias("set_fields"),
                    F.array_compact(F.array(*errs)).alias("type_errors"))


# --- outcomes, merges, ids -------------------------------------------------------------

def entity_ids(tables) -> DataFrame:
    """``(entity, target_id)`` for every stored row of the nine tables (payments once per id)."""
    parts = [tables[e].select(F.lit(e).alias("entity"), F.col("id").alias("target_id"))
             for e in ENTITIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def change_outcomes(tables, changes: DataFrame) -> DataFrame:
    """Label each patch and delete 'applicable', 'empty' or 'not_found'."""
    r = parse_bodies(distinct_requests(changes.where(F.col("op").isin(PATCH, DELETE))))
    found = entity_ids(tables).withColumn("found", F.lit(True))
    known = F.coalesce(F.element_at(known_fields_map(), F.col("entity")),
                       F.array().cast("array<string>"))
    sets_known = F.coalesce(F.size(F.array_intersect(F.col("keys"), known)) > 0, F.lit(False))
    outcome = (F.when(F.col("found").isNull(), F.lit("not_found"))
               .when((F.col("op") == PATCH) & ~(F.col("is_object") & sets_known), F.lit("empty"))
               .otherwise(F.lit("applicable")))
    return (r.join(found, ["entity", "target_id"], "left")
            .select("request_id", "entity", "op", outcome.alias("outcome")))


def merge_patches(patches: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Merge queued patches per target, field by field: the last write of a field wins.

    ``patches`` are parsed requests; ``fields`` maps a field to its value
    expression. For each field, the value comes from the patch with the
    greatest (seq, request_id) among those whose body has the key, so an absent
    key keeps and an explicit null clears. ``max_by`` ignores rows whose
    ordering key is null, and aggregates partially before the shuffle.
    """
    order = F.struct("seq", "request_id")
    aggs = [F.count(F.lit(1)).alias("patches")]
    for name, value in fields.items():
        aggs.append(F.max_by(F.struct(value.alias("x")), F.when(_present(name), order)).alias(f"_{name}"))
        aggs.append(F.max(_present(name)).alias(f"_{name}_set"))
    return patches.groupBy("target_id").agg(*aggs)


def assign_row_ids(changes: DataFrame) -> DataFrame:
    """A new UUID for every distinct insert request, the same on every run.

    The id is a hash of the request, its own id included, so requests that share
    entity, batch and position still differ. A stored row has this id only if an
    earlier run applied the request.
    """
    return distinct_requests(changes.where(F.col("op") == INSERT)).select(
        "request_id", "entity", stable_uuid("entity", "batch_id", "seq", "request_id").alias("new_id"))
