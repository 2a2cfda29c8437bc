"""Applying queued inserts, patches and deletes to a table as set operations.

A change set is applied as inserts, then patches, then deletes, each in
submission order. Every request gets the first failing check as its error:
``FORBIDDEN`` (see :mod:`estate_analytics.operators.authorize`),
``VALIDATION_ERROR`` (body, required fields, types, value rules),
``NOT_FOUND`` (target or referenced parent missing) or ``CONFLICT`` (a unique
key already held, or claimed by an earlier valid request).

* Inserts: row rules run before uniqueness, so an invalid request cannot take
  a key; among valid requests for the same key, the earliest (seq, request id)
  wins. That is one grouped minimum per key.
* Patches: each is decided on its own, in queue order. Unique keys are judged
  against the rows as the patches applied before left them
  (:mod:`estate_analytics.operators.claims`). The applied patches of a row are
  merged field by field (last write of a field wins, absent keeps, explicit
  null clears). Defaults never apply to patches.
* Deletes: entity-specific restrict / cascade / set-null rules
  (:mod:`estate_analytics.plans.deletes`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators import changes as C
from estate_analytics.operators.claims import refused_claims
from estate_analytics.sources.schemas import DOMAINS, SCHEMAS

FORBIDDEN, VALIDATION, NOT_FOUND, CONFLICT = "FORBIDDEN", "VALIDATION_ERROR", "NOT_FOUND", "CONFLICT"

#: Columns of every decision row.
RESULT_COLUMNS = ["request_id", "entity", "op", "target_id", "seq", "applied", "error", "new_id"]


def _len_at_least(c: str, n: int) -> Column:
    return F.length(F.col(c)) >= n


@dataclass(frozen=True)
class EntityRules:
    """What a change to one entity must satisfy."""
    entity: str
    patchable: tuple[str, ...]
    required: tuple[str, ...] = ()
    references: tuple[tuple[str, str], ...] = ()
    unique: tuple[tuple[tuple[str, ...], str | None], ...] = ()
    checks: dict[str, object] = field(default_factory=dict)
    #: Stored columns that the checks compare patched values with.
    compared: tuple[str, ...] = ()

    def rule_columns(self) -> list[Column]:
        """Row rules as 'ok' columns; a null value passes a rule, as in SQL checks."""
        out = []
        for column, allowed in DOMAINS.get(self.entity, {}).items():
            out.append(F.coalesce(F.col(column).isin(*allowed), F.col(column).isNull()))
        for check in self.checks.values():
            out.append(F.coalesce(check(), F.lit(True)))
        return out


#: Columns that a change may leave out but never set to null.
NEVER_NULL: dict[str, tuple[str, ...]] = {
    "users": ("name", "email", "role", "status"),
    "projects": ("company_id", "name", "location", "status"),
    "clusters": ("project_id", "name", "planned_units"),
    "units": ("cluster_id", "unit_number", "build_status", "progress_pct"),
    "assignments": ("user_id", "unit_id", "purchased_on", "status", "payment_method", "price", "paid_total"),
    "progress": ("unit_id", "stage", "progress_pct", "reported_on"),
}


def _clears_never_null(typed: DataFrame, entity: str, fields: Column) -> Column:
    """Whether one of the request's ``fields`` sets a never-null column to null."""
    found = F.lit(False)
    for c in NEVER_NULL.get(entity, ()):
        if c in typed.columns:
            found = found | (F.coalesce(F.array_contains(fields, c), F.lit(False)) & F.col(c).isNull())
    return found


RULES: dict[str, EntityRules] = {
    "users": EntityRules(
        "users", ("name", "phone", "status"), required=("name", "email"),
        references=(("company_id", "companies"),), unique=((("email",), None),),
        checks={"name": lambda: _len_at_least("name", 2),
                "email": lambda: F.col("email").rlike(C.EMAIL_REGEX),
                "phone": lambda: F.col("phone").rlike(C.DIGITS_REGEX)}),
    "projects": EntityRules(
        "projects", ("name", "location", "description", "status"), required=("name", "location"),
        references=(("company_id", "companies"),),
        checks={"name": lambda: _len_at_least("name", 3),
                "location": lambda: _len_at_least("location", 3)}),
    "clusters": EntityRules(
        "clusters", ("name", "planned_units", "project_id"), required=("project_id", "name"),
        references=(("project_id", "projects"),),
        checks={"name": lambda: _len_at_least("name", 2),
                "planned_units": lambda: F.col("planned_units") >= 0}),
    "units": EntityRules(
        "units", ("unit_number", "house_type", "land_area", "building_area", "build_status",
                  "progress_pct"),
        required=("cluster_id", "unit_number", "land_area", "building_area"),
        references=(("cluster_id", "clusters"),), unique=((("cluster_id", "unit_number"), None),),
        checks={"unit_number": lambda: _len_at_least("unit_number", 1),
                "land_area": lambda: F.col("land_area") > 0,
                "building_area": lambda: F.col("building_area") > 0,
                "progress_pct": lambda: F.col("progress_pct").between(0, 100)}),
    "assignments": EntityRules(
        "assignments", ("purchased_on", "status", "payment_method", "term_months", "mortgage_note",
                        "price"),
        required=("user_id", "unit_id", "payment_method", "price"),
        references=(("user_id", "users"), ("unit_id", "units")),
        unique=((("unit_id",), "active"),),
        checks={"price": lambda: F.col("price") >= 0,
                "paid_total": lambda: (F.col("paid_total") >= 0) & (F.col("paid_total") <= F.col("price")),
                "term_months": lambda: F.col("term_months") >= 0}, compared=("paid_total",)),
    "progress": EntityRules(
        "progress", ("stage", "progress_pct", "reported_on", "note", "unit_id"),
        required=("unit_id", "stage", "progress_pct", "reported_on"),
        references=(("unit_id", "units"),),
        checks={"stage": lambda: _len_at_least("stage", 1),
                "progress_pct": lambda: F.col("progress_pct").between(0, 100)}),
}


def _first_error(*pairs: tuple[Column, str]) -> Column:
    out = None
    for cond, code in pairs:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(code)) if out is None else out.when(c, F.lit(code))
    return out


def _key_struct(cols: tuple[str, ...]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _missing_reference(df: DataFrame, tables, rules: EntityRules, only_set: bool = False) -> DataFrame:
    """Add ``ref_missing``: a non-null reference whose parent does not exist."""
    df = df.withColumn("ref_missing", F.lit(False))
    for i, (column, parent) in enumerate(rules.references):
        keys = tables[parent].select(F.col("id").alias(column), F.lit(True).alias(f"_ref{i}")).distinct()
        df = df.join(keys, column, "left")
        miss = F.col(column).isNotNull() & F.col(f"_ref{i}").isNull()
        if only_set:
            miss = miss & F.array_contains(F.col("patched_fields"), column)
        df = df.withColumn("ref_missing", F.col("ref_missing") | miss).drop(f"_ref{i}")
    return df


def apply_inserts(tables, rules: EntityRules, changes: DataFrame, auth: DataFrame, new_ids: DataFrame,
                  as_of=None, fill: dict[str, Column] | None = None,
                  typed: DataFrame | None = None, materialise=None):
    """Decide inserts of one entity; returns (results, new rows in table layout).

    ``fill`` gives columns the library sets itself (e.g. the actor's company);
    ``typed`` may pass the entity's requests already conformed; ``materialise``
    (e.g. a checkpoint) is applied to the decisions so that the results and
    the new rows are derived from one computation.
    """
    entity = rules.entity
    if typed is None:
        typed = C.conform(changes, entity, as_of)
    typed = typed.where(F.col("op") == C.INSERT)
    typed = typed.join(auth.select("request_id", "allowed", "actor_company"), "request_id", "left")
    for column, value in (fill or {}).items():
        typed = typed.withColumn(column, value)
    required_missing = None
    for r in rules.required:
        m = F.col(r).isNull()
        required_missing = m if required_missing is None else required_missing | m
    rules_ok = F.lit(True)
    for ok in rules.rule_columns():
        rules_ok = rules_ok & ok
    typed = _missing_reference(typed, tables, rules)
    typed = typed.withColumn("pre_error", _first_error(
        (~F.coalesce(F.col("allowed"), F.lit(False)), FORBIDDEN),
        (~F.col("is_object") | (F.size("type_errors") > 0)
         | F.coalesce(required_missing, F.lit(False)) | ~rules_ok
         | _clears_never_null(typed, entity, F.col("set_fields")), VALIDATION),
        (F.col("ref_missing"), NOT_FOUND)))
    typed = typed.withColumn("conflict", F.lit(False))
    stored = tables[entity]
    for i, (cols, active_only) in enumerate(rules.unique):
        key = _key_struct(cols)
        held_rows = stored if active_only is None else stored.where(F.col("status") == active_only)
        held = held_rows.select(key.alias("_k")).distinct().withColumn(f"_held{i}", F.lit(True))
        part = F.lit(True) if active_only is None else (F.col("status") == active_only)
        claims = (typed.where(F.col("pre_error").isNull() & part)
                  .groupBy(key.alias("_k"))
                  .agg(F.min_by("request_id", F.struct("seq", "request_id")).alias(f"_win{i}")))
        typed = (typed.withColumn("_k", key).join(held, "_k", "left").join(claims, "_k", "left")
                 .withColumn("conflict", F.col("conflict") | (part & (
                     F.coalesce(F.col(f"_held{i}"), F.lit(False))
                     | F.coalesce(F.col(f"_win{i}") != F.col("request_id"), F.lit(False)))))
                 .drop("_k", f"_held{i}", f"_win{i}"))
    decided = (typed.withColumn("error", F.coalesce(F.col("pre_error"),
                                                    F.when(F.col("conflict"), F.lit(CONFLICT))))
               .withColumn("applied", F.col("error").isNull())
               .join(new_ids, "request_id", "left"))
    if materialise is not None:
        decided = materialise(decided)
    results = decided.select("request_id", "entity", "op", F.lit(None).cast("string").alias("target_id"),
                             "seq", "applied", "error",
                             F.when(F.col("applied"), F.col("new_id")).alias("new_id"))
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    schema = SCHEMAS[entity]
    cols = []
    for f in schema.fields:
        if f.name == "id":
            cols.append(F.col("new_id").alias("id"))
        elif f.name in ("created_at", "updated_at"):
            cols.append(stamp.cast(f.dataType).alias(f.name))
        elif f.name == "seq":
            cols.append(F.col("seq"))
        elif f.name == "created_by":
            cols.append(F.col("actor_id").alias("created_by"))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    new_rows = decided.where(F.col("applied")).select(*cols)
    return results, new_rows


def merge_applied(table: DataFrame, applied: DataFrame, fields: list[str], as_of=None) -> DataFrame:
    """``table`` with the ``fields`` that its applied patches set; changed rows get a new ``updated_at``.

    ``applied`` has ``target_id``, ``seq``, ``request_id``, ``set_fields`` and the typed ``fields``.
    """
    order = F.struct("seq", "request_id")
    aggs = [F.max("seq").alias("_seq")]
    for c in fields:
        when_set = F.when(F.array_contains("set_fields", c), order)
        aggs.append(F.max_by(F.struct(F.col(c).alias("x")), when_set).alias(f"_{c}"))
    merged = applied.groupBy(F.col("target_id").alias("id")).agg(*aggs)
    stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
    new = {c: F.when(F.col(f"_{c}").isNotNull(), F.col(f"_{c}.x").cast(table.schema[c].dataType)).otherwise(F.col(c))
           for c in fields}
    new["seq"] = F.greatest("seq", "_seq")
    if "updated_at" in table.columns:
        new["updated_at"] = F.when(F.col("_seq").isNotNull(), stamp).otherwise(F.col("updated_at"))
    return table.join(merged, "id", "left").withColumns(new).select(*table.columns)


def apply_patches(tables, rules: EntityRules, table: DataFrame, changes: DataFrame, auth: DataFrame,
                  as_of=None, typed: DataFrame | None = None, materialise=None):
    """Decide patches of one entity against ``table``; returns (results, patched table).

    ``materialise`` is applied to the decided patches so that the results and
    the patched table are derived from one computation.
    """
    entity = rules.entity
    patchable = list(rules.patchable)
    if typed is None:
        typed = C.conform(changes, entity, as_of)
    typed = typed.where(F.col("op") == C.PATCH)
    typed = typed.join(auth.select("request_id", "allowed"), "request_id", "left")
    stored = table.select(F.col("id").alias("target_id"), F.lit(True).alias("found"),
                          *[F.col(c).alias(f"_{c}") for c in rules.compared])
    typed = (typed.join(stored, "target_id", "left")
             .withColumns({c: F.col(f"_{c}") for c in rules.compared})
             .withColumn("patched_fields", F.array_intersect("set_fields", F.array(*[F.lit(c) for c in patchable])))
             .withColumn("bad_types", F.array_intersect("type_errors", F.col("patched_fields"))))
    fixed = [f.name for f in SCHEMAS[entity].fields
             if f.name in typed.columns and f.name not in (*patchable, *rules.compared, "seq")]
    typed = typed.withColumns({c: F.lit(None).cast(typed.schema[c].dataType) for c in fixed})
    rules_ok = F.lit(True)
    for ok in rules.rule_columns():
        rules_ok = rules_ok & ok
    typed = _missing_reference(typed, tables, rules, only_set=True)
    decided = typed.withColumn("pre_error", _first_error(
        (F.col("found").isNull(), NOT_FOUND),
        (~F.coalesce(F.col("allowed"), F.lit(False)), FORBIDDEN),
        (~F.col("is_object") | (F.size("bad_types") > 0) | ~rules_ok
         | _clears_never_null(typed, entity, F.col("patched_fields")), VALIDATION),
        (F.col("ref_missing"), NOT_FOUND))).drop("set_fields").withColumnRenamed("patched_fields", "set_fields")
    if materialise is not None:
        decided = materialise(decided)
    error = F.col("pre_error")
    for cols, active_only in rules.unique:
        key, exclusive = (cols, {}) if active_only is None else ((*cols, "status"), {"status": active_only})
        if not set(key) & set(patchable):
            continue
        claims = decided.where("pre_error is null").select("request_id", "seq", F.col("target_id").alias("id"),
                                                           "set_fields", *key)
        decided = decided.join(refused_claims(claims, table, key, exclusive).withColumn("_refused", F.lit(CONFLICT)),
                               "request_id", "left")
        error = F.coalesce(error, "_refused")
    decided = decided.withColumn("error", error).withColumn("applied", F.col("error").isNull())
    if materialise is not None:
        decided = materialise(decided)
    results = decided.select("request_id", "entity", "op", "target_id", "seq", "applied", "error",
                             F.lit(None).cast("string").alias("new_id"))
    return results, merge_applied(table, decided.where("applied"), patchable, as_of)
