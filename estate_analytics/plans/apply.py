"""Applying queued change sets to the domain tables.

Each ``apply_*`` job decides every request of its entity (inserts, then
patches, then deletes) and, given an output folder, writes the new tables.
Requests are authorised first (:mod:`estate_analytics.operators.authorize`),
then checked and applied with :mod:`estate_analytics.operators.apply`; deletes
use the restrict, cascade and set-null rules of
:mod:`estate_analytics.plans.deletes`. Derived values are refreshed only for
the keys a change touched: unit progress after report changes, amount paid
after payments.

Parquet has no UPDATE or MERGE, so a job returns new DataFrames and writes new
tables; nothing is changed in place, and no cross-table atomicity is promised.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators import apply as A
from estate_analytics.operators import changes as C
from estate_analytics.operators.admission import admit_payments
from estate_analytics.operators.authorize import authorize_changes
from estate_analytics.operators.references import clear_references, renewed
from estate_analytics.operators.rollups import refresh_touched
from estate_analytics.plans import deletes as D
from estate_analytics.plans import intake
from estate_analytics.session import ensure_checkpoint_dir, shared_dir
from estate_analytics.sources.files import write_tables
from estate_analytics.sources.schemas import MAX_FILES_PER_UPLOAD, SCHEMAS
from estate_analytics.sources.tables import Tables, load_tables

ENTITY_ORDER = ("companies", "users", "projects", "clusters", "units", "assignments", "payments",
                "progress", "media")


def _empty_results(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "request_id string, entity string, op string, target_id string, "
                                     "seq long, applied boolean, error string, new_id string")


def _delete_results(requests: DataFrame, auth: DataFrame, outcomes: DataFrame, key: str) -> DataFrame:
    """Map delete outcomes (removed / blocked / not_found) to request results."""
    decided = (requests.join(auth.select("request_id", "allowed"), "request_id", "left")
               .join(outcomes.select(F.col(key).alias("target_id"), "outcome"), "target_id", "left"))
    error = (F.when(F.col("outcome").isNull() | (F.col("outcome") == "not_found"), F.lit(A.NOT_FOUND))
             .when(~F.coalesce(F.col("allowed"), F.lit(False)), F.lit(A.FORBIDDEN))
             .when(F.col("outcome") == "blocked", F.lit(A.CONFLICT)))
    return decided.select("request_id", "entity", "op", "target_id", "seq",
                          error.isNull().alias("applied"), error.alias("error"),
                          F.lit(None).cast("string").alias("new_id"))


def _deletes(changes: DataFrame, entity: str) -> DataFrame:
    return C.distinct_requests(changes.where((F.col("entity") == entity) & (F.col("op") == C.DELETE)))


def _allowed_targets(requests: DataFrame, auth: DataFrame) -> DataFrame:
    return (requests.join(auth.where(F.col("allowed")).select("request_id"), "request_id", "left_semi")
            .select(F.col("target_id").alias("id")))


def _freeze(df: DataFrame) -> DataFrame:
    """Store ``df`` in the shared folder and cut its lineage.

    Each step of a change set builds on the tables of the previous step; without
    this the plan of the last step would contain every earlier step. Parquet
    files tell their size, so a large table is joined with the few rows that
    change without being shuffled.
    """
    path = shared_dir(df.sparkSession, "change-step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _applied_before(t: Tables, requests: DataFrame) -> DataFrame:
    """Results of the inserts whose rows an earlier run has stored."""
    ids = _freeze(C.assign_row_ids(requests).select("request_id", "entity", "new_id"))
    stored = _empty_results(t.spark).select("request_id", "new_id")
    for entity in ENTITY_ORDER:
        own = ids.where(F.col("entity") == entity).select("request_id", "new_id")
        stored = stored.unionByName(
            t[entity].select(F.col("id").alias("new_id")).join(own, "new_id").select("request_id", "new_id"))
    return C.distinct_requests(requests).join(stored.distinct(), "request_id").select(
        "request_id", "entity", "op", F.lit(None).cast("string").alias("target_id"), "seq",
        F.lit(True).alias("applied"), F.lit(None).cast("string").alias("error"), "new_id")


class ChangeRun:
    """One run over a change queue: current tables, authorisation and ids."""

    def __init__(self, t: Tables, changes: DataFrame | None = None, policy: str = "strict",
                 as_of=None):
        ensure_checkpoint_dir(t.spark)
        self.t = t
        self.results: list[tuple[str, DataFrame]] = []
        requests = t.change_requests if changes is None else changes
        done = _freeze(_applied_before(t, requests))
        self.add_result("done", done)
        self.changes = _freeze(requests.join(done.select("request_id"), "request_id", "left_anti")
                               .select(*requests.columns))
        self.as_of = as_of
        self.stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        self.auth = _freeze(authorize_changes(t, self.changes, policy))
        self.new_ids = _freeze(C.assign_row_ids(self.changes).select("request_id", "new_id"))
        # Which (entity, op) pairs occur: a bounded table of at most 27 rows.
        self.present = {(r.entity, r.op) for r in
                        self.changes.select("entity", "op").distinct().collect()}
        self._typed: dict[str, DataFrame] = {}
        #: Contracts removed by this run: ``user_id``, ``unit_id`` and the ``ended`` position in the queue.
        self.ended: DataFrame | None = None

    def has(self, entity: str, op: str) -> bool:
        return (entity, op) in self.present

    def typed(self, entity: str) -> DataFrame:
        """The entity's requests conformed to typed rows, parsed once per run."""
        if entity not in self._typed:
            self._typed[entity] = _freeze(C.conform(self.of(entity), entity, self.as_of))
        return self._typed[entity]

    def update(self, **frames: DataFrame) -> None:
        self.t = self.t.replace(**{k: _freeze(v) for k, v in frames.items()})

    def of(self, entity: str) -> DataFrame:
        return self.changes.where(F.col("entity") == entity)

    def insert(self, entity: str, fill=None) -> None:
        if not self.has(entity, C.INSERT):
            return
        res, rows = A.apply_inserts(self.t, A.RULES[entity], self.of(entity), self.auth,
                                    self.new_ids, self.as_of, fill, self.typed(entity), _freeze)
        self.add_result(entity, res)
        self.update(**{entity: self.t[entity].unionByName(rows)})

    def patch(self, entity: str) -> None:
        if not self.has(entity, C.PATCH):
            return
        res, table = A.apply_patches(self.t, A.RULES[entity], self.t[entity], self.of(entity),
                                     self.auth, self.as_of, self.typed(entity), _freeze)
        self.add_result(entity, res)
        self.update(**{entity: table})

    def add_result(self, entity: str, res: DataFrame) -> None:
        self.results.append((entity, _freeze(res)))

    def insert_batches(self, entity: str, decided: DataFrame, rows) -> None:
        """Record inserts that :mod:`estate_analytics.plans.intake` decided, and add their ``rows``."""
        decided = _freeze(decided.join(self.new_ids, "request_id", "left"))
        applied = F.col("error").isNull()
        self.add_result(entity, decided.select(
            "request_id", "entity", "op", "target_id", "seq", applied.alias("applied"), "error",
            F.when(applied, F.col("new_id")).alias("new_id")))
        self.update(**{entity: self.t[entity].unionByName(rows(decided.where(applied), self.as_of))})

    def result(self, since: int = 0) -> DataFrame:
        """Decisions so far, or those added after the first ``since`` steps."""
        frames = [df for _, df in self.results[since:]]
        out = frames[0] if frames else _empty_results(self.t.spark)
        for r in frames[1:]:
            out = out.unionByName(r)
        return out


# --- per entity --------------------------------------------------------------------------

def _companies(run: ChangeRun) -> None:
    if run.has("companies", C.INSERT):
        run.insert_batches("companies", intake.decide_companies(run.t.replace(change_requests=run.changes)),
                           intake.company_rows)


def _units(run: ChangeRun) -> None:
    """Unit inserts: each batch whole or not at all."""
    if run.has("units", C.INSERT):
        reqs, _ = intake.decide_unit_batches(run.t.replace(change_requests=run.changes), run.auth)
        run.insert_batches("units", intake.with_batch_errors(reqs), intake.unit_rows)


def _uploads(run: ChangeRun) -> None:
    """Media inserts: each upload whole or not at all, within the limit of files."""
    if not run.has("media", C.INSERT):
        return
    files = intake.upload_checks(run.t.replace(change_requests=run.changes))
    counts = files.groupBy("batch_id").agg(F.count(F.lit(1)).alias("files"))
    error = (F.when(~F.coalesce("allowed", F.lit(False)), F.lit(A.FORBIDDEN))
             .when(F.col("unit_ref").isNotNull() & F.col("unit_ok").isNull(), F.lit(A.NOT_FOUND))
             .when(F.col("fail") | (F.col("files") > MAX_FILES_PER_UPLOAD), F.lit(A.VALIDATION)))
    checked = (files.join(counts, "batch_id").join(run.auth.select("request_id", "allowed"), "request_id", "left")
               .withColumn("own_error", error))
    run.insert_batches("media", intake.with_batch_errors(checked), intake.upload_rows)


def _split_early(reqs: DataFrame, ended: DataFrame | None) -> tuple[DataFrame, DataFrame | None]:
    """Set aside deletes queued before the delete of a contract that held their target in place.

    ``ended`` holds ``target_id`` and ``ended``. Deletes are applied entity by
    entity, so without this an earlier request would profit from a later one.
    """
    if ended is None:
        return reqs, None
    last = ended.groupBy("target_id").agg(F.max("ended").alias("ended"))
    early = _freeze(reqs.join(last, "target_id").where(F.col("seq") < F.col("ended")).select(*reqs.columns))
    return reqs.join(early.select("request_id"), "request_id", "left_anti"), early


def _refuse_early(run: ChangeRun, entity: str, early: DataFrame | None) -> None:
    if early is not None:
        blocked = early.select("target_id").distinct().withColumn("outcome", F.lit("blocked"))
        run.add_result(entity, _delete_results(early, run.auth, blocked, "target_id"))


def _allowed(outcomes: DataFrame, reqs: DataFrame, auth: DataFrame, key: str) -> DataFrame:
    """Decisions for targets named by at least one authorised delete request."""
    ok = _allowed_targets(reqs, auth).withColumnRenamed("id", key)
    return outcomes.join(ok, key, "left_semi")


def _users(run: ChangeRun, inserts: bool = True, patches: bool = True, deletes: bool = True) -> None:
    if inserts:
        run.insert("users", fill=_insert_fill("users"))
    if patches:
        run.patch("users")
    if deletes and run.has("users", C.DELETE):
        ended = None if run.ended is None else run.ended.select(F.col("user_id").alias("target_id"), "ended")
        reqs, early = _split_early(_deletes(run.changes, "users"), ended)
        _refuse_early(run, "users", early)
        outcomes = _freeze(D.delete_users(run.t, reqs.select("target_id")))
        run.add_result("users", _delete_results(reqs, run.auth, outcomes, "user_id"))
        removed = _allowed(outcomes, reqs, run.auth, "user_id").where(F.col("outcome") == "removed")
        _apply_user_removal(run, removed.select("user_id"))


def _apply_user_removal(run: ChangeRun, removed: DataFrame) -> None:
    gone = removed.select(F.col("user_id").alias("id"))
    frames = {"users": run.t.users.join(gone, "id", "left_anti")}
    for name in ("projects", "assignments", "payments", "progress", "media"):
        frames[name] = clear_references(run.t[name], "created_by", gone, run.as_of)
    # No step follows: these tables are stored once, where the result is written.
    run.t = run.t.replace(**frames)


def _projects(run: ChangeRun, inserts: bool = True, patches: bool = True,
              deletes: bool = True) -> None:
    if inserts:
        run.insert("projects", fill=_insert_fill("projects"))
    if patches:
        run.patch("projects")
    if deletes and run.has("projects", C.DELETE):
        ended = None if run.ended is None else (
            run.ended.join(run.t.units.select(F.col("id").alias("unit_id"), "cluster_id"), "unit_id")
            .join(run.t.clusters.select(F.col("id").alias("cluster_id"), "project_id"), "cluster_id")
            .select(F.col("project_id").alias("target_id"), "ended"))
        reqs, early = _split_early(_deletes(run.changes, "projects"), ended)
        _refuse_early(run, "projects", early)
        listed = _freeze(D.delete_projects_cascade(run.t, reqs.select("target_id")))
        root = (listed.where(F.col("table_name") == "projects")
                .select(F.col("id").alias("project_id"), "outcome"))
        full = (reqs.select(F.col("target_id").alias("project_id")).distinct()
                .join(root, "project_id", "left")
                .select("project_id", F.coalesce("outcome", F.lit("not_found")).alias("outcome")))
        run.add_result("projects", _delete_results(reqs, run.auth, full, "project_id"))
        removed = (_allowed(listed.withColumnRenamed("root_project_id", "root"), reqs, run.auth, "root")
                   .where(F.col("outcome") == "removed"))
        frames = {}
        for name in ("projects", "clusters", "units", "progress", "media"):
            ids = removed.where(F.col("table_name") == name).select("id")
            frames[name] = run.t[name].join(ids, "id", "left_anti")
        frames["media"] = clear_references(frames["media"].select(*SCHEMAS["media"].fieldNames()), "progress_id",
                                           removed.where(F.col("table_name") == "progress"))
        run.update(**frames)


def _clusters(run: ChangeRun, inserts: bool = True, patches: bool = True,
              deletes: bool = True) -> None:
    if inserts:
        run.insert("clusters")
    if patches:
        run.patch("clusters")
    if deletes and run.has("clusters", C.DELETE):
        reqs = _deletes(run.changes, "clusters")
        outcomes = _freeze(D.delete_clusters(run.t, reqs.select("target_id")))
        run.add_result("clusters", _delete_results(reqs, run.auth, outcomes, "cluster_id"))
        ids = (_allowed(outcomes, reqs, run.auth, "cluster_id").where(F.col("outcome") == "removed")
               .select(F.col("cluster_id").alias("id")))
        run.update(clusters=run.t.clusters.join(ids, "id", "left_anti"))


def _assignments(run: ChangeRun, inserts: bool = True, patches: bool = True,
                 deletes: bool = True) -> None:
    if inserts:
        run.insert("assignments")
    if patches:
        run.patch("assignments")
    if deletes and run.has("assignments", C.DELETE):
        reqs = _deletes(run.changes, "assignments")
        exists = run.t.assignments.select(F.col("id").alias("target_id"), F.lit("removed").alias("outcome"))
        outcomes = reqs.select("target_id").distinct().join(exists, "target_id", "left")
        run.add_result("assignments", _delete_results(reqs, run.auth, outcomes, "target_id"))
        ids = _allowed_targets(reqs, run.auth)
        when = (reqs.join(run.auth.where(F.col("allowed")).select("request_id"), "request_id", "left_semi")
                .groupBy(F.col("target_id").alias("id")).agg(F.min("seq").alias("ended")))
        run.ended = _freeze(run.t.assignments.join(when, "id").select("user_id", "unit_id", "ended"))
        # A contract's payments go with it.
        run.update(
            assignments=run.t.assignments.join(ids, "id", "left_anti"),
            payments=run.t.payments.join(ids.select(F.col("id").alias("assignment_id")),
                                         "assignment_id", "left_anti"))


def _payments(run: ChangeRun) -> None:
    """Payment inserts: admitted in order against what each contract has already been paid."""
    if not run.has("payments", C.INSERT):
        return
    typed = run.typed("payments").where(F.col("op") == C.INSERT)
    typed = (typed.join(run.auth.select("request_id", "allowed"), "request_id", "left")
             .join(run.new_ids, "request_id", "left"))
    valid = typed.where(F.coalesce(F.col("allowed"), F.lit(False)) & F.col("is_object")
                        & (F.size("type_errors") == 0) & F.col("assignment_id").isNotNull()
                        & F.col("amount").isNotNull())
    feed = valid.select(F.col("new_id").alias("id"), "assignment_id", "amount", "seq")
    decisions = admit_payments(feed, run.t.assignments, start_from_stored=True)
    error = (F.when(~F.coalesce(F.col("allowed"), F.lit(False)), F.lit(A.FORBIDDEN))
             .when(F.col("reason").isNull() | (F.col("reason") == "invalid_amount")
                   | (F.col("reason") == "exceeds_price"), F.lit(A.VALIDATION))
             .when(F.col("reason") == "unknown_contract", F.lit(A.NOT_FOUND)))
    decided = typed.join(decisions.select(F.col("id").alias("new_id"), "reason", "admitted"), "new_id", "left")
    decided = decided.withColumn("error", F.when(F.col("admitted"), F.lit(None)).otherwise(error))
    run.add_result("payments", decided.select(
        "request_id", "entity", "op", "target_id", "seq", F.col("error").isNull().alias("applied"),
        "error", F.when(F.col("error").isNull(), F.col("new_id")).alias("new_id")))
    rows = (decided.where(F.col("error").isNull())
            .select(F.col("new_id").alias("id"), "assignment_id", F.col("amount").cast("decimal(15,2)"),
                    "paid_on", "note", F.col("actor_id").alias("created_by"),
                    run.stamp.alias("created_at"), "seq"))
    added = rows.groupBy("assignment_id").agg(F.sum("amount").alias("_add"))
    contracts = (run.t.assignments.join(added.withColumnRenamed("assignment_id", "id"), "id", "left")
                 .withColumns({**renewed(run.t.assignments, F.col("_add").isNotNull(), run.as_of),
                               "paid_total": (F.col("paid_total") + F.coalesce("_add", F.lit(0))).cast("decimal(15,2)")})
                 .select(*run.t.assignments.columns))
    run.update(payments=run.t.payments.unionByName(rows), assignments=contracts)


def _progress(run: ChangeRun, inserts: bool = True, patches: bool = True,
              deletes: bool = True) -> None:
    if not ((inserts and run.has("progress", C.INSERT)) or (patches and run.has("progress", C.PATCH))
            or (deletes and run.has("progress", C.DELETE))):
        return
    before, done = run.t.progress.select("id", F.col("unit_id").alias("old_unit")), len(run.results)
    if inserts:
        run.insert("progress")
    if patches:
        run.patch("progress")
    touched_ids = None
    if deletes and run.has("progress", C.DELETE):
        reqs = _deletes(run.changes, "progress")
        exists = run.t.progress.select(F.col("id").alias("target_id"), F.lit("removed").alias("outcome"))
        outcomes = reqs.select("target_id").distinct().join(exists, "target_id", "left")
        run.add_result("progress", _delete_results(reqs, run.auth, outcomes, "target_id"))
        ids = _allowed_targets(reqs, run.auth)
        touched_ids = run.t.progress.join(ids, "id", "left_semi").select("unit_id")
        run.update(progress=run.t.progress.join(ids, "id", "left_anti"),
                   media=clear_references(run.t.media, "progress_id", ids))
    # Old and new units of every report changed in this step are refreshed.
    changed = run.result(since=done).where(F.col("applied"))
    new_side = (run.t.progress.join(changed.select(F.coalesce("target_id", "new_id").alias("id")),
                                    "id", "left_semi").select("unit_id"))
    old_side = (before.join(changed.select(F.col("target_id").alias("id")), "id", "left_semi")
                .select(F.col("old_unit").alias("unit_id")))
    touched = new_side.unionByName(old_side)
    if touched_ids is not None:
        touched = touched.unionByName(touched_ids)
    fresh = refresh_touched(run.t.units, run.t.progress, touched.distinct())
    units = (run.t.units.join(fresh.select(F.col("unit_id").alias("id"), F.col("progress_pct").alias("_p")),
                              "id", "left")
             .withColumns({**renewed(run.t.units, F.col("_p") != F.col("progress_pct"), run.as_of),
                           "progress_pct": F.coalesce("_p", "progress_pct")})
             .select(*run.t.units.columns))
    run.update(units=units)


def _media_deletes(run: ChangeRun) -> None:
    if not run.has("media", C.DELETE):
        return
    reqs = _deletes(run.changes, "media")
    exists = run.t.media.select(F.col("id").alias("target_id"), F.lit("removed").alias("outcome"))
    outcomes = reqs.select("target_id").distinct().join(exists, "target_id", "left")
    run.add_result("media", _delete_results(reqs, run.auth, outcomes, "target_id"))
    ids = _allowed_targets(reqs, run.auth)
    run.update(media=run.t.media.join(ids, "id", "left_anti"))


def _unit_changes(run: ChangeRun) -> None:
    _units(run)
    run.patch("units")


def _refuse_rest(run: ChangeRun) -> None:
    """Refuse the requests whose operation does not exist for their entity."""
    rest = (C.distinct_requests(run.changes).join(run.result().select("request_id"), "request_id", "left_anti")
            .join(run.auth.select("request_id", "allowed"), "request_id", "left"))
    run.add_result("rest", rest.select(
        "request_id", "entity", "op", "target_id", "seq", F.lit(False).alias("applied"),
        F.when(F.col("allowed"), F.lit(A.VALIDATION)).otherwise(F.lit(A.FORBIDDEN)).alias("error"),
        F.lit(None).cast("string").alias("new_id")))


STEPS = {"users": _users, "projects": _projects, "clusters": _clusters, "units": _unit_changes,
         "assignments": _assignments, "payments": _payments, "progress": _progress}


def apply_entity_changes(t: Tables, entity: str, policy: str = "strict", as_of=None,
                         out_dir: str | None = None) -> DataFrame:
    """Decide and apply the queued changes of one entity; write the changed tables."""
    run = ChangeRun(t, t.change_requests.where(F.col("entity") == entity), policy, as_of)
    STEPS[entity](run)
    _refuse_rest(run)
    out = run.result()
    if out_dir is not None:
        write_tables(out_dir, {name: run.t[name] for name in _touched_tables(entity)})
    return out


def _touched_tables(entity: str) -> tuple[str, ...]:
    return {"users": ("users", "projects", "assignments", "payments", "progress", "media"),
            "projects": ("projects", "clusters", "units", "progress", "media"),
            "clusters": ("clusters",),
            "units": ("units",),
            "payments": ("payments", "assignments"),
            "assignments": ("assignments", "payments"),
            "progress": ("progress", "media", "units")}[entity]


def apply_change_set(t: Tables, policy: str = "strict", as_of=None, after_seq: int | None = None,
                     out_dir: str | None = None) -> DataFrame:
    """Apply a whole queue: all inserts (parents first), then patches, then deletes.

    Requests with ``seq`` at or below ``after_seq`` were applied by an earlier
    run and are skipped, so a run can resume after the last applied request.
    Company inserts, unit inserts and media uploads follow the rules of
    :mod:`estate_analytics.plans.intake`; a request of a refused batch that has
    no fault of its own gets the error of the batch's first failing request.
    Every distinct request is in the result once. Those whose operation does
    not exist for their entity are refused.
    """
    changes = t.change_requests if after_seq is None else t.change_requests.where(F.col("seq") > after_seq)
    run = ChangeRun(t, changes, policy, as_of)
    # Inserts, parents before children, so a child may name a parent inserted in the same set.
    _companies(run)
    for entity in ("users", "projects", "clusters"):
        STEPS[entity](run, patches=False, deletes=False)
    _units(run)
    for entity in ("assignments", "progress"):
        STEPS[entity](run, patches=False, deletes=False)
    _payments(run)
    _uploads(run)
    for entity in ("users", "projects", "clusters", "assignments", "progress"):
        STEPS[entity](run, inserts=False, deletes=False)
    run.patch("units")
    # Deletes, children before parents.
    _media_deletes(run)
    for entity in ("progress", "assignments", "clusters", "projects", "users"):
        STEPS[entity](run, inserts=False, patches=False)
    _refuse_rest(run)
    out = run.result()
    if out_dir is not None:
        write_tables(out_dir, {name: run.t[name] for name in ENTITY_ORDER})
        marker = out.agg(F.max("seq").alias("last_seq"))
        marker.write.mode("overwrite").parquet(os.path.join(out_dir, "_applied_through"))
    return out


def _insert_fill(entity: str):
    if entity == "projects":
        return {"company_id": F.col("actor_company")}
    if entity == "users":
        # A customer belongs to no company, whatever the body says.
        return {"company_id": F.when(F.col("role") == "customer", F.lit(None).cast("string"))
                .otherwise(F.col("company_id"))}
    return None


def _job(entity: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return apply_entity_changes(load_tables(spark, data_dir), entity,
                                    out_dir=shared_dir(spark, f"apply-{entity}"))
    run.__name__ = f"apply_{entity}_job"
    return run


apply_user_changes_job = _job("users")
apply_project_changes_job = _job("projects")
apply_cluster_changes_job = _job("clusters")
apply_contract_changes_job = _job("assignments")
apply_progress_reports_job = _job("progress")
apply_unit_changes_job = _job("units")


def apply_change_set_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_change_set(load_tables(spark, data_dir), out_dir=shared_dir(spark, "change-set"))


def authorize_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    t = load_tables(spark, data_dir)
    return authorize_changes(t, t.change_requests).drop("actor_company")
