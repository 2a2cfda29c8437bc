"""Who may make a queued change: role rules per entity and operation, plus tenant rules.

The role rules are those of the legacy write paths. Tenant rules come in two
policies: ``as_coded`` checks the tenant only where the legacy write paths did
(projects, and clusters by their current project), ``strict`` confines every
admin write to rows of the admin's own company, including the destination of a
move. The tenant of a row is found by one union of ``(entity, id, company)``
over all tables, joined once to the targets and once to the parents named in
bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estate_analytics.functions import body as B
from estate_analytics.operators import changes as C
from estate_analytics.operators.scope import AS_CODED, check_policy

SA, AD, CU = "super_admin", "admin", "customer"

#: Roles allowed per (entity, op); users are handled by their own rule.
ROLE_RULES: dict[tuple[str, str], tuple[str, ...]] = {
    ("companies", "insert"): (SA,),
    ("projects", "insert"): (AD,), ("projects", "patch"): (AD,), ("projects", "delete"): (AD, SA),
    ("clusters", "insert"): (AD, SA), ("clusters", "patch"): (AD, SA), ("clusters", "delete"): (AD, SA),
    ("units", "insert"): (AD,), ("units", "patch"): (AD,),
    ("assignments", "insert"): (AD, SA), ("assignments", "patch"): (AD, SA),
    ("assignments", "delete"): (AD, SA),
    ("payments", "insert"): (AD, SA),
    ("progress", "insert"): (AD, SA), ("progress", "patch"): (AD, SA), ("progress", "delete"): (AD, SA),
    ("media", "insert"): (AD, SA), ("media", "delete"): (AD, SA),
}

#: Parent named in an insert or move body: entity -> (body field, parent entity).
BODY_PARENT = {"clusters": ("project_id", "projects"), "units": ("cluster_id", "clusters"),
               "assignments": ("unit_id", "units"), "payments": ("assignment_id", "assignments"),
               "progress": ("unit_id", "units"), "media": ("unit_id", "units")}

#: Entities whose admin writes the legacy write paths confined to the admin's company.
TENANT_CHECKED_AS_CODED = ("projects", "clusters")


def owner_companies(t) -> DataFrame:
    """``(entity, row_id, owner_company)`` for every row that belongs to a company."""
    projects = t.projects.select(F.col("id").alias("project_id"), F.col("company_id").alias("owner_company"))
    clusters = t.clusters.select(F.col("id").alias("cluster_id"), "project_id").join(projects, "project_id")
    units = t.units.select(F.col("id").alias("unit_id"), "cluster_id").join(
        clusters.select("cluster_id", "owner_company"), "cluster_id")
    unit_owner = units.select("unit_id", "owner_company")
    contracts = t.assignments.select(F.col("id").alias("assignment_id"), "unit_id").join(unit_owner, "unit_id")
    parts = [
        projects.select(F.lit("projects").alias("entity"), F.col("project_id").alias("row_id"), "owner_company"),
        clusters.select(F.lit("clusters").alias("entity"), F.col("cluster_id").alias("row_id"), "owner_company"),
        unit_owner.select(F.lit("units").alias("entity"), F.col("unit_id").alias("row_id"), "owner_company"),
        contracts.select(F.lit("assignments").alias("entity"), F.col("assignment_id").alias("row_id"),
                         "owner_company"),
        t.payments.select(F.col("id").alias("row_id"), "assignment_id").distinct()
        .join(contracts.select("assignment_id", "owner_company"), "assignment_id")
        .select(F.lit("payments").alias("entity"), "row_id", "owner_company"),
        t.progress.select(F.col("id").alias("row_id"), "unit_id").join(unit_owner, "unit_id")
        .select(F.lit("progress").alias("entity"), "row_id", "owner_company"),
        t.media.select(F.col("id").alias("row_id"), "unit_id").join(unit_owner, "unit_id")
        .select(F.lit("media").alias("entity"), "row_id", "owner_company"),
        t.users.select(F.lit("users").alias("entity"), F.col("id").alias("row_id"),
                       F.col("company_id").alias("owner_company")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _parent_ref() -> Column:
    """The parent entity and id named by the body (inserts and moves)."""
    cases = None
    for entity, (field, parent) in BODY_PARENT.items():
        ref = F.when(B.is_text(F.col("v"), field),
                     F.struct(F.lit(parent).alias("entity"),
                              B.get_as(F.col("v"), field, "string").alias("row_id")))
        cases = (F.when(F.col("entity") == entity, ref) if cases is None
                 else cases.when(F.col("entity") == entity, ref))
    return cases


def authorize_changes(t, changes: DataFrame, policy: str = "strict") -> DataFrame:
    """Every distinct request with ``allowed`` and, when refused, ``reason``.

    Reasons: ``no_actor`` (the actor is missing or unknown, except for a
    self-registration), ``role`` (the role may not make this change),
    ``tenant`` (the row or its destination belongs to another company),
    ``unsupported`` (the operation does not exist for the entity).
    """
    check_policy(policy)
    r = C.parse_bodies(C.distinct_requests(changes))
    users = t.users.select(F.col("id").alias("actor_id"), F.col("role").alias("actor_role"),
                           F.col("company_id").alias("actor_company"))
    targets = t.users.select(F.col("id").alias("target_id"), F.col("role").alias("target_role"))
    owners = owner_companies(t)
    r = (r.join(users, "actor_id", "left")
         .join(targets, "target_id", "left")
         .join(owners.select(F.col("entity"), F.col("row_id").alias("target_id"),
                             F.col("owner_company").alias("target_company")),
               ["entity", "target_id"], "left")
         .withColumn("parent", _parent_ref())
         .join(owners.select(F.struct("entity", "row_id").alias("parent"),
                             F.col("owner_company").alias("parent_company")), "parent", "left"))
    role, op, entity = F.col("actor_role"), F.col("op"), F.col("entity")
    body_role = F.coalesce(B.text_value(F.col("v"), "role"), F.lit(CU))
    user_rule = (F.when(op == "insert", (body_role == CU) | (role == SA))
                 .when(op == "patch", (role == SA) | ((role == AD) & (F.col("target_role") == CU)))
                 .when(op == "delete", role == SA))
    rule = None
    for (e, o), roles in ROLE_RULES.items():
        cond = (entity == e) & (op == o)
        rule = F.when(cond, role.isin(*roles)) if rule is None else rule.when(cond, role.isin(*roles))
    rule = rule.when(entity == "users", user_rule)
    supported = F.lit(False)
    for e, o in list(ROLE_RULES) + [("users", "insert"), ("users", "patch"), ("users", "delete")]:
        supported = supported | ((entity == e) & (op == o))
    role_ok = F.coalesce(rule, F.lit(False))
    self_registration = (entity == "users") & (op == "insert") & (body_role == CU)
    is_admin = role == AD
    own = F.col("actor_company")
    same = lambda c: F.coalesce(c == own, F.lit(False))
    if policy == AS_CODED:
        checked = entity.isin(*TENANT_CHECKED_AS_CODED)
        target_ok = ~(is_admin & checked & (op != "insert")) | same(F.col("target_company"))
        parent_ok = ~(is_admin & (entity == "clusters") & (op == "insert")) | same(F.col("parent_company"))
        insert_ok = ~(is_admin & (entity == "projects") & (op == "insert")) | own.isNotNull()
    else:
        tenant_scoped = ~entity.isin("users", "companies")
        target_ok = ~(is_admin & tenant_scoped & (op != "insert")) | same(F.col("target_company"))
        parent_ok = ~(is_admin & tenant_scoped & F.col("parent").isNotNull()) | same(F.col("parent_company"))
        insert_ok = ~(is_admin & (entity == "projects") & (op == "insert")) | own.isNotNull()
    tenant_ok = F.coalesce(target_ok & parent_ok & insert_ok, F.lit(False))
    reason = (F.when(~supported, F.lit("unsupported"))
              .when(role.isNull() & ~self_registration, F.lit("no_actor"))
              .when(~role_ok, F.lit("role"))
              .when(~tenant_ok, F.lit("tenant")))
    return r.select("request_id", "batch_id", "seq", "entity", "op", "target_id", "actor_id",
                    "actor_role", "actor_company", reason.isNull().alias("allowed"),
                    reason.alias("reason"))
