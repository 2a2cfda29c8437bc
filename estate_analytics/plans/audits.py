"""Data-quality audits over the stored tables.

Parquet enforces no constraint, so the schema's rules become jobs that list the
rows breaking them: enumerated values, numeric bounds, foreign keys, unique
keys, the one-active-contract rule and tenant isolation of authored rows.
Every audit is a filter, an anti join or a grouped count; references to the
same parent table are checked together in a single anti join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.hierarchy import unit_company
from estate_analytics.sources.schemas import DOMAINS, REFERENCES
from estate_analytics.sources.tables import Tables, load_tables


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def domain_checks(t: Tables) -> DataFrame:
    """Rows whose enumerated column holds a value outside its set (null included)."""
    parts = []
    for table, columns in DOMAINS.items():
        for column, allowed in columns.items():
            c = F.col(column)
            bad = t[table].where(~F.coalesce(c.isin(*allowed), F.lit(False)))
            parts.append(bad.select(F.lit(table).alias("table_name"), "id",
                                    F.lit(column).alias("column_name"), c.alias("value")))
    return _union(parts).distinct()


def _between(column: str, lo: int, hi: int) -> Column:
    return (F.col(column) >= lo) & (F.col(column) <= hi)


def _range_rules(t: Tables) -> list[tuple[str, DataFrame, str, Column]]:
    between = _between
    return [
        ("clusters", t.clusters, "planned_units_min", F.col("planned_units") >= 0),
        ("units", t.units, "land_area_positive", F.col("land_area") > 0),
        ("units", t.units, "building_area_positive", F.col("building_area") > 0),
        ("units", t.units, "unit_pct_range", between("progress_pct", 0, 100)),
        ("assignments", t.assignments, "price_min", F.col("price") >= 0),
        ("assignments", t.assignments, "paid_range",
         (F.col("paid_total") >= 0) & (F.col("paid_total") <= F.col("price"))),
        ("payments", t.payments, "amount_positive", F.col("amount") > 0),
        ("progress", t.progress, "report_pct_range", between("progress_pct", 0, 100)),
    ]


def range_checks(t: Tables) -> DataFrame:
    """One row per (table, id, rule) broken. A null value passes, as in SQL checks."""
    parts = [df.where(~F.coalesce(rule, F.lit(True)))
             .select(F.lit(table).alias("table_name"), "id", F.lit(name).alias("rule"))
             for table, df, name, rule in _range_rules(t)]
    return _union(parts).distinct()


def reference_checks(t: Tables) -> DataFrame:
    """Every non-null reference whose parent row does not exist.

    References to the same parent are unioned first, so each parent table is
    scanned and joined once.
    """
    by_parent: dict[str, list[DataFrame]] = {}
    for table, column, parent in REFERENCES:
        refs = (t[table].where(F.col(column).isNotNull())
                .select(F.lit(table).alias("table_name"), "id", F.lit(column).alias("column_name"),
                        F.col(column).alias("missing_id")))
        by_parent.setdefault(parent, []).append(refs)
    parts = []
    for parent, refs in by_parent.items():
        keys = t[parent].select(F.col("id").alias("missing_id"))
        parts.append(_union(refs).join(keys, "missing_id", "left_anti")
                     .select("table_name", "id", "column_name", "missing_id"))
    return _union(parts).distinct()


UNIQUE_KEYS = [("companies", "id"), ("users", "id"), ("projects", "id"), ("clusters", "id"),
               ("units", "id"), ("assignments", "id"), ("progress", "id"), ("media", "id"),
               ("companies", "code"), ("users", "email")]


def uniqueness_checks(t: Tables) -> DataFrame:
    """Values of unique keys held by more than one stored row (exact comparison)."""
    parts = []
    for table, key in UNIQUE_KEYS:
        parts.append(t[table].select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"),
                                     F.col(key).alias("key_value")))
    parts.append(t.units.select(F.lit("units").alias("table_name"),
                                F.lit("cluster_id,unit_number").alias("key_name"),
                                F.concat(F.col("cluster_id"), F.lit("|"), F.col("unit_number"))
                                .alias("key_value")))
    return (_union(parts).where(F.col("key_value").isNotNull())
            .groupBy("table_name", "key_name", "key_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def single_active_owner(assignments: DataFrame) -> DataFrame:
    """Units with two or more active contracts and the one that keeps the unit
    (smallest ``seq``, then smallest id); the others are violations."""
    return (assignments.where(F.col("status") == "active")
            .groupBy("unit_id")
            .agg(F.count(F.lit(1)).alias("active_contracts"),
                 F.min_by("id", F.struct("seq", "id")).alias("keeper_id"))
            .where(F.col("active_contracts") >= 2))


def tenant_isolation_audit(t: Tables) -> DataFrame:
    """Reports and files written by an admin of another company (or of none)."""
    owners = unit_company(t).select("unit_id", F.col("company_id").alias("owner_company_id"))
    admins = t.users.where(F.col("role") == "admin").select(
        F.col("id").alias("author_id"), F.col("company_id").alias("author_company_id"))
    rows = _union([t.progress.select(F.lit("progress").alias("table_name"), "id", "unit_id",
                                     F.col("created_by").alias("author_id")),
                   t.media.select(F.lit("media").alias("table_name"), "id", "unit_id",
                                  F.col("created_by").alias("author_id"))])
    return (rows.where(F.col("author_id").isNotNull())
            .join(owners, "unit_id", "inner")
            .join(admins, "author_id", "inner")
            .where(F.col("author_company_id").isNull()
                   | (F.col("author_company_id") != F.col("owner_company_id")))
            .select("table_name", "id", "unit_id", "owner_company_id", "author_id",
                    "author_company_id"))


def _job(fn):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(load_tables(spark, data_dir))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


domain_checks_job = _job(domain_checks)
range_checks_job = _job(range_checks)
reference_checks_job = _job(reference_checks)
uniqueness_checks_job = _job(uniqueness_checks)
tenant_isolation_audit_job = _job(tenant_isolation_audit)


def single_active_owner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return single_active_owner(load_tables(spark, data_dir).assignments)


def _domain_sql() -> str:
    parts = []
    for table, columns in DOMAINS.items():
        for column, allowed in columns.items():
            values = ", ".join(f"'{v}'" for v in allowed)
            parts.append(f"SELECT DISTINCT '{table}' AS table_name, id, '{column}' AS column_name, "
                         f"{column} AS value FROM {table} "
                         f"WHERE {column} IS NULL OR {column} NOT IN ({values})")
    return "\nUNION ALL\n".join(parts)


#: Enumerated values outside their set.
DOMAIN_CHECKS_SQL = _domain_sql()

#: Numeric bounds broken; nulls pass.
RANGE_CHECKS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'clusters' AS table_name, id, 'planned_units_min' AS rule FROM clusters WHERE planned_units < 0
  UNION ALL SELECT 'units', id, 'land_area_positive' FROM units WHERE land_area <= 0
  UNION ALL SELECT 'units', id, 'building_area_positive' FROM units WHERE building_area <= 0
  UNION ALL SELECT 'units', id, 'unit_pct_range' FROM units WHERE progress_pct < 0 OR progress_pct > 100
  UNION ALL SELECT 'assignments', id, 'price_min' FROM assignments WHERE price < 0
  UNION ALL SELECT 'assignments', id, 'paid_range' FROM assignments WHERE paid_total < 0 OR paid_total > price
  UNION ALL SELECT 'payments', id, 'amount_positive' FROM payments WHERE amount <= 0
  UNION ALL SELECT 'progress', id, 'report_pct_range' FROM progress WHERE progress_pct < 0 OR progress_pct > 100)
"""


def _reference_sql() -> str:
    parts = [f"SELECT DISTINCT '{table}' AS table_name, id, '{column}' AS column_name, "
             f"{column} AS missing_id FROM {table} WHERE {column} IS NOT NULL AND "
             f"{column} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL)"
             for table, column, parent in REFERENCES]
    return "\nUNION ALL\n".join(parts)


#: Orphan references.
REFERENCE_CHECKS_SQL = _reference_sql()

#: Repeated values of unique keys.
UNIQUENESS_CHECKS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{tb}' AS table_name, '{k}' AS key_name, {k} AS key_value, count(*)::BIGINT AS rows "
     f"FROM {tb} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1" for tb, k in UNIQUE_KEYS]
    + ["SELECT 'units', 'cluster_id,unit_number', cluster_id || '|' || unit_number, count(*)::BIGINT "
       "FROM units WHERE cluster_id IS NOT NULL AND unit_number IS NOT NULL "
       "GROUP BY cluster_id, unit_number HAVING count(*) > 1"])

#: Units with more than one active contract, and the keeper.
SINGLE_ACTIVE_OWNER_SQL = """
SELECT unit_id, count(*)::BIGINT AS active_contracts, arg_min(id, (seq, id)) AS keeper_id
FROM assignments WHERE status = 'active' GROUP BY unit_id HAVING count(*) >= 2
"""

#: Reports and files written by an admin of another company.
TENANT_ISOLATION_AUDIT_SQL = """
WITH o AS (SELECT u.id AS unit_id, p.company_id FROM units u JOIN clusters c ON u.cluster_id = c.id
           JOIN projects p ON c.project_id = p.id),
r AS (SELECT 'progress' AS table_name, id, unit_id, created_by FROM progress
      UNION ALL SELECT 'media', id, unit_id, created_by FROM media)
SELECT r.table_name, r.id, r.unit_id, o.company_id AS owner_company_id, us.id AS author_id,
       us.company_id AS author_company_id
FROM r JOIN o ON o.unit_id = r.unit_id JOIN users us ON us.id = r.created_by AND us.role = 'admin'
WHERE us.company_id IS NULL OR us.company_id <> o.company_id
"""
