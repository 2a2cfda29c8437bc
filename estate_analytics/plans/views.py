"""Detail views: units, contracts, site reports and files with their hierarchy.

Each view joins child to parent with inner equi-joins (a missing link drops the
row) and left joins for optional parts. Fact rows that need one value per unit
(the unit's active contract) are reduced to one row per unit *before* the
join, so the join cannot multiply report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions.expr import number_or_zero, payment_progress, percent_paid
from estate_analytics.sources.tables import Tables, load_tables


def _hierarchy(t: Tables, company_names: bool = False) -> DataFrame:
    """Clusters with project and (optionally) company names; keyed by ``cluster_id``."""
    clusters = t.clusters.select(F.col("id").alias("cluster_id"), F.col("name").alias("cluster_name"),
                                 "project_id")
    projects = t.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"),
                                 "company_id")
    out = clusters.join(projects, "project_id", "inner")
    if company_names:
        companies = t.companies.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
        out = out.join(companies, "company_id", "inner")
    return out


def unit_detail(t: Tables) -> DataFrame:
    """Every unit whose cluster, project and company exist, with their names."""
    units = t.units.select(F.col("id").alias("unit_id"), "unit_number", "house_type", "land_area",
                           "building_area", "build_status", "progress_pct", "cluster_id")
    return (units.join(_hierarchy(t, company_names=True), "cluster_id", "inner")
            .select("unit_id", "unit_number", "house_type", "land_area", "building_area",
                    "build_status", "progress_pct", "cluster_id", "cluster_name", "project_id",
                    "project_name", "company_id", "company_name"))


def contract_detail(t: Tables) -> DataFrame:
    """Every contract, active or not, whose buyer, unit, cluster, project and company exist."""
    buyers = t.users.select(F.col("id").alias("user_id"), F.col("name").alias("buyer_name"),
                            F.col("email").alias("buyer_email"))
    units = (t.units.select(F.col("id").alias("unit_id"), "unit_number", "house_type", "cluster_id")
             .join(_hierarchy(t, company_names=True), "cluster_id", "inner"))
    a = t.assignments
    return (a.select(F.col("id").alias("assignment_id"), "status", "purchased_on", "payment_method",
                     "price", "paid_total", "user_id", "unit_id", "created_at")
            .join(units, "unit_id", "inner")
            .join(buyers, "user_id", "inner")
            .select("assignment_id", "status", "purchased_on", "payment_method", "price",
                    "paid_total", percent_paid("paid_total", "price").alias("percent_paid"),
                    "user_id", "buyer_name", "buyer_email", "unit_id", "unit_number", "house_type",
                    "cluster_name", "project_name", "company_id", "created_at"))


def active_contract_per_unit(assignments: DataFrame) -> DataFrame:
    """The one active contract of each unit. If stored data breaks the one-active
    rule, the contract with the smallest ``seq`` (then id) keeps the unit."""
    keep = F.min_by(F.struct("id", "user_id", "price", "paid_total"), F.struct("seq", "id"))
    return (assignments.where(F.col("status") == "active").groupBy("unit_id")
            .agg(keep.alias("c"))
            .select("unit_id", F.col("c.id").alias("assignment_id"), F.col("c.user_id").alias("buyer"),
                    F.col("c.price").alias("price"), F.col("c.paid_total").alias("paid_total")))


def progress_detail(t: Tables) -> DataFrame:
    """Each report beside its unit's active buyer and that contract's payment progress."""
    units = (t.units.select(F.col("id").alias("unit_id"), "unit_number", "cluster_id")
             .join(_hierarchy(t), "cluster_id", "inner"))
    buyers = t.users.select(F.col("id").alias("buyer"), F.col("id").alias("buyer_id"),
                            F.col("name").alias("buyer_name"))
    contracts = active_contract_per_unit(t.assignments).join(buyers, "buyer", "left")
    return (t.progress.select(F.col("id").alias("progress_id"), "unit_id", "stage", "progress_pct",
                              "reported_on", "created_at")
            .join(units, "unit_id", "inner")
            .join(contracts, "unit_id", "left")
            .select("progress_id", "unit_id", "unit_number", "cluster_name", "project_name",
                    "company_id", "stage", "progress_pct", "reported_on", "created_at",
                    "assignment_id", "buyer_id", "buyer_name",
                    payment_progress("paid_total", "price").alias("payment_progress")))


def media_detail(t: Tables) -> DataFrame:
    """Each file with its unit and tenant, its report's stage and its uploader's name."""
    units = (t.units.select(F.col("id").alias("unit_id"), "unit_number", "cluster_id")
             .join(t.clusters.select(F.col("id").alias("cluster_id"), "project_id"), "cluster_id")
             .join(t.projects.select(F.col("id").alias("project_id"), "company_id"), "project_id"))
    stages = t.progress.select(F.col("id").alias("progress_id"), "stage")
    uploaders = t.users.select(F.col("id").alias("created_by"), F.col("name").alias("uploader_name"))
    return (t.media.select(F.col("id").alias("media_id"), "unit_id", "progress_id", "kind", "url",
                           "file_name", "size_bytes", "created_by", "created_at")
            .join(units, "unit_id", "inner")
            .join(stages, "progress_id", "left")
            .join(uploaders, "created_by", "left")
            .select("media_id", "unit_id", "unit_number", "company_id", "progress_id", "stage",
                    "kind", "url", "file_name",
                    number_or_zero("size_bytes", "long").alias("size_bytes"),
                    "uploader_name", "created_at"))


VIEW_BUILDERS = {"unit_detail": unit_detail, "contract_detail": contract_detail,
                 "progress_detail": progress_detail}


def register_views(t: Tables) -> list[str]:
    """Register the unit, contract and report detail views as session temp views."""
    for name, build in VIEW_BUILDERS.items():
        build(t).createOrReplaceTempView(name)
    return list(VIEW_BUILDERS)


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """Count each registered view through SQL, the view name passed as a bound parameter."""
    out = None
    for name in names:
        part = spark.sql(f"SELECT :view_name AS view_name, count(*) AS rows FROM {name}",
                         args={"view_name": name})
        out = part if out is None else out.unionByName(part)
    return out


def unit_detail_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_detail(load_tables(spark, data_dir))


def contract_detail_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract_detail(load_tables(spark, data_dir))


def progress_detail_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return progress_detail(load_tables(spark, data_dir))


def media_detail_view_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return media_detail(load_tables(spark, data_dir))


def register_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return view_row_counts(spark, register_views(load_tables(spark, data_dir)))


#: Percent paid on exact integers (cents), half up: DuckDB divides decimals as doubles.
_PCT = "(({paid} * 20000 + {price}) // nullif(2 * {price}, 0) / 100)::DECIMAL(5,2)"

UNIT_DETAIL_VIEW_SQL = """
SELECT u.id AS unit_id, u.unit_number, u.house_type, u.land_area, u.building_area,
       u.build_status, u.progress_pct, c.id AS cluster_id, c.name AS cluster_name,
       p.id AS project_id, p.name AS project_name, co.id AS company_id, co.name AS company_name
FROM units u JOIN clusters c ON u.cluster_id = c.id JOIN projects p ON c.project_id = p.id
JOIN companies co ON p.company_id = co.id
"""

CONTRACT_DETAIL_VIEW_SQL = f"""
SELECT a.id AS assignment_id, a.status, a.purchased_on, a.payment_method, a.price, a.paid_total,
       {_PCT.format(paid="(a.paid_total * 100)::HUGEINT", price="(a.price * 100)::HUGEINT")} AS percent_paid,
       a.user_id, us.name AS buyer_name, us.email AS buyer_email, u.id AS unit_id, u.unit_number,
       u.house_type, c.name AS cluster_name, p.name AS project_name, p.company_id, a.created_at
FROM assignments a JOIN users us ON a.user_id = us.id JOIN units u ON a.unit_id = u.id
JOIN clusters c ON u.cluster_id = c.id JOIN projects p ON c.project_id = p.id
JOIN companies co ON p.company_id = co.id
"""

PROGRESS_DETAIL_VIEW_SQL = f"""
WITH act AS (
  SELECT * FROM (SELECT a.*, row_number() OVER (PARTITION BY unit_id ORDER BY seq, id) AS rn
                 FROM assignments a WHERE status = 'active') WHERE rn = 1)
SELECT pr.id AS progress_id, u.id AS unit_id, u.unit_number, c.name AS cluster_name,
       p.name AS project_name, p.company_id, pr.stage, pr.progress_pct, pr.reported_on,
       pr.created_at, act.id AS assignment_id, us.id AS buyer_id, us.name AS buyer_name,
       coalesce({_PCT.format(paid="(act.paid_total * 100)::HUGEINT", price="(act.price * 100)::HUGEINT")},
                0)::DECIMAL(5,2) AS payment_progress
FROM progress pr JOIN units u ON pr.unit_id = u.id JOIN clusters c ON u.cluster_id = c.id
JOIN projects p ON c.project_id = p.id
LEFT JOIN act ON act.unit_id = u.id LEFT JOIN users us ON us.id = act.user_id
"""

MEDIA_DETAIL_VIEW_SQL = """
SELECT m.id AS media_id, m.unit_id, u.unit_number, p.company_id, m.progress_id, pr.stage, m.kind,
       m.url, m.file_name, coalesce(m.size_bytes, 0) AS size_bytes, us.name AS uploader_name,
       m.created_at
FROM media m JOIN units u ON m.unit_id = u.id JOIN clusters c ON u.cluster_id = c.id
JOIN projects p ON c.project_id = p.id
LEFT JOIN progress pr ON pr.id = m.progress_id LEFT JOIN users us ON us.id = m.created_by
"""

REGISTER_VIEWS_SQL = f"""
SELECT 'unit_detail' AS view_name, (SELECT count(*) FROM ({UNIT_DETAIL_VIEW_SQL}))::BIGINT AS rows
UNION ALL SELECT 'contract_detail', (SELECT count(*) FROM ({CONTRACT_DETAIL_VIEW_SQL}))::BIGINT
UNION ALL SELECT 'progress_detail', (SELECT count(*) FROM ({PROGRESS_DETAIL_VIEW_SQL}))::BIGINT
"""
