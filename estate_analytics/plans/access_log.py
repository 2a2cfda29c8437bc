"""Reports over the HTTP access log: foreign reads and the health of endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.operators.hierarchy import unit_company
from estate_analytics.sources.tables import Tables, load_tables

CONTRACT_PATH = r"\A/api/assignments/([^/?]+)/payments(?:\?|\z)"
UNIT_PATH = r"\A/api/progress\?(?:.*?&)?unit_id=([^&]*)"
#: A whole path segment in UUID form.
ID_SEGMENT = r"(?<![^/])[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}(?![^/])"


def cross_tenant_reads(t: Tables) -> DataFrame:
    """Who read payments or site reports outside their own company or contracts.

    Ids are taken from the paths of successful reads and judged by the tables as
    they stand. The log is reduced to one row per user and record before it
    meets them.
    """
    log = (t.api_requests.where("method = 'GET' AND status BETWEEN 200 AND 299 AND user_id IS NOT NULL")
           .where(F.col("path").startswith("/api/assignments/") | F.col("path").startswith("/api/progress?"))
           .select("request_id", "user_id", "ts", F.regexp_extract("path", CONTRACT_PATH, 1).alias("contract"),
                   F.regexp_extract("path", UNIT_PATH, 1).alias("unit"))
           .where("contract <> '' OR unit <> ''").dropDuplicates(["request_id"])
           .groupBy("user_id", "contract", "unit")
           .agg(F.count("*").alias("reads"), F.min("ts").alias("first_read"), F.max("ts").alias("last_read")))
    readers = t.users.where("role IN ('admin', 'customer')").select(F.col("id").alias("user_id"), "role", "company_id")
    log = log.join(readers, "user_id")
    owners = unit_company(t).select("unit_id", F.col("company_id").alias("owner_company_id"))

    contracts = (t.assignments.select(F.col("id").alias("contract"), "unit_id", F.col("user_id").alias("buyer"))
                 .join(owners, "unit_id"))
    own = F.col("buyer") == F.col("user_id")
    of_contracts = log.where("contract <> ''").join(contracts, "contract").withColumn("own", own)
    held = (t.assignments.where("status = 'active'").select("user_id", F.col("unit_id").alias("unit")).distinct()
            .withColumn("held", F.lit(True)))
    of_units = (log.where("unit <> ''").join(owners.withColumnRenamed("unit_id", "unit"), "unit")
                .join(held, ["user_id", "unit"], "left").withColumn("own", F.col("held").isNotNull()))
    keep = ["user_id", "role", "company_id", "owner_company_id", "own", "contract", "unit", "reads", "first_read", "last_read"]
    foreign = F.when(F.col("role") == "admin", ~F.col("company_id").eqNullSafe(F.col("owner_company_id"))).otherwise(~F.col("own"))
    return (of_contracts.select(*keep).unionByName(of_units.select(*keep)).where(foreign)
            .groupBy("user_id", "owner_company_id")
            .agg(F.max("role").alias("role"), F.sum("reads").alias("reads"), F.count("*").alias("records"),
                 F.min("first_read").alias("first_read"), F.max("last_read").alias("last_read")))


def endpoint_health(t: Tables) -> DataFrame:
    """Requests, failures and the 95th percentile of latency per day and endpoint.

    Requests are counted by latency first, so the exact percentile needs no list of requests.
    """
    endpoint = F.regexp_replace(F.substring_index("path", "?", 1), ID_SEGMENT, ":id")
    key = ["day", "method", "endpoint"]
    counts = (t.api_requests.dropDuplicates(["request_id"])
              .groupBy(F.to_date("ts").alias("day"), "method", endpoint.alias("endpoint"), "latency_ms")
              .agg(F.count("*").alias("n"), F.count_if(F.col("status") == 429).alias("throttled"),
                   F.count_if(F.col("status") >= 500).alias("server_errors")))
    group = Window.partitionBy(*key)
    seen, total = F.sum("n").over(group.orderBy("latency_ms")), F.sum("n").over(group)
    return (counts.withColumn("enough", 100 * seen >= 95 * total).groupBy(*key)
            .agg(F.sum("n").alias("requests"), F.sum("throttled").alias("throttled"),
                 F.sum("server_errors").alias("server_errors"),
                 F.min(F.when(F.col("enough"), F.col("latency_ms"))).alias("p95_ms")))


def cross_tenant_reads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_tenant_reads(load_tables(spark, data_dir))


def endpoint_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return endpoint_health(load_tables(spark, data_dir))


CROSS_TENANT_READS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (request_id) request_id, user_id, ts, path, split_part(path, '?', 1) AS place
           FROM api_requests WHERE method = 'GET' AND status BETWEEN 200 AND 299),
k AS (SELECT *, CASE WHEN regexp_full_match(place, '/api/assignments/[^/]+/payments') THEN split_part(place, '/', 4) END AS contract,
             CASE WHEN place = '/api/progress' THEN
               list_filter(string_split(path[15:], '&'), lambda x: starts_with(x, 'unit_id='))[1][9:] END AS unit FROM l),
o AS (SELECT u.id AS unit_id, p.company_id AS owner FROM units u JOIN clusters c ON c.id = u.cluster_id
      JOIN projects p ON p.id = c.project_id),
f AS (SELECT k.user_id, o.owner, s.role, k.contract AS record, k.ts,
             CASE s.role WHEN 'admin' THEN s.company_id IS DISTINCT FROM o.owner WHEN 'customer' THEN a.user_id <> s.id END AS foreign_read
      FROM k JOIN users s ON s.id = k.user_id JOIN assignments a ON a.id = k.contract JOIN o ON o.unit_id = a.unit_id
      UNION ALL
      SELECT k.user_id, o.owner, s.role, k.unit, k.ts,
             CASE s.role WHEN 'admin' THEN s.company_id IS DISTINCT FROM o.owner WHEN 'customer' THEN NOT EXISTS (
               SELECT 1 FROM assignments a WHERE a.unit_id = k.unit AND a.user_id = s.id AND a.status = 'active') END
      FROM k JOIN users s ON s.id = k.user_id JOIN o ON o.unit_id = k.unit)
SELECT user_id, owner AS owner_company_id, any_value(role) AS role, count(*)::BIGINT AS reads,
       count(DISTINCT record)::BIGINT AS records, min(ts) AS first_read, max(ts) AS last_read
FROM f WHERE foreign_read GROUP BY user_id, owner
"""

ENDPOINT_HEALTH_SQL = r"""
WITH l AS (SELECT DISTINCT ON (request_id) ts::DATE AS day, method, status, latency_ms,
             array_to_string(list_transform(string_split(split_part(path, '?', 1), '/'), lambda x: CASE WHEN regexp_full_match(
               x, '[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}') THEN ':id' ELSE x END), '/') AS endpoint
           FROM api_requests)
SELECT day, method, endpoint, count(*)::BIGINT AS requests, count(*) FILTER (status = 429)::BIGINT AS throttled,
       count(*) FILTER (status >= 500)::BIGINT AS server_errors,
       list_sort(list(latency_ms))[((95 * count(*) + 99) // 100)::INT]::INT AS p95_ms
FROM l GROUP BY day, method, endpoint
"""
