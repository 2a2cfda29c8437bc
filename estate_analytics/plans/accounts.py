"""One account per buyer: merging customer accounts of the same mailbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.references import repoint
from estate_analytics.session import ensure_checkpoint_dir, shared_dir
from estate_analytics.sources.files import write_tables
from estate_analytics.sources.schemas import AUTHORED_TABLES
from estate_analytics.sources.tables import Tables, load_tables


def mailbox(email: Column) -> Column:
    """The mailbox an address names: lower case, without white space at its ends; null if nothing is left."""
    bare = F.regexp_replace(email, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
    return F.nullif(F.lower(bare), F.lit(""))


def merge_duplicate_accounts(t: Tables, out_dir: str | None = None) -> DataFrame:
    """Merge customer accounts of one mailbox into the earliest; one row per account merged away.

    Given ``out_dir``, writes ``users`` without the merged accounts, and every
    table that names a user with the kept accounts instead.
    """
    ensure_checkpoint_dir(t.spark)
    customers = t.users.where("role = 'customer'").select("id", "created_at", mailbox(F.col("email")).alias("mailbox"))
    customers = customers.where("mailbox is not null")
    first = customers.groupBy("mailbox").agg(F.min_by("id", F.struct("created_at", "id")).alias("kept_id"), F.count("*").alias("n"))
    kept = (customers.join(first.where("n > 1"), "mailbox").where("id <> kept_id")
            .select(F.col("id").alias("user_id"), "kept_id").checkpoint())
    if out_dir is not None:
        moved = kept.select(F.col("user_id").alias("old"), F.col("kept_id").alias("new"))
        frames = {name: repoint(t[name], "created_by", moved) for name in AUTHORED_TABLES}
        frames["assignments"] = repoint(frames["assignments"], "user_id", moved)
        frames["users"] = t.users.join(kept.select(F.col("user_id").alias("id")), "id", "left_anti").select(*t.users.columns)
        write_tables(out_dir, frames)
    contracts = t.assignments.join(kept, "user_id").groupBy("user_id").agg(F.count("*").alias("contracts_moved"))
    return (kept.join(contracts, "user_id", "left")
            .select("user_id", "kept_id", F.coalesce("contracts_moved", F.lit(0).cast("long")).alias("contracts_moved")))


def merge_duplicate_accounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_duplicate_accounts(load_tables(spark, data_dir), shared_dir(spark, "merged-accounts"))


MERGE_DUPLICATE_ACCOUNTS_SQL = r"""
WITH c AS (SELECT id, created_at, lower(regexp_replace(email, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS mailbox
           FROM users WHERE role = 'customer'),
k AS (SELECT *, first_value(id) OVER (PARTITION BY mailbox ORDER BY created_at, id) AS kept_id FROM c WHERE mailbox <> '')
SELECT id AS user_id, kept_id, (SELECT count(*) FROM assignments a WHERE a.user_id = k.id)::BIGINT AS contracts_moved
FROM k WHERE id <> kept_id
"""
