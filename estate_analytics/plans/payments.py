"""Taking in the payment feed: admission decisions and the refreshed ledger."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estate_analytics.functions import body as B
from estate_analytics.operators import changes as C
from estate_analytics.operators.admission import (EXCEEDS, INVALID, OK, admit_payments, decide_in_order, from_cents,
                                                  to_cents)
from estate_analytics.operators.rollups import distinct_payments
from estate_analytics.session import ensure_checkpoint_dir, shared_dir
from estate_analytics.sources.files import write_tables
from estate_analytics.sources.tables import Tables, load_tables

MONEY = T.DecimalType(15, 2)


def payment_decisions(t: Tables) -> DataFrame:
    """Every distinct payment with its admission decision, folding from 0 paid."""
    return admit_payments(t.payments, t.assignments)


def contract_totals(t: Tables, decisions: DataFrame) -> DataFrame:
    """Per contract: admitted sum (0 if none), admitted and rejected payment counts."""
    per = (decisions.where(F.col("reason").isin(OK, EXCEEDS, INVALID))
           .groupBy("assignment_id")
           .agg(F.sum(F.when(F.col("admitted"), F.col("amount"))).alias("paid"),
                F.count(F.when(F.col("admitted"), F.lit(1))).alias("admitted"),
                F.count(F.when(~F.col("admitted"), F.lit(1))).alias("rejected")))
    return (t.assignments.select(F.col("id").alias("assignment_id"), "price")
            .join(per, "assignment_id", "left")
            .select("assignment_id", "price",
                    F.coalesce("paid", F.lit(0)).cast(MONEY).alias("paid_total"),
                    F.coalesce("admitted", F.lit(0)).cast("long").alias("admitted"),
                    F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected")))


def record_payments(t: Tables, out_dir: str) -> DataFrame:
    """Admit the feed and write the results under ``out_dir``.

    Writes ``decisions`` (every distinct payment with its outcome), ``ledger``
    (the admitted payment rows), ``quarantine`` (payments naming unknown
    contracts) and ``assignments`` (contracts with the new ``paid_total``).
    The decisions are written once and read back, so the fold runs once and
    everything else is derived from that stored table.
    """
    spark = t.spark
    decisions_path = os.path.join(out_dir, "decisions")
    payment_decisions(t).write.mode("overwrite").parquet(decisions_path)
    decisions = spark.read.parquet(decisions_path)
    pays = distinct_payments(t.payments)
    (pays.join(decisions.where(F.col("admitted")).select("id"), "id", "left_semi")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "ledger")))
    (pays.join(decisions.where(F.col("reason") == "unknown_contract").select("id"), "id", "left_semi")
     .write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine")))
    totals = contract_totals(t, decisions)
    (t.assignments.join(totals.select(F.col("assignment_id").alias("id"),
                                      F.col("paid_total").alias("new_paid")), "id", "left")
     .withColumn("paid_total", F.col("new_paid")).drop("new_paid")
     .select(*t.assignments.columns)
     .write.mode("overwrite").parquet(os.path.join(out_dir, "assignments")))
    return totals


def _queued(t: Tables) -> DataFrame:
    """Queued payment inserts with their typed fields, new id and first fault, if any."""
    requests = C.parse_bodies(C.distinct_requests(
        t.change_requests.where((F.col("entity") == "payments") & (F.col("op") == C.INSERT))))
    v, text = F.col("v"), lambda field: F.when(B.is_text(F.col("v"), field), B.get_as(F.col("v"), field, "string"))
    has = lambda field: B.has_key(F.col("keys"), field)
    number = F.when(B.is_number(v, "amount"), B.get_as(v, "amount", "decimal(38,10)"))
    written = F.when(text("amount").rlike(r"\A[0-9]+(\.[0-9]+)?\z"), text("amount").try_cast("decimal(38,10)"))
    amount = F.round(F.coalesce(number, written), 2)
    staff = t.users.where(F.col("role").isin("admin", "super_admin")).select(F.col("id").alias("actor_id"),
                                                                             F.lit(True).alias("staff"))
    contracts = t.assignments.select(F.col("id").alias("assignment_id"), to_cents(F.col("price")).alias("price_cents"))
    typed = requests.select(
        "request_id", "seq", "actor_id", "is_object", amount.alias("amount"), text("assignment_id").alias("assignment_id"),
        text("note").alias("note"), F.coalesce(F.try_to_date(text("paid_on"), "yyyy-MM-dd"),
                                               F.to_date("submitted_at")).alias("paid_on"),
        (has("paid_on") & ~C.real_iso_date(text("paid_on"))
         | has("note") & ~B.is_text(v, "note") & ~B.is_json_null(v, "note")).alias("misfit"))
    fault = (F.when(F.col("staff").isNull(), "FORBIDDEN")
             .when(~F.col("is_object") | F.coalesce(F.col("amount") < 1, F.lit(True)) | F.col("misfit"), "VALIDATION_ERROR")
             .when(F.col("price_cents").isNull(), "NOT_FOUND"))
    return (typed.join(staff, "actor_id", "left").join(contracts, "assignment_id", "left")
            .join(C.assign_row_ids(t.change_requests.where("entity = 'payments'")).select("request_id", F.col("new_id").alias("id")),
                  "request_id")
            .withColumn("fault", fault))


def apply_queued_payments(t: Tables, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Admit queued payments after the payment feed, in order, while they fit the contract's price.

    One row per request with its first fault, or the paid amount after it. Given
    ``out_dir``, writes ``payments`` with the new rows and ``assignments`` with
    refreshed amounts paid. A payment that an earlier run has stored keeps its
    place in the queue and is not added again.
    """
    ensure_checkpoint_dir(t.spark)
    queued = _queued(t).checkpoint()
    feed = t.payments.join(t.assignments.select(F.col("id").alias("assignment_id"), to_cents(F.col("price")).alias("price_cents")),
                           "assignment_id").join(queued.select("id", F.lit(1).alias("queue")), "id", "left").select(
        "id", "assignment_id", "seq", "price_cents", to_cents(F.col("amount")).alias("amount_cents"),
        F.coalesce("queue", F.lit(0)).alias("queue"))
    # An amount beyond any price stays so in cents that fit a long.
    cents = to_cents(F.least("amount", F.lit(10 ** 14).cast("decimal(38,2)")))
    new = (queued.where("fault is null").join(t.payments.select("id"), "id", "left_anti")
           .select("id", "assignment_id", "seq", "price_cents", cents.alias("amount_cents"), F.lit(1).alias("queue")))
    decisions = decide_in_order(feed.unionByName(new), ("queue", "seq", "id")).select(
        "id", "assignment_id", "admitted", from_cents(F.col("paid_after_cents")).alias("paid_after")).checkpoint()
    decided = (queued.join(decisions.select("id", "admitted", "paid_after"), "id", "left")
               .withColumn("error", F.coalesce("fault", F.when(~F.coalesce("admitted", F.lit(False)), "EXCEEDS_PRICE")))
               .withColumn("applied", F.col("error").isNull()))
    if out_dir is not None:
        stamp = F.lit(as_of).cast("timestamp") if as_of is not None else F.current_timestamp()
        rows = decided.where("applied").join(t.payments.select("id"), "id", "left_anti").select(
            "id", "assignment_id", F.col("amount").cast(MONEY).alias("amount"), "paid_on", "note",
            F.col("actor_id").alias("created_by"), stamp.alias("created_at"), "seq")
        paid = decisions.groupBy(F.col("assignment_id").alias("id")).agg(F.max("paid_after").alias("paid"))
        total = F.coalesce("paid", F.lit(0)).cast(MONEY)
        contracts = t.assignments.join(paid, "id", "left").withColumns({
            "updated_at": F.when(total != F.col("paid_total"), stamp).otherwise(F.col("updated_at")), "paid_total": total})
        write_tables(out_dir, {"payments": t.payments.unionByName(rows),
                               "assignments": contracts.select(*t.assignments.columns)})
    return decided.select("request_id", "applied", "error", F.when(F.col("applied"), F.col("paid_on")).alias("paid_on"),
                          F.when(F.col("applied"), F.col("paid_after")).alias("paid_after"))


def apply_queued_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_queued_payments(load_tables(spark, data_dir), shared_dir(spark, "queued-payments"))


def admit_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_decisions(load_tables(spark, data_dir))


def record_payments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return record_payments(load_tables(spark, data_dir), shared_dir(spark, "record_payments"))


#: The fold as a recursive query: one step per payment of each contract, in seq order.
ADMIT_PAYMENTS_SQL = """
WITH RECURSIVE p AS (SELECT DISTINCT id, assignment_id, amount, seq FROM payments),
k AS (SELECT p.*, a.price,
             row_number() OVER (PARTITION BY p.assignment_id ORDER BY p.seq, p.id) AS n
      FROM p JOIN assignments a ON a.id = p.assignment_id),
fold(assignment_id, n, paid, admitted) AS (
  SELECT DISTINCT assignment_id, 0::BIGINT, 0::DECIMAL(38,2), false FROM k
  UNION ALL
  SELECT f.assignment_id, f.n + 1,
         CASE WHEN k.amount > 0 AND f.paid + k.amount <= k.price THEN f.paid + k.amount ELSE f.paid END,
         k.amount > 0 AND f.paid + k.amount <= k.price
  FROM fold f JOIN k ON k.assignment_id = f.assignment_id AND k.n = f.n + 1)
SELECT k.id, k.assignment_id, k.amount, f.admitted,
       CASE WHEN k.amount <= 0 THEN 'invalid_amount' WHEN f.admitted THEN 'ok'
            ELSE 'exceeds_price' END AS reason,
       f.paid::DECIMAL(15,2) AS paid_after
FROM k JOIN fold f ON f.assignment_id = k.assignment_id AND f.n = k.n
UNION ALL
SELECT id, assignment_id, amount, false, 'unknown_contract', NULL::DECIMAL(15,2)
FROM p WHERE assignment_id NOT IN (SELECT id FROM assignments)
"""

#: Per-contract totals of the fold above.
RECORD_PAYMENTS_SQL = f"""
WITH d AS ({ADMIT_PAYMENTS_SQL})
SELECT a.id AS assignment_id, a.price,
       coalesce((SELECT sum(amount) FROM d WHERE d.assignment_id = a.id AND d.admitted), 0)::DECIMAL(15,2) AS paid_total,
       (SELECT count(*) FROM d WHERE d.assignment_id = a.id AND d.admitted)::BIGINT AS admitted,
       (SELECT count(*) FROM d WHERE d.assignment_id = a.id AND NOT d.admitted)::BIGINT AS rejected
FROM assignments a
"""
