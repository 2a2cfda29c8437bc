"""Money reports for management and collections: sales, arrears and settled instalments."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.operators.hierarchy import with_company
from estate_analytics.operators.rollups import distinct_payments
from estate_analytics.plans.payments import ADMIT_PAYMENTS_SQL, MONEY, payment_decisions
from estate_analytics.sources.tables import Tables, load_tables

AS_OF = dt.date(2026, 12, 31)


def admitted_payments(t: Tables) -> DataFrame:
    """Admitted payments with their date and the contract's admitted amount after each."""
    dates = distinct_payments(t.payments.select("id", "paid_on"))
    return (payment_decisions(t).where("admitted").select("id", "assignment_id", "amount", "paid_after")
            .join(dates, "id"))


def monthly_sales_report(t: Tables) -> DataFrame:
    """Contracts sold, their value and money collected, per company and calendar month.

    Contracts whose unit, cluster or project is missing are left out with their payments.
    """
    sold = with_company(t.assignments.select("id", "unit_id", "purchased_on", "status", "price"), t)
    month = lambda c: F.trunc(c, "month").alias("month")
    nothing = F.lit(0).cast("decimal(25,2)")
    sales = sold.groupBy("company_id", month("purchased_on")).agg(
        F.count("*").alias("contracts"), F.count_if(F.col("status") == "active").alias("contracts_active"),
        F.sum("price").cast("decimal(25,2)").alias("sales_value"), F.max(nothing).alias("collected"))
    money = (admitted_payments(t).groupBy("assignment_id", month("paid_on")).agg(F.sum("amount").alias("paid"))
             .join(sold.select(F.col("id").alias("assignment_id"), "company_id"), "assignment_id")
             .groupBy("company_id", "month").agg(F.sum("paid").cast("decimal(25,2)").alias("collected"))
             .select("company_id", "month", F.lit(0).cast("long").alias("contracts"),
                     F.lit(0).cast("long").alias("contracts_active"), nothing.alias("sales_value"), "collected"))
    return sales.unionByName(money).groupBy("company_id", "month").agg(
        *[F.sum(c).cast(dtype).alias(c) for c, dtype in (("contracts", "long"), ("contracts_active", "long"),
                                                         ("sales_value", "decimal(25,2)"), ("collected", "decimal(25,2)"))])


def _instalment() -> Column:
    """One instalment, in whole rupiah."""
    return F.round(F.col("price") / F.col("term_months"), 0)


def _instalments_up_to(n: Column) -> Column:
    """What the first ``n`` instalments total: the last one settles the price exactly."""
    return F.when(n >= F.col("term_months"), F.col("price")).otherwise(F.least(n * _instalment(), F.col("price")))


def _first_instalment_above(paid: Column) -> Column:
    """The first instalment with which the plan's total passes ``paid``, an amount below the price."""
    step = _instalment()
    passed = F.floor(paid / F.when(step > 0, step)) + 1
    return F.least(F.coalesce(passed, F.col("term_months")), F.col("term_months")).cast("int")


def payment_arrears(t: Tables, as_of: dt.date = AS_OF, down_share: Decimal = Decimal("0.20")) -> DataFrame:
    """Per contract, the amount due by ``as_of`` under its plan against the admitted amount paid.

    Cash is due at once; a mortgage's down payment is its ``down_share``; instalments
    follow monthly. ``overdue_since`` is the first due date at which the plan's
    total passes the amount paid. Contracts without a plan have null there.
    """
    day = F.lit(as_of)
    paid = (admitted_payments(t).where(F.col("paid_on") <= day).groupBy(F.col("assignment_id").alias("id"))
            .agg(F.sum("amount").alias("paid")))
    months = (F.year(day) - F.year("purchased_on")) * 12 + F.month(day) - F.month("purchased_on")
    elapsed = F.greatest(months - (F.add_months("purchased_on", months) > day).cast("int"), F.lit(0))
    by_plan = (F.when(F.col("payment_method") == "cash", F.col("price"))
               .when(F.col("payment_method") == "mortgage",
                     F.least(F.round(F.col("price") * F.lit(down_share), 0), F.col("price"))))
    in_parts = (F.col("payment_method") == "instalment") & (F.col("term_months") > 0)
    due = F.when(in_parts, _instalments_up_to(elapsed)).otherwise(
        F.when(F.col("purchased_on") > day, by_plan * 0).otherwise(by_plan))
    since = F.when(in_parts, F.add_months("purchased_on", _first_instalment_above(F.col("paid")))).otherwise(F.col("purchased_on"))
    return (t.assignments.join(paid, "id", "left")
            .withColumn("paid", F.coalesce("paid", F.lit(0)).cast(MONEY)).withColumn("due", due.cast(MONEY))
            .withColumn("arrears", F.when(F.col("due").isNotNull(), F.greatest(F.col("due") - F.col("paid"), F.lit(0))).cast(MONEY))
            .select(F.col("id").alias("assignment_id"), "user_id", "status", "due", "paid", "arrears",
                    F.when(F.col("arrears") > 0, since).alias("overdue_since")))


def instalment_settlement(t: Tables) -> DataFrame:
    """Which instalments each admitted payment settles, oldest first, and how late.

    Payments and instalments both cut the price into consecutive stretches; a
    payment settles an instalment by the stretch that they share.
    """
    contracts = t.assignments.where("payment_method = 'instalment' AND price > 0 AND term_months > 0").select(
        F.col("id").alias("assignment_id"), "price", "term_months", "purchased_on")
    money = admitted_payments(t).join(contracts, "assignment_id").withColumn("before", F.col("paid_after") - F.col("amount"))
    step = _instalment()
    last = F.least(F.coalesce(F.ceil(F.col("paid_after") / F.when(step > 0, step)), F.col("term_months")), F.col("term_months"))
    parts = money.withColumn("n", F.explode(F.sequence(_first_instalment_above(F.col("before")), last.cast("int"))))
    shared = F.least("paid_after", _instalments_up_to(F.col("n"))) - F.greatest("before", _instalments_up_to(F.col("n") - 1))
    due = F.add_months("purchased_on", F.col("n"))
    return (parts.select("assignment_id", "n", F.col("id").alias("payment_id"), shared.cast(MONEY).alias("amount"),
                         due.alias("due_on"), F.date_diff("paid_on", due).alias("days_late")).where("amount > 0"))


def monthly_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_sales_report(load_tables(spark, data_dir))


def payment_arrears_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_arrears(load_tables(spark, data_dir))


def instalment_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return instalment_settlement(load_tables(spark, data_dir))


#: Admitted payments with their dates.
_ADMITTED = f"""d AS ({ADMIT_PAYMENTS_SQL}),
ap AS (SELECT DISTINCT d.id, d.assignment_id, d.amount, d.paid_after, p.paid_on
       FROM d JOIN payments p ON p.id = d.id WHERE d.admitted)"""

#: Every instalment of each contract with its due date and the plan's total up to it.
_PLAN = """i AS (SELECT a.id, n::INT AS n, (a.purchased_on + to_months(n::INT))::DATE AS due_on,
             CASE WHEN n = term_months THEN price ELSE least(n * round(price / term_months), price) END AS total
      FROM assignments a, unnest(range(1, term_months + 1)) AS x(n)
      WHERE payment_method = 'instalment' AND term_months > 0)"""

MONTHLY_SALES_REPORT_SQL = f"""
WITH {_ADMITTED},
c AS (SELECT a.*, p.company_id FROM assignments a JOIN units u ON u.id = a.unit_id
      JOIN clusters k ON k.id = u.cluster_id JOIN projects p ON p.id = k.project_id),
m AS (SELECT company_id, date_trunc('month', purchased_on)::DATE AS month, 1 AS n, (status = 'active')::INT AS act,
             price, 0 AS money FROM c
      UNION ALL SELECT company_id, date_trunc('month', paid_on)::DATE, 0, 0, 0, ap.amount
      FROM ap JOIN c ON c.id = ap.assignment_id)
SELECT company_id, month, sum(n)::BIGINT AS contracts, sum(act)::BIGINT AS contracts_active,
       sum(price)::DECIMAL(25,2) AS sales_value, sum(money)::DECIMAL(25,2) AS collected
FROM m GROUP BY ALL
"""

PAYMENT_ARREARS_SQL = f"""
WITH {_ADMITTED}, {_PLAN},
j AS (SELECT id, purchased_on AS due_on, price AS total FROM assignments WHERE payment_method = 'cash'
      UNION ALL SELECT id, purchased_on, least(round(price * 0.20), price) FROM assignments WHERE payment_method = 'mortgage'
      UNION ALL SELECT id, due_on, total FROM i),
q AS (SELECT assignment_id, sum(amount) AS paid FROM ap WHERE paid_on <= DATE '2026-12-31' GROUP BY 1),
s AS (SELECT a.id, a.user_id, a.status, coalesce(q.paid, 0) AS paid,
             (SELECT coalesce(max(CASE WHEN due_on <= DATE '2026-12-31' THEN total END), 0) + 0 * count(*)
              FROM j WHERE j.id = a.id HAVING count(*) > 0) AS due,
             (SELECT min(due_on) FROM j WHERE j.id = a.id AND total > coalesce(q.paid, 0)) AS since
      FROM assignments a LEFT JOIN q ON q.assignment_id = a.id)
SELECT id AS assignment_id, user_id, status, due::DECIMAL(15,2) AS due, paid::DECIMAL(15,2) AS paid,
       CASE WHEN due IS NOT NULL THEN greatest(due - paid, 0) END::DECIMAL(15,2) AS arrears,
       CASE WHEN due > paid THEN since END AS overdue_since
FROM s
"""

INSTALMENT_SETTLEMENT_SQL = f"""
WITH {_ADMITTED}, {_PLAN},
k AS (SELECT *, coalesce(lag(total) OVER (PARTITION BY id ORDER BY n), 0) AS before FROM i)
SELECT ap.assignment_id, k.n, ap.id AS payment_id,
       (least(k.total, ap.paid_after) - greatest(k.before, ap.paid_after - ap.amount))::DECIMAL(15,2) AS amount,
       k.due_on, date_diff('day', k.due_on, ap.paid_on)::INT AS days_late
FROM ap JOIN k ON k.id = ap.assignment_id
WHERE least(k.total, ap.paid_after) > greatest(k.before, ap.paid_after - ap.amount)
"""
