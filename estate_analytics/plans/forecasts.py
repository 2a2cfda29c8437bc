"""Estimates learned from the stored tables: handover dates and unit prices."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.plans.site_stages import fold_stage, plain_stage
from estate_analytics.sources.tables import Tables, load_tables

#: The day whose forecast the stored reports can still confirm.
AS_OF = dt.date(2025, 5, 31)


def handover_forecast(t: Tables, as_of: dt.date = AS_OF, final_stage: str = "handover check") -> DataFrame:
    """When each unit under construction will be handed over, as known on ``as_of``.

    Finished units tell how many days lie between the start of a stage and the
    handover. The median of these counts from the start of a unit's newest
    stage; where no finished unit had that stage, the whole time of building
    counts from the unit's first report. A unit that is late, but not later than
    finished ones have been, is expected the next day. One that is later than
    that has stopped, and is taken to go on from its stage now.
    """
    stage = F.col("stage")
    final = F.when(F.startswith(plain_stage(stage), F.lit(final_stage)), F.col("reported_on"))
    stages = (t.progress.where(F.col("reported_on") <= F.lit(as_of)).groupBy("unit_id", fold_stage(stage).alias("stage"))
              .agg(F.min("reported_on").alias("start"), F.max("reported_on").alias("last"), F.min(final).alias("handed_on")))
    state = stages.groupBy("unit_id").agg(
        F.min("start").alias("first"), F.max("last").alias("last_report_on"), F.min("handed_on").alias("handed_on"),
        F.max_by("stage", F.struct("start", "stage")).alias("stage"), F.max("start").alias("start"))
    known = state.join(t.units.select(F.col("id").alias("unit_id")), "unit_id", "left_semi")

    usual = lambda days: F.percentile(days, F.array(F.lit(0.5), F.lit(0.99)))
    finished = known.where("handed_on is not null").select("unit_id", "first", F.col("handed_on").alias("end"))
    by_stage = (stages.join(finished, "unit_id").where("start <= end").groupBy("stage")
                .agg(usual(F.date_diff("end", "start")).alias("left")))
    overall = finished.select(usual(F.date_diff("end", "first"))).scalar()

    since = F.when(F.col("left").isNotNull(), F.col("start")).otherwise(F.col("first"))
    days = F.coalesce("left", overall)
    middle, longest = F.ceil(F.get(days, F.lit(0))).cast("int"), F.ceil(F.get(days, F.lit(1))).cast("int")
    today, tomorrow = F.lit(as_of), F.lit(as_of + dt.timedelta(days=1))
    due = F.date_add("since", F.col("middle"))
    expected = (F.when(due > today, due)
                .when(F.date_add("since", F.col("longest")) >= today, tomorrow)
                .when(F.col("middle").isNotNull(), F.greatest(F.date_add(today, F.col("middle")), tomorrow)))
    return (known.where("handed_on is null").join(by_stage, "stage", "left")
            .select("unit_id", "last_report_on", since.alias("since"), middle.alias("middle"), longest.alias("longest"))
            .select("unit_id", "last_report_on", expected.alias("expected_on")))


def unit_price_estimates(t: Tables) -> DataFrame:
    """What each unit should sell for, from sales of other units like it, beside its own last price.

    Like it are units of the same house type; else those whose building area is
    within about a tenth; else all. The estimate is the geometric mean of their
    prices, which a single mistyped price moves little. Logarithms are summed as
    whole millionths, so that taking out a unit's own sales leaves no trace.
    """
    price = F.col("price")
    sales = (t.assignments.where(price > 0).groupBy(F.col("unit_id").alias("id"))
             .agg(F.count("*").alias("own_n"), F.sum(F.round(F.ln(price.cast("double")) * 1e6).cast("long")).alias("own_sum"),
                  F.max_by("price", F.struct("purchased_on", "id")).alias("sold_price")))
    area = F.col("building_area").cast("double")
    kind = F.lower(F.trim("house_type"))
    units = (t.units.select("id", F.when(kind != "", kind).alias("kind"),
                            F.when(area > 0, F.floor(F.ln(area) * 10)).alias("size"))
             .join(sales, "id", "left"))
    sold = units.where("own_n is not null")
    totals = F.struct(F.sum("own_n").alias("n"), F.sum("own_sum").alias("sum"))
    all_sales = sold.select(totals).scalar()
    by = lambda c: sold.where(F.col(c).isNotNull()).groupBy(c).agg(totals.alias(f"by_{c}"))

    n, own = F.coalesce("own_n", F.lit(0)), F.coalesce("own_sum", F.lit(0))
    others = lambda c: F.when(F.col(f"{c}.n") > n, (F.col(f"{c}.sum") - own) / (F.col(f"{c}.n") - n))
    mean = F.coalesce(others("by_kind"), others("by_size"), others("by_all"))
    return (units.join(by("kind"), "kind", "left").join(by("size"), "size", "left").withColumn("by_all", all_sales)
            .select(F.col("id").alias("unit_id"),
                    F.greatest(F.exp(mean / 1e6), F.when(mean.isNotNull(), F.lit(0.01))).cast("decimal(15,2)")
                    .alias("estimated_price"), "sold_price"))


def handover_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return handover_forecast(load_tables(spark, data_dir))


def unit_price_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_price_estimates(load_tables(spark, data_dir))
