"""Taking in files of new units, each one JSON array of records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions import body as B
from estate_analytics.sources.files import write_table
from estate_analytics.sources.schemas import AREA

TEXTS, NUMBERS = ("cluster_id", "unit_number", "house_type"), ("land_area", "building_area")


def import_unit_files(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The units of every file in ``folder``, one row per array element, with the fields at fault.

    Files lie in folders named ``batch_id=<batch>``. A file that is not valid JSON
    as a whole gives no rows; given ``quarantine``, it is written there unchanged.
    ``position`` counts from 1. A value of another JSON type, or too large for its
    column, becomes null, and ``bad_fields`` names it; only ``house_type`` may be
    missing. An element that is not an object has no fields at all.
    """
    files = (spark.read.schema("value string, batch_id string").text(folder, wholetext=True)
             .withColumn("v", B.parsed("value")))
    if quarantine is not None:
        write_table(files.where("v is null").select("batch_id", "value"), quarantine)
    rows = files.where("v is not null").select(
        "batch_id", F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("at", "v"))
    v = F.col("v")
    values = {c: F.when(B.is_text(v, c), B.get_as(v, c, "string")) for c in TEXTS}
    # Rounded from the digits as written, not from an already rounded value.
    values |= {c: F.when(B.is_number(v, c), B.get_as(v, c, "decimal(38,20)")).try_cast(AREA) for c in NUMBERS}
    typed = rows.select("batch_id", (F.col("at") + 1).cast("long").alias("position"),
                        *[value.alias(c) for c, value in values.items()], B.json_type(v, "house_type").alias("house"))
    bad = [F.when(F.col(c).isNull() & (F.col("house").isNotNull() if c == "house_type" else F.lit(True)), c) for c in sorted(values)]
    return typed.withColumn("bad_fields", F.array_compact(F.array(*bad))).drop("house")
