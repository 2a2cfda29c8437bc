"""Queued changes to single units, each decided on its own in queue order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.functions import body as B
from estate_analytics.operators import changes as C
from estate_analytics.operators.apply import merge_applied
from estate_analytics.operators.claims import refused_claims
from estate_analytics.session import ensure_checkpoint_dir, shared_dir
from estate_analytics.sources.files import write_tables
from estate_analytics.sources.schemas import AREA, DOMAINS
from estate_analytics.sources.tables import Tables, load_tables

FIELDS = ["cluster_id", "unit_number", "house_type", "land_area", "building_area", "build_status", "progress_pct"]


def _typed_fields() -> tuple[dict[str, Column], Column]:
    """Each field's value, and whether the body sets one of them wrongly."""
    v = F.col("v")
    text = {c: F.when(B.is_text(v, c), B.get_as(v, c, "string"))
            for c in ("cluster_id", "unit_number", "house_type", "build_status")}
    number = {c: F.when(B.is_number(v, c), B.get_as(v, c, "decimal(38,10)"))
              for c in ("land_area", "building_area", "progress_pct")}
    areas = {c: number[c].try_cast(AREA) for c in ("land_area", "building_area")}
    pct = number["progress_pct"]
    right = {
        "cluster_id": F.col("cluster_found"),
        "unit_number": F.length(text["unit_number"]) >= 1,
        "house_type": B.is_text(v, "house_type") | B.is_json_null(v, "house_type"),
        "build_status": text["build_status"].isin(*DOMAINS["units"]["build_status"]),
        "progress_pct": (pct == F.floor(pct)) & pct.between(0, 100),
        **{c: B.is_json_null(v, c) | ((number[c] > 0) & areas[c].isNotNull()) for c in areas},
    }
    wrong = F.lit(False)
    for c in FIELDS:
        wrong = wrong | (F.array_contains("set_fields", c) & ~F.coalesce(right[c], F.lit(False)))
    return {**text, **areas, "progress_pct": pct.try_cast("short")}, wrong


def apply_unit_patches(t: Tables, out_dir: str | None = None, as_of=None) -> DataFrame:
    """Decide every queued patch of a unit and, given ``out_dir``, write the changed ``units``.

    Only admins may change units. A patch is refused as a whole if it sets none
    of the known fields or one of them wrongly, or if another unit holds the
    cluster and number that it asks for, after all patches applied before.
    """
    ensure_checkpoint_dir(t.spark)
    requests = C.parse_bodies(C.distinct_requests(
        t.change_requests.where((F.col("entity") == "units") & (F.col("op") == C.PATCH))))
    known = F.array_intersect(F.coalesce("keys", F.array().cast("array<string>")), F.array(*map(F.lit, FIELDS)))
    requests = requests.withColumns({"set_fields": known, "asked": B.get_as(F.col("v"), "cluster_id", "string")})
    flag = lambda df, column, name: df.select(F.col("id").alias(column), F.lit(True).alias(name))
    requests = (requests.join(flag(t.clusters, "asked", "cluster_found"), "asked", "left")
                .join(flag(t.users.where("role = 'admin'"), "actor_id", "admin"), "actor_id", "left")
                .join(flag(t.units, "target_id", "unit_found"), "target_id", "left"))
    values, wrong = _typed_fields()
    fault = (F.when(F.col("admin").isNull(), "FORBIDDEN")
             .when(~F.col("is_object") | (F.size("set_fields") == 0) | wrong, "VALIDATION_ERROR")
             .when(F.col("unit_found").isNull(), "NOT_FOUND"))
    typed = requests.select("request_id", "seq", "target_id", "set_fields", fault.alias("fault"),
                            *[values[c].alias(c) for c in FIELDS]).checkpoint()
    claims = typed.where("fault is null").withColumnRenamed("target_id", "id")
    refused = refused_claims(claims, t.units, ("cluster_id", "unit_number")).withColumn("held", F.lit("CONFLICT"))
    decided = (typed.join(refused, "request_id", "left").withColumn("error", F.coalesce("fault", "held"))
               .withColumn("applied", F.col("error").isNull()).checkpoint())
    if out_dir is not None:
        write_tables(out_dir, {"units": merge_applied(t.units, decided.where("applied"), FIELDS, as_of)})
    return decided.select("request_id", F.col("target_id").alias("unit_id"), "applied", "error")


def apply_unit_patches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_unit_patches(load_tables(spark, data_dir), shared_dir(spark, "unit-patches"))
