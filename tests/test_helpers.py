import json

from pyspark.sql import functions as F

from estate_analytics.functions.expr import nest_optional, percent_paid, payment_progress
from estate_analytics.operators.paging import page_meta
from estate_analytics.sources.files import json_source


def test_json_source_keeps_corrupt_records(spark, tmp_path):
    # Made-up unit records: one good, one with text where a number belongs, then a broken file.
    good = [{"id": "u1", "cluster_id": "c1", "unit_number": "A-1", "land_area": 90.5,
             "building_area": 45, "build_status": "not_started", "progress_pct": 0}]
    (tmp_path / "a.json").write_text(json.dumps(good))
    (tmp_path / "b.json").write_text('[{"id": "u2", "unit_number": ')
    df = json_source(spark, str(tmp_path), "units")
    collected = df.collect()
    rows = {r.id: r for r in collected}
    assert str(rows["u1"].land_area) == "90.50" and rows["u1"]._corrupt_record is None
    assert sum(r._corrupt_record is not None for r in collected) == 1


def test_nest_optional_is_null_when_join_missed(spark):
    df = spark.createDataFrame([("r1", "s1", "Stage"), ("r2", None, None)], "id string, sid string, name string")
    got = {r.id: r.stage for r in df.select("id", nest_optional("sid", id="sid", name="name").alias("stage")).collect()}
    assert got["r2"] is None and got["r1"].name == "Stage"


def test_percent_paid_rounding_and_zero_price(spark):
    df = spark.createDataFrame([("10.05", "1000"), ("5", "0")], "paid string, price string").select(
        F.col("paid").cast("decimal(15,2)").alias("paid"), F.col("price").cast("decimal(15,2)").alias("price"))
    rows = df.select(percent_paid("paid", "price").alias("p"), payment_progress("paid", "price").alias("q")).collect()
    assert str(rows[0].p) == "1.01" and rows[1].p is None and str(rows[1].q) == "0.00"


def test_page_meta(spark):
    df = spark.range(31)
    row = page_meta(df, page=2, limit=15).first()
    assert (row.page, row.limit, row.total, row.pages) == (2, 15, 31, 3)
