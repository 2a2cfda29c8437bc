import datetime as dt

from pyspark.sql import functions as F

from estate_analytics.plans import intake as I
from estate_analytics.sources.tables import Tables, load_tables

CR = ("request_id string, batch_id string, seq long, entity string, op string, target_id string, "
      "actor_id string, body string")
C1 = "0b1e1a26-c546-4b00-8934-1ecfd602c1db"
C2 = "1b1e1a26-c546-4b00-8934-1ecfd602c1db"


def _tables(spark, base_dir, rows, **extra):
    """The tables of ``base_dir`` with made-up requests and accounts (and any extra tables) swapped in."""
    cr = spark.createDataFrame(rows, CR).withColumn("submitted_at", F.current_timestamp())
    # Made-up accounts: a super admin, an admin and a customer.
    users = spark.createDataFrame([("sa", None, "super_admin"), ("ad", "co1", "admin"), ("cu", None, "customer")],
                                  "id string, company_id string, role string")
    frames = {"change_requests": cr, "users": users}
    frames.update(extra)
    return Tables(spark, base_dir, overrides=frames)


def test_company_codes_first_valid_wins(spark, sf_mid, tmp_path):
    companies = spark.createDataFrame([("c0", "PT A", "AAA")], "id string, name string, code string") \
        .withColumn("address", F.lit(None).cast("string")).withColumn("logo_url", F.lit(None).cast("string")) \
        .withColumn("created_at", F.current_timestamp()).withColumn("updated_at", F.current_timestamp()) \
        .withColumn("seq", F.lit(1).cast("long"))
    # Made-up company requests.
    rows = [("r1", "b", 1, "companies", "insert", None, "cu", '{"name": "X", "code": "NEW"}'),
            ("r2", "b", 2, "companies", "insert", None, "sa", '{"name": "X", "code": "aaa"}'),
            ("r3", "b", 3, "companies", "insert", None, "sa", '{"name": "X", "code": "AAA"}'),
            ("r4", "b", 4, "companies", "insert", None, "sa", '{"name": null, "code": "NEW"}'),
            ("r5", "b", 5, "companies", "insert", None, "sa", '{"name": "", "code": "NEW"}'),
            ("r6", "b", 6, "companies", "insert", None, "sa", '{"name": "Y", "code": "NEW"}'),
            ("r7", "b", 7, "companies", "insert", None, None, '{"name": "Z", "code": 12}')]
    t = _tables(spark, sf_mid, rows, companies=companies)
    out_dir = str(tmp_path / "out")
    got = {r.request_id: (r.applied, r.error) for r in I.apply_company_changes(t, None, out_dir).collect()}
    assert got == {"r1": (False, "FORBIDDEN"), "r2": (True, None), "r3": (False, "CONFLICT"),
                   "r4": (False, "VALIDATION_ERROR"), "r5": (True, None), "r6": (False, "CONFLICT"),
                   "r7": (False, "FORBIDDEN")}
    written = spark.read.parquet(f"{out_dir}/companies.parquet")
    assert sorted(r.code for r in written.collect()) == ["AAA", "NEW", "aaa"]


def test_bulk_unit_batches_all_or_nothing_in_order(spark, sf_mid):
    # Made-up clusters, units and unit requests.
    clusters = spark.createDataFrame([(C1,), (C2,)], "id string")
    units = spark.createDataFrame([(C1, "A-1")], "cluster_id string, unit_number string")
    body = lambda n, extra="": (f'{{"cluster_id": "{C1}", "unit_number": "{n}", "land_area": 90, '
                                f'"building_area": 45.5{extra}}}')
    rows = [
        # b1: fine; takes A-2.
        ("r1", "b1", 1, "units", "insert", None, "ad", body("A-2")),
        ("r2", "b1", 2, "units", "insert", None, "ad", body("A-3")),
        # b2: A-2 already taken by applied b1 -> rejected, one failing request.
        ("r3", "b2", 3, "units", "insert", None, "ad", body("A-2")),
        ("r4", "b2", 4, "units", "insert", None, "ad", body("A-9")),
        # b3: text area fails -> rejected; its A-9 does not block b4.
        ("r5", "b3", 5, "units", "insert", None, "ad", body("A-9").replace("45.5", '"45.5"')),
        # b4: A-9 is free because b2 and b3 were rejected.
        ("r6", "b4", 6, "units", "insert", None, "ad", body("A-9")),
        # b5: duplicate inside the batch, and A-1 exists.
        ("r7", "b5", 7, "units", "insert", None, "ad", body("A-7")),
        ("r8", "b5", 8, "units", "insert", None, "ad", body("A-7")),
        ("r9", "b5", 9, "units", "insert", None, "ad", body("A-1")),
        # b6: wrong actor.
        ("r10", "b6", 10, "units", "insert", None, "sa", body("Z-1")),
    ]
    t = _tables(spark, sf_mid, rows, clusters=clusters, units=units)
    got = {r.batch_id: (r.requests, r.failed, r.applied) for r in I.bulk_unit_load(t).collect()}
    assert got == {"b1": (2, 0, True), "b2": (2, 1, False), "b3": (1, 1, False),
                   "b4": (1, 0, True), "b5": (3, 3, False), "b6": (1, 1, False)}


def test_bulk_unit_load_on_queue_writes_units(spark, sf_mid, tmp_path):
    t = load_tables(spark, sf_mid)
    out = I.bulk_unit_load(t, dt.datetime(2027, 1, 1), str(tmp_path / "o"))
    applied = out.where("applied").agg(F.sum("requests")).first()[0] or 0
    written = spark.read.parquet(str(tmp_path / "o" / "units.parquet"))
    assert written.count() == t.units.count() + applied
    assert written.groupBy("cluster_id", "unit_number").count().where("count > 1").count() == \
        t.units.groupBy("cluster_id", "unit_number").count().where("count > 1").count()


def test_media_upload_limits(spark, sf_mid):
    # Made-up units, reports, files and upload requests.
    units = spark.createDataFrame([("u1",)], "id string")
    progress = spark.createDataFrame([("p1",)], "id string")
    media = spark.createDataFrame([("m1", "k1")], "id string, storage_key string")
    f = lambda extra="": f'{{"unit_id": "u1", "kind": "photo", "url": "x"{extra}}}'
    rows = [(f"a{i}", "ok", i, "media", "insert", None, "ad", f(', "size_bytes": 10')) for i in range(10)]
    rows += [(f"b{i}", "toomany", 20 + i, "media", "insert", None, "ad", f()) for i in range(11)]
    rows += [("c1", "big", 40, "media", "insert", None, "ad", f(', "size_bytes": 52428801')),
             ("d1", "kind", 41, "media", "insert", None, "sa", f().replace("photo", "foto")),
             ("e1", "report", 42, "media", "insert", None, "sa", f(', "progress_id": "nope"')),
             ("e2", "report2", 43, "media", "insert", None, "sa", f(', "progress_id": null')),
             ("g1", "cust", 44, "media", "insert", None, "cu", f())]
    t = _tables(spark, sf_mid, rows, units=units, progress=progress, media=media)
    got = {r.batch_id: (r.files, r.total_bytes, r.accepted) for r in I.media_upload_intake(t).collect()}
    assert got == {"ok": (10, 100, True), "toomany": (11, 0, False), "big": (1, 52428801, False),
                   "kind": (1, 0, False), "report": (1, 0, False), "report2": (1, 0, True),
                   "cust": (1, 0, False)}
