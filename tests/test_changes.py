import datetime as dt
import re

from pyspark.sql import functions as F

from estate_analytics.plans import changes as P
from estate_analytics.functions.body import body_keys
from estate_analytics.sources.tables import Tables, load_tables

CR_SCHEMA = ("request_id string, batch_id string, seq long, entity string, op string, "
             "target_id string, actor_id string, body string")


def _requests(spark, rows):
    df = spark.createDataFrame(rows, CR_SCHEMA)
    return df.withColumn("submitted_at", F.lit(dt.datetime(2026, 1, 1)).cast("timestamp"))


def test_intake_fields_and_quarantine(spark, tmp_path):
    # Made-up requests: a good insert, a truncated body, an array, a delete, a patch with null.
    rows = [("r1", "b", 1, "units", "insert", None, "a", '{"unit_number": "A-1", "zz": 1, "id": "x"}'),
            ("r2", "b", 2, "units", "insert", None, "a", '{"unit_number": "A-'),
            ("r3", "b", 3, "units", "patch", "u", "a", "[1, 2]"),
            ("r4", "b", 4, "units", "delete", "u", "a", None),
            ("r5", "b", 5, "units", "patch", "u", "a", '{"house_type": null}'),
            ("r5", "b", 5, "units", "patch", "u", "a", '{"house_type": null}')]
    t = Tables(spark, str(tmp_path), overrides={"change_requests": _requests(spark, rows)})
    out = {r.request_id: r for r in P.change_request_intake(t, str(tmp_path / "q")).collect()}
    assert len(out) == 5
    assert out["r1"].body_ok and out["r1"].fields == ["id", "unit_number", "zz"]
    assert out["r1"].unknown_fields == ["id", "zz"]
    assert not out["r2"].body_ok and out["r2"].fields == []
    assert not out["r3"].body_ok
    assert out["r4"].body_ok and out["r4"].fields == []
    assert out["r5"].fields == ["house_type"] and out["r5"].unknown_fields == []
    assert spark.read.parquet(str(tmp_path / "q")).count() == 2


def test_user_registration_checks(spark, tmp_path):
    # Made-up registrations with deliberately bad fields.
    bodies = {
        "ok": '{"name": "Ab", "email": "a.b+c@mail.example", "phone": "0812", "role": "customer"}',
        "short": '{"name": "A", "email": "a@b.co"}',
        "dots": '{"name": "Ann", "email": "a..b@x.com"}',
        "lead": '{"name": "Ann", "email": ".ab@x.com"}',
        "apos": '{"name": "Ann", "email": "ab\'@x.com"}',
        "nl": '{"name": "Ann", "email": "a@x.com", "phone": "0812\\n"}',
        "nullphone": '{"name": "Ann", "email": "a@x.com", "phone": null, "role": "boss"}',
        "notobj": '"x"',
        "tld": '{"name": "Ann", "email": "a@x.c"}',
    }
    rows = [(k, "b", i, "users", "insert", None, None, v) for i, (k, v) in enumerate(bodies.items())]
    t = Tables(spark, str(tmp_path), overrides={"change_requests": _requests(spark, rows)})
    got = {r.request_id: r.errors for r in P.validate_user_registrations(t).collect()}
    assert got == {"ok": [], "short": ["name"], "dots": ["email"], "lead": ["email"],
                   "apos": ["email"], "nl": ["phone"], "nullphone": ["phone", "role"],
                   "notobj": ["body"], "tld": ["email"]}


def test_progress_request_checks(spark, tmp_path):
    u = "0b1e1a26-C546-4b00-8934-1ecfd602c1db"
    bodies = {
        "ok": f'{{"unit_id": "{u}", "stage": "S", "progress_pct": 45, "reported_on": "2024-02-29"}}',
        "frac": f'{{"unit_id": "{u}", "stage": "S", "progress_pct": 12.5, "reported_on": "2024-02-29"}}',
        "text": f'{{"unit_id": "{u}", "stage": "", "progress_pct": "45", "reported_on": "2024-02-30"}}',
        "big": f'{{"unit_id": "x", "stage": "S", "progress_pct": 101, "reported_on": "31/12/2026", "note": null}}',
        "whole": f'{{"unit_id": "{u}", "stage": "S", "progress_pct": 45.0, "reported_on": "2024-01-31", "note": "n"}}',
    }
    rows = [(k, "b", i, "progress", "insert", None, None, v) for i, (k, v) in enumerate(bodies.items())]
    t = Tables(spark, str(tmp_path), overrides={"change_requests": _requests(spark, rows)})
    got = {r.request_id: r.errors for r in P.validate_progress_requests(t).collect()}
    assert got == {"ok": [], "frac": ["progress_pct"], "text": ["progress_pct", "reported_on", "stage"],
                   "big": ["note", "progress_pct", "reported_on", "unit_id"], "whole": []}


def test_outcomes_and_merge_on_real_queue(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    out = P.change_outcomes(t)
    n = t.change_requests.where("op in ('patch','delete')").select("request_id").distinct().count()
    assert out.count() == n
    assert {r.outcome for r in out.collect()} <= {"applicable", "empty", "not_found"}
    merged = P.merge_unit_patches(t)
    assert merged.count() == merged.select("unit_id").distinct().count()


def test_merge_absent_keeps_and_null_clears(spark, tmp_path):
    units = spark.createDataFrame(
        [("u1", "T36", 10), ("u2", "T45", 20)], "id string, house_type string, progress_pct short")
    rows = [("p1", "b", 1, "units", "patch", "u1", "a", '{"house_type": "X", "progress_pct": 120}'),
            ("p2", "b", 2, "units", "patch", "u1", "a", '{"progress_pct": 30}'),
            ("p3", "b", 3, "units", "patch", "u2", "a", '{"house_type": null}'),
            ("p4", "b", 4, "units", "patch", "u2", "a", '{"progress_pct": "50"}'),
            ("p5", "b", 5, "units", "patch", "zz", "a", '{"progress_pct": 1}')]
    t = Tables(spark, str(tmp_path), overrides={"change_requests": _requests(spark, rows),
                                                "units": units})
    got = {r.unit_id: (r.house_type, r.progress_pct, r.patches) for r in P.merge_unit_patches(t).collect()}
    assert got == {"u1": ("X", 30, 2), "u2": (None, None, 2)}


def test_row_ids_are_stable_uuid4_and_fresh(spark, sf_mid):
    t = load_tables(spark, sf_mid)
    a = {r.request_id: r.new_id for r in P.assign_row_ids(t).collect()}
    b = {r.request_id: r.new_id for r in P.assign_row_ids(
        t.replace(change_requests=t.change_requests.repartition(5))).collect()}
    assert a == b and len(set(a.values())) == len(a)
    pat = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    assert all(pat.match(v) for v in a.values())


def test_conform_coerces_and_defaults(spark, tmp_path):
    rows = [("i1", "b", 1, "payments", "insert", None, "a",
             '{"assignment_id": "c", "amount": "12500000.50", "junk": 1}'),
            ("i2", "b", 2, "units", "insert", None, "a",
             '{"cluster_id": "c", "unit_number": "A-1", "land_area": 90, "building_area": "45.5", '
             '"progress_pct": 12.5}')]
    t = Tables(spark, str(tmp_path), overrides={"change_requests": _requests(spark, rows)})
    out = {r.request_id: r for r in P.conform_records(t, as_of=dt.date(2026, 5, 1)).collect()}
    import json
    pay = json.loads(out["i1"].record)
    assert pay["amount"] == 12500000.5 and pay["paid_on"] == "2026-05-01" and "junk" not in pay
    unit = json.loads(out["i2"].record)
    assert unit["building_area"] == 45.5 and unit["build_status"] == "not_started"
    assert out["i2"].type_errors == ["progress_pct"]


def test_bodies_are_one_whole_object(spark):
    """Made-up bodies that lenient parsers accept."""
    bad = ['{"a": 1} xyz', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": 1, "a": 2}', '{}] x', '{}} x',
           '{"a": 1}, "b": 2', '[{}]', '1', '', None]
    good = ['{"b": null, "a": {"c": [1]}}', ' {} ']
    df = spark.createDataFrame([(b,) for b in bad + good], "body string")
    keys = [r[0] for r in df.select(body_keys("body")).collect()]
    assert keys[:len(bad)] == [None] * len(bad)
    assert [sorted(k) for k in keys[len(bad):]] == [["a", "b"], []]
