"""Changes that depend on earlier ones: unit patches and queued payments, against plain loops.

All requests are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from estate_analytics.operators.admission import decide_in_order
from estate_analytics.plans import apply as A
from estate_analytics.plans import changes, intake, payments, unit_patches
from estate_analytics.session import shared_dir
from estate_analytics.sources.schemas import SCHEMAS
from estate_analytics.sources.tables import load_tables

NOW = dt.datetime(2026, 5, 1, 23, 30)


def queue(spark, rows):
    """Requests as ``(id, seq, entity, op, target, actor, body)``."""
    full = [(i, "b", seq, entity, op, target, actor, body, NOW) for i, seq, entity, op, target, actor, body in rows]
    return spark.createDataFrame(full, SCHEMAS["change_requests"])


def table(spark, name, rows):
    names = SCHEMAS[name].fieldNames()
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], SCHEMAS[name])


def unit_tables(spark, sf, units, requests):
    t = load_tables(spark, sf)
    return t.replace(
        users=table(spark, "users", [{"id": "admin", "role": "admin"}, {"id": "boss", "role": "super_admin"}]),
        clusters=table(spark, "clusters", [{"id": c} for c in "xyz"]),
        units=table(spark, "units", [{"id": i, "cluster_id": c, "unit_number": n, "seq": 0} for i, c, n in units]),
        change_requests=queue(spark, requests))


def test_unit_numbers_swap_through_a_third(spark, sf_small):
    body = lambda n: json.dumps({"unit_number": n})
    t = unit_tables(spark, sf_small, [("u1", "x", "1"), ("u2", "x", "2")], [
        ("r1", 1, "units", "patch", "u1", "admin", body("2")), ("r2", 2, "units", "patch", "u1", "admin", body("3")),
        ("r3", 3, "units", "patch", "u2", "admin", body("1")), ("r4", 4, "units", "patch", "u1", "admin", body("2"))])
    out = shared_dir(spark, "swap")
    got = {r.request_id: r.error for r in unit_patches.apply_unit_patches(t, out).collect()}
    assert got == {"r1": "CONFLICT", "r2": None, "r3": None, "r4": None}
    assert {r.id: r.unit_number for r in spark.read.parquet(f"{out}/units.parquet").collect()} == {"u1": "2", "u2": "1"}


def test_unit_patch_faults(spark, sf_small):
    bodies = {
        "VALIDATION_ERROR": ['{"progress_pct": "45"}', '{"progress_pct": 45.5}', '{"progress_pct": 101}', '{"other": 1}',
                             "[]", "{", None, '{"land_area": 0}', '{"cluster_id": "none"}', '{"cluster_id": null}',
                             '{"unit_number": ""}', '{"unit_number": 5}', '{"house_type": 5}', '{"build_status": null}',
                             '{"build_status": "done"}', '{"house_type": "A", "land_area": "90"}'],
        None: ['{"progress_pct": 100, "other": []}', '{"land_area": null, "house_type": null}', '{"building_area": 45.555}',
               '{"unit_number": "1"}', '{"cluster_id": "x", "build_status": "completed"}']}
    rows = [(f"{error}-{k}", k, "units", "patch", "u1", "admin", b) for error, bs in bodies.items() for k, b in enumerate(bs)]
    rows += [("FORBIDDEN-1", 1, "units", "patch", "u1", "boss", '{"progress_pct": 1}'),
             ("FORBIDDEN-2", 1, "units", "patch", "u1", None, "{"),
             ("NOT_FOUND-1", 1, "units", "patch", "u9", "admin", '{"progress_pct": 1}'),
             ("NOT_FOUND-2", 1, "units", "patch", None, "admin", '{"progress_pct": 1}')]
    t = unit_tables(spark, sf_small, [("u1", "x", "1")], rows)
    out = shared_dir(spark, "faults")
    for r in unit_patches.apply_unit_patches(t, out).collect():
        assert str(r.error) == r.request_id.split("-")[0] and r.applied == (r.error is None)
    unit = spark.read.parquet(f"{out}/units.parquet").first()
    assert (unit.progress_pct, unit.building_area, unit.land_area, unit.build_status) == (100, Decimal("45.56"), None, "completed")
    assert unit.updated_at is not None


def test_unit_moves_match_a_plain_loop(spark, sf_small):
    rng = random.Random(4)
    units = [(f"u{k}", rng.choice("xyz"), str(rng.randrange(14))) for k in range(24)]
    rows = []
    for k in range(300):
        body = {}
        if rng.random() < 0.7:
            body["unit_number"] = str(rng.randrange(14))
        if rng.random() < 0.3:
            body["cluster_id"] = rng.choice("xyz")
        rows.append((f"r{k:03}", rng.randrange(100), "units", "patch", f"u{rng.randrange(20)}", "admin",
                     json.dumps(body or {"progress_pct": 5})))
    state, expected = {i: (c, n) for i, c, n in units}, {}
    for i, _, _, _, unit, _, body in sorted(rows, key=lambda r: (r[1], r[0])):
        fields, (cluster, number) = json.loads(body), state[unit]
        new = fields.get("cluster_id", cluster), fields.get("unit_number", number)
        clash = "progress_pct" not in fields and any(v == new for u, v in state.items() if u != unit)
        expected[i] = "CONFLICT" if clash else None
        state[unit] = state[unit] if clash else new
    t, out = unit_tables(spark, sf_small, units, rows + rows[:5]), shared_dir(spark, "moves")
    assert {r.request_id: r.error for r in unit_patches.apply_unit_patches(t, out).collect()} == expected
    stored = spark.read.parquet(f"{out}/units.parquet").collect()
    assert {r.id: (r.cluster_id, r.unit_number) for r in stored} == state


def test_active_contracts_follow_the_queue(spark, sf_mid):
    """One contract of a unit is ended and another started; a third stays refused."""
    t = load_tables(spark, sf_mid)
    boss = t.users.where("role = 'super_admin'").first().id
    contract = lambda i, status: {"id": i, "user_id": "b", "unit_id": "u", "status": status, "seq": 0,
                                  "price": Decimal(5), "paid_total": Decimal(0), "payment_method": "cash"}
    requests = [("r1", 1, "assignments", "patch", "c2", boss, '{"status": "active"}'),
                ("r2", 2, "assignments", "patch", "c1", boss, '{"status": "inactive"}'),
                ("r3", 3, "assignments", "patch", "c2", boss, '{"status": "active"}'),
                ("r4", 4, "assignments", "patch", "c3", boss, '{"status": "active"}'),
                ("r5", 5, "assignments", "patch", "c3", boss, '{"price": 7}')]
    tt = t.replace(assignments=table(spark, "assignments", [contract("c1", "active"), contract("c2", "inactive"),
                                                            contract("c3", "inactive")]), change_requests=queue(spark, requests))
    got = {r.request_id: r.error for r in A.apply_entity_changes(tt, "assignments").collect()}
    assert got == {"r1": "CONFLICT", "r2": None, "r3": None, "r4": "CONFLICT", "r5": None}


def test_queued_payments_match_a_plain_loop(spark, sf_small):
    rng = random.Random(5)
    prices = {"c1": 1000, "c2": 50, "c3": 0, "c4": 10 ** 6}
    feed = [(f"p{k:03}", rng.choice([*prices, "gone"]), Decimal(rng.randrange(-5, 60)), k // 2) for k in range(80)]
    bodies = [('{"assignment_id": "%s", "amount": %s}', None), ('{"assignment_id": "%s", "amount": "%s.005"}', None),
              ('{"assignment_id": "%s", "amount": %s, "paid_on": "2026-02-30"}', "VALIDATION_ERROR"),
              ('{"assignment_id": "%s", "amount": %s, "paid_on": null}', "VALIDATION_ERROR"),
              ('{"assignment_id": "%s", "amount": %s, "note": 5}', "VALIDATION_ERROR"),
              ('{"assignment_id": "%s", "amount": %s, "note": null, "paid_on": "2026-02-03"}', None),
              ('{"assignment_id": "%s", "amount": -%s}', "VALIDATION_ERROR"), ("{%s%s", "VALIDATION_ERROR")]
    requests, paid, expected = [], dict.fromkeys(prices, Decimal(0)), {}
    for i, contract, amount, seq in sorted(feed, key=lambda r: (r[3], r[0])):
        if contract in prices and amount > 0 and paid[contract] + amount <= prices[contract]:
            paid[contract] += amount
    for k in range(120):
        body, fault = rng.choice(bodies)
        contract, amount, actor = rng.choice([*prices, "gone"]), rng.randrange(1, 70), rng.choice(["admin", "boss", "guest"])
        requests.append((f"r{k:03}", k, "payments", "insert", None, actor, body % (contract, amount)))
        value = Decimal(f"{amount}.005" if ".005" in body else amount).quantize(Decimal("0.01"), ROUND_HALF_UP)
        error = "FORBIDDEN" if actor == "guest" else fault or (None if contract in prices else "NOT_FOUND")
        if error is None:
            if paid[contract] + value <= prices[contract]:
                paid[contract] += value
            else:
                error = "EXCEEDS_PRICE"
        date = dt.date(2026, 2, 3) if "02-03" in body else dt.date(2026, 5, 1)
        expected[f"r{k:03}"] = (error, None if error else date, None if error else paid[contract])
    t = unit_tables(spark, sf_small, [("u", "x", "1")], requests + requests[:3])
    users = t.users.unionByName(table(spark, "users", [{"id": "guest", "role": "customer"}]))
    t = t.replace(users=users, assignments=table(spark, "assignments", [
        {"id": c, "price": Decimal(p), "paid_total": Decimal(3)} for c, p in prices.items()]),
        payments=table(spark, "payments", [{"id": i, "assignment_id": c, "amount": a, "seq": s} for i, c, a, s in feed + feed[:9]]))
    out = shared_dir(spark, "queued")
    check = lambda df: {r.request_id: (r.error, r.paid_on, r.paid_after) for r in df.collect()} == expected
    assert check(payments.apply_queued_payments(t, out))
    stored = {name: spark.read.parquet(f"{out}/{name}.parquet") for name in ("payments", "assignments")}
    assert {r.id: r.paid_total for r in stored["assignments"].collect()} == paid
    assert stored["payments"].count() == 89 + sum(e is None for e, *_ in expected.values())
    # A second run over its own output decides the same and adds nothing.
    assert check(payments.apply_queued_payments(t.replace(**stored), shared_dir(spark, "queued-again")))


def test_payments_of_one_contract_are_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.format_string("p%05d", "id").alias("id"), F.lit("hot").alias("assignment_id"),
                                      F.col("id").alias("seq"), F.lit(2).cast("long").alias("amount_cents"),
                                      F.lit(40_000).cast("long").alias("price_cents"))
    decided = decide_in_order(rows).cache()
    assert decided.select("part").distinct().count() > 1
    assert decided.where("not admitted or paid_after_cents <> 2 * (int(substr(id, 2)) + 1)").count() == 0


def test_uploads_run_twice_and_only_staff_delete_files(spark, sf_small):
    body = '{"unit_id": "u1", "kind": "photo", "url": "made-up"}'
    t = unit_tables(spark, sf_small, [("u1", "x", "1")], [
        ("new", 1, "media", "insert", None, "admin", body), ("guest", 2, "media", "delete", "m1", "guest", None),
        ("boss", 3, "media", "delete", "m2", "boss", None)])
    t = t.replace(users=table(spark, "users", [{"id": "admin", "role": "admin", "company_id": "c", "status": "active"},
                                               {"id": "boss", "role": "super_admin", "status": "active"},
                                               {"id": "guest", "role": "customer", "status": "active"}]),
                  media=table(spark, "media", [{"id": m, "unit_id": "u1", "storage_key": m} for m in ("m1", "m2")]))
    for _ in range(2):
        out = shared_dir(spark, "uploads")
        assert [r.accepted for r in intake.media_upload_intake(t, out_dir=out).collect()] == [True]
        media = spark.read.parquet(f"{out}/media.parquet")
        assert media.count() == 2 and not media.where("id = 'm2'").count()
        t = t.replace(media=media)


def test_merged_patches_keep_whole_percents_only(spark, sf_small):
    patches = [("u1", '{"progress_pct": 45.5}'), ("u2", '{"progress_pct": 120}'), ("u3", '{"progress_pct": "7"}'),
               ("u4", '{"house_type": "A"}')]
    t = unit_tables(spark, sf_small, [(u, "x", u) for u, _ in patches],
                    [(u, 1, "units", "patch", u, "admin", b) for u, b in patches])
    t = t.replace(units=t.units.withColumn("progress_pct", F.lit(9).cast("short")))
    got = {r.unit_id: r.progress_pct for r in changes.merge_unit_patches(t).collect()}
    assert got == {"u1": None, "u2": 120, "u3": None, "u4": 9}
