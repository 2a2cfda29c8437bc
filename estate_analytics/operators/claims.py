"""Deciding in queue order which changed rows may take a unique key.

Whether a row may take a key depends on who holds it at that moment: an earlier
change may have freed the key or taken it. Changes only affect each other if
their rows may come to hold the same key, so rows that share a possible key
form a group, and each group is replayed in order on its own. A task reads the
changes of its groups as sorted batches and remembers the rows and keys of one
group, never its changes.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estate_analytics.operators.components import connected_components

STORED, TAKEN, CHANGE = 0, 1, 2


def _replay(exclusive: list[str | None]):
    """Walk sorted events of whole groups; emit the requests whose key another row holds."""
    def holds(values: tuple) -> bool:
        return None not in values and all(e is None or e == v for e, v in zip(exclusive, values))

    def run(batches):
        group, rows, held, taken = None, {}, Counter(), set()
        for batch in batches:
            refused = []
            for e in batch.to_pylist():
                if e["group"] != group:
                    group, rows, held, taken = e["group"], {}, Counter(), set()
                values = tuple(e["values"])
                if e["kind"] == STORED:
                    rows[e["id"]] = values
                    held[values] += 1
                elif e["kind"] == TAKEN:
                    taken.add(values)
                else:
                    old = rows[e["id"]]
                    new = tuple(v if s else o for v, s, o in zip(values, e["sets"], old))
                    if holds(new) and (new in taken or held[new] > (new == old)):
                        refused.append(e["request_id"])
                        continue
                    rows[e["id"]] = new
                    held[old] -= 1
                    held[new] += 1
            yield pa.RecordBatch.from_arrays([pa.array(refused, pa.string())], names=["request_id"])
    return run


def refused_claims(changes: DataFrame, rows: DataFrame, key: tuple[str, ...],
                   exclusive: dict[str, str] | None = None) -> DataFrame:
    """``request_id`` of the changes that would give a row a key that another row holds at that time.

    ``changes`` has ``request_id``, ``seq``, the ``id`` of a row in ``rows``, ``set_fields`` (the
    columns it sets) and the ``key`` columns; they apply in ascending ``seq``, ties by request.
    A refused change leaves the row as it was. ``exclusive`` names values that key columns
    must have for the key to be unique at all, such as one active contract per unit.
    """
    exclusive = exclusive or {}
    sets = lambda c: F.array_contains("set_fields", c)
    changes = changes.where(" or ".join(f"array_contains(set_fields, '{c}')" for c in key))
    changed = rows.join(changes.select("id").distinct(), "id", "left_semi").select("id", *key)

    possible = changed.select("id").distinct()
    for c in key:
        seen = changed.select("id", c).unionByName(changes.where(sets(c)).select("id", c)).where(F.col(c).isNotNull())
        possible = possible.join((seen.where(F.col(c) == exclusive[c]) if c in exclusive else seen).distinct(), "id")
    possible = possible.checkpoint()
    leads = possible.groupBy(*key).agg(F.min("id").alias("lead"), F.count("*").alias("n")).where("n > 1")
    links = possible.join(leads, list(key)).select(F.col("id").alias("a"), F.col("lead").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))

    values = F.array(*[F.col(c).cast("string") for c in key]).alias("values")
    nothing = [F.lit(None).cast(t).alias(n) for n, t in
               (("seq", "long"), ("request_id", "string"), ("sets", "array<boolean>"))]
    stored = changed.select("id", F.lit(STORED).alias("kind"), values, *nothing)
    others = rows.join(changed.select("id"), "id", "left_anti").select(*key)
    taken = possible.join(others, list(key)).select("id", F.lit(TAKEN).alias("kind"), values, *nothing)
    asked = changes.select("id", F.lit(CHANGE).alias("kind"), values, "seq", "request_id",
                           F.array(*[sets(c) for c in key]).alias("sets"))
    order = ["group", "kind", "seq", "request_id"]
    events = (stored.unionByName(taken).unionByName(asked).join(groups, "id", "left")
              .withColumn("group", F.coalesce("group", "id")))
    return (events.repartition("group").sortWithinPartitions(*order)
            .mapInArrow(_replay([exclusive.get(c) for c in key]), "request_id string"))
