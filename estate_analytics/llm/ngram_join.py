"""Similarity join of documents on their word n-grams, with prefix trees.

Most documents are like no other. A set that has a similar one shares a good part
of its first n-grams in the order of their hashes with other sets, so the others are left out
after these few n-grams were counted.

Similar sets differ in few n-grams. If a set is divided by hash into more parts
than that, some part must be equal in both, so documents are brought together
by digests of whole parts. In each group a prefix tree holds the sets in one
global order: sets with the same beginning share its path and the overlap counted on
it, and a branch is left as soon as what remains cannot reach the threshold,
or when all of it is already known to be linked with the document at hand.

Documents with equal sets are one node. Groups are compared in two passes.
The first gives each node to one group and finds most links. The second takes
only the groups that still hold separate components. Near copies meet in many
groups, so groups around one component are compared as one where that takes
fewer pairs. Large ones are compared in pairs of blocks, so that no link between
components is missed and no task holds more than two blocks.
"""

from __future__ import annotations

from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.components import connected_components
from estate_analytics.llm.frames import add_columns, column, read, without
from estate_analytics.session import ensure_checkpoint_dir, shared_dir

#: Sets in a block that one task compares.
BLOCK = 512
#: Longest sketch of a set. Larger sets fill it, so that fewer pairs are ruled out before the tree.
MOST_BITS = 1 << 15
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


class Shingler:
    """Turns texts into sets of hashed word n-grams.

    A word's hash is a polynomial of its bytes. Running sums over the text give
    those of all its words at once.
    """

    def __init__(self, words: int):
        import xxhash
        self.words, self.hash = words, xxhash.xxh64_intdigest
        self.values = np.arange(1, 257, dtype=np.uint64) * _MIX[0]
        self.values ^= self.values >> np.uint64(31)
        self.values *= _MIX[1]
        self.is_word = np.ones(256, np.int8)
        self.is_word[[32, *range(9, 14)]] = 0
        self.powers = self.inverse = np.empty(0, np.uint64)

    def word_hashes(self, text: str | None) -> np.ndarray:
        """Hashes of the words in order. Bytes have the lower case and the white space of ASCII alone."""
        data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), np.uint8)
        if len(data) > len(self.powers):
            length, base = 2 * len(data), 0x9E3779B97F4A7C15
            self.powers = np.multiply.accumulate(np.full(length, base, np.uint64))
            self.inverse = np.multiply.accumulate(np.full(length, pow(base, -1, 1 << 64), np.uint64))
        edges = np.flatnonzero(np.diff(self.is_word[data], prepend=0, append=0))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.powers[:len(data)], out=sums[1:])
        starts = edges[::2]
        codes = (sums[edges[1::2]] - sums[starts]) * self.inverse[starts]
        return (codes ^ (codes >> np.uint64(32))) * _MIX[2]

    def __call__(self, text: str | None) -> np.ndarray:
        """Sorted hashes of the distinct n-grams; with fewer words than n, the whole sequence is one."""
        codes = self.word_hashes(text)
        if not len(codes):
            return codes
        width = min(self.words, len(codes))
        mixed = np.full(len(codes) - width + 1, width, np.uint64)
        for k in range(width):
            mixed = (mixed ^ codes[k:len(codes) - width + 1 + k]) * _MIX[k % 3]
            mixed ^= mixed >> np.uint64(29)
        mixed.sort()
        return mixed[_firsts(mixed)]


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each distinct value of a sorted array begins."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _numbers(shingles: np.ndarray) -> np.ndarray:
    """The n-grams as numbers that Spark can hold, in the same order."""
    return (shingles >> np.uint64(1)).astype(np.int64)


def spare(size: int, percent: int) -> int:
    """N-grams of a set that a similar set may lack."""
    return size - -(-percent * size // 100)


def first_count(size: int, percent: int) -> int:
    """How many of a set's first n-grams tell whether it can have a similar one."""
    return min(size, 2 * spare(size, percent) + 1)


def shared_count(size: int, percent: int) -> int:
    """How many of these first n-grams are also among those of any similar set, at least.

    Of two similar sets, take the one whose first n-grams end earlier: what the other
    has of them is among its own first ones. The smallest similar set sets the bound.
    """
    least = size - spare(size, percent)
    return first_count(least, percent) - spare(least, percent)


def group_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Digests such that any two similar sets have one in common.

    Similar sets lie in one or in neighbouring bands of sizes, so each set has
    keys for its own band and the next. Similar sets of a band differ in at most
    ``apart`` n-grams, so of more parts than that, some are equal. If a set has
    more than ``few`` empty parts, these may be the equal ones; then it is also
    known by its first n-grams, of which similar sets share one.
    """
    size, keys = len(grams), []
    own = int(np.log(size) / np.log(100 / percent) + 1e-9)
    for band in (own, own + 1):
        most = (100 / percent) ** (band + 1) + 1e-6
        seed = np.uint64(band * int(_MIX[0]) % (1 << 64))
        apart = int(2 * most * (100 - percent) / (100 + percent))
        few = min(2, apart // 4) + int(1.5 * apart * np.exp(-((percent / 100) ** 2) * most / max(apart, 1)))
        count = apart + 1 + few
        part = grams % count
        order = np.argsort(part.astype(np.uint16) if count < 1 << 16 else part, kind="stable")
        starts = _firsts(part[order])
        held = part[order[starts]]
        mixed = (grams.view(np.uint64)[order] ^ seed) * _MIX[1]
        parts = np.add.reduceat(mixed ^ (mixed >> np.uint64(29)), starts) + held.astype(np.uint64) * _MIX[2]
        if count - len(held) > few:
            parts = np.append(parts, grams[:spare(size, percent) + 1].view(np.uint64))
        mixed = (parts ^ seed) * _MIX[2]
        keys.append(mixed ^ (mixed >> np.uint64(31)))
    return np.concatenate(keys).view(np.int64)


class PrefixTree:
    """Ordered sets by their common beginnings, joined on the way in."""

    def __init__(self, percent: int):
        self.percent = percent
        self.root: list = [(), {}, [], 1 << 60, 0, None]  # run, branches, ends, least, most, owner
        self.parent: dict[int, int] = {}

    def find(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def similar(self, shared: int, sizes: int) -> bool:
        return (100 + self.percent) * shared >= self.percent * sizes

    def join(self, node: int, grams: list[int]) -> list[int]:
        """Link ``node`` with sets in the tree; one link for each component it meets."""
        self.parent.setdefault(node, node)
        own, size, links = set(grams), len(grams), []
        stack = [(self.root, 0, 0)]
        while stack:
            (run, branches, ends, least, most, owner), shared, depth = stack.pop()
            if owner is not None and self.find(owner) == self.find(node):
                continue
            if run:
                shared += len(own.intersection(run))
                depth += len(run)
                left = size - bisect_right(grams, run[-1])
            else:
                left = size
            longest = max(least, min(most, depth + left))
            if not self.similar(shared + min(longest - depth, left), size + longest):
                continue
            for other in ends:
                if self.find(other) != self.find(node) and self.similar(shared, size + depth):
                    self.parent[self.find(other)] = self.find(node)
                    links.append(other)
            stack.extend((branch, shared, depth) for branch in branches.values())
        self.insert(node, grams)
        return links

    def insert(self, node: int, grams: list[int]) -> None:
        here, at, size = self.root, 0, len(grams)
        while True:
            if here[3] > here[4]:
                here[5] = node
            elif here[5] is not None and self.find(here[5]) != self.find(node):
                here[5] = None
            here[3], here[4] = min(here[3], size), max(here[4], size)
            if at == size:
                here[2].append(node)
                return
            branch = here[1].get(grams[at])
            if branch is None:
                here[1][grams[at]] = [grams[at:], {}, [node], size, size, node]
                return
            run = branch[0]
            end = next((k for k, (a, b) in enumerate(zip(run, grams[at:])) if a != b),
                       min(len(run), size - at))
            if end < len(run):
                branch[0] = run[end:]
                here[1][grams[at]] = branch = [run[:end], {run[end]: branch}, [], *branch[3:]]
            here, at = branch, at + end


class Sketches:
    """Bits of sets, each telling whether an odd number of n-grams falls on it.

    Two sets differ in at least as many n-grams as their sketches do in bits.
    """

    def __init__(self, grams: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(g) for g in grams])
        apart = 2 * int(self.sizes.max()) * (100 - percent) // (100 + percent)
        width = min(MOST_BITS, max(64, 1 << (8 * apart).bit_length()))
        self.bits = np.stack([np.packbits((np.bincount(g & (width - 1), minlength=width) & 1).astype(bool))
                              for g in grams]).view(np.uint64)

    def may_link(self, rows: np.ndarray, component: np.ndarray) -> np.ndarray:
        """Those of ``rows`` that may be similar to one of another component; no other one is."""
        bits, sizes = self.bits[rows], self.sizes[rows]
        near = np.zeros(len(rows), bool)
        names, at = np.unique(component, return_inverse=True)
        # Every pair of two components has a set outside the largest one.
        for k in np.flatnonzero(at != np.bincount(at, minlength=len(names)).argmax()):
            differ = np.bitwise_count(bits ^ bits[k]).sum(axis=1, dtype=np.int64)
            close = (100 + self.percent) * differ <= (100 - self.percent) * (sizes + sizes[k])
            close &= at != at[k]
            near |= close
            near[k] |= close.any()
        return rows[near]


def _sets(table: pa.Table) -> list[np.ndarray]:
    return [row.values.to_numpy() for row in table["grams"]]


def _links(pairs: list[tuple[int, int]]) -> pa.Table:
    return pa.table([pa.array([a for a, _ in pairs], pa.int64()), pa.array([b for _, b in pairs], pa.int64())],
                    names=["a", "b"])


def _join_groups(percent: int):
    """Link the components of a block: sets of one component are not compared with each other."""
    def run(block: pa.Table) -> pa.Table:
        grams, nodes = _sets(block), block["node"].to_pylist()
        component = dict(zip(nodes, block["component"].to_pylist()))
        near = Sketches(grams, percent).may_link(np.arange(len(nodes)), np.array([component[n] for n in nodes]))
        tree, links = PrefixTree(percent), []
        tree.parent.update({c: c for c in component.values()})
        for node, k in sorted((nodes[k], k) for k in near.tolist()):
            tree.parent.setdefault(node, component[node])
            links += [(component[node], component[other]) for other in tree.join(node, grams[k].tolist())]
        return _links(links)
    return run


def _join_families(percent: int):
    """Link the components that meet in some small groups; a set is at hand once for all its groups."""
    def run(family: pa.Table) -> pa.Table:
        nodes, component = family["node"].to_pylist(), family["component"].to_pylist()
        grams, own, groups, seen, links = _sets(family), family["groups"].to_pylist(), {}, set(), []
        for k, held in enumerate(own):
            for group in held:
                groups.setdefault(group, []).append(k)
        parent = {c: c for c in component} | {n: c for n, c in zip(nodes, component)}
        sketches = Sketches(grams, percent)
        for rows in sorted(map(tuple, groups.values()), key=len, reverse=True):
            if rows in seen:
                continue
            seen.add(rows)
            tree = PrefixTree(percent)
            tree.parent = parent
            now = np.array([tree.find(nodes[k]) for k in rows])
            if np.any(now != now[0]):
                near = sketches.may_link(np.array(rows), now).tolist()
                known = {nodes[k]: component[k] for k in near}
                for k in near:
                    links += [(component[k], known[other]) for other in tree.join(nodes[k], grams[k].tolist())]
        return _links(links)
    return run


def similar_documents(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Two documents link when the Jaccard similarity of their word n-gram sets
    is at least ``percent`` hundredths. A null or blank text has an empty set
    and links with nothing, not even another blank one. Rows that repeat an id
    are judged by their own texts.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    def describe():
        shingle = Shingler(words)

        def run(values):
            sets = [shingle(value) for value in values]
            return ([len(s) for s in sets], [shingle.hash(s.tobytes()) - (1 << 63) if len(s) else None for s in sets],
                    [shared_count(len(s), percent) for s in sets])
        return run

    def begin():
        shingle = Shingler(words)

        def run(values):
            sets = [shingle(value) for value in values]
            return ([shingle.hash(s.tobytes()) - (1 << 63) if len(s) else None for s in sets],
                    [_numbers(s[:first_count(len(s), percent)]) for s in sets])
        return run

    described = add_columns(docs.select(column(key).alias("id"), column(text).alias("text")), "text",
                            "size long, node long, least long", describe).drop("text").checkpoint()
    # The first n-grams take about as much room as the texts, so they are not stored.
    begun = add_columns(docs.select(column(text).alias("text")), "text", "node long, firsts array<long>", begin)
    # Equal sets are one node, known by its smallest id.
    one = described.where("size > 0").groupBy("node").agg(F.min("id").alias("id"), F.first("least").alias("least"))
    holders = Window.partitionBy("gram")
    shared = (begun.select("node", F.explode("firsts").alias("gram"))
              .withColumns({"low": F.min("node").over(holders), "high": F.max("node").over(holders)})
              .where("low < high").select("gram", "node").distinct()
              .groupBy("node").agg(F.count("*").alias("shared")))
    # Stored as a table, so that Spark knows its size when it is joined with the texts.
    stored = shared_dir(docs.sparkSession, "similar-ids")
    one.join(shared, "node").where("shared >= least").select("id").distinct().write.parquet(stored)

    def gather():
        shingle = Shingler(words)

        def run(values):
            sets = [shingle(value) for value in values]
            grams = [_numbers(s) for s in sets]
            return ([shingle.hash(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], grams,
                    [group_keys(g, percent) if len(g) else [] for g in grams])
        return run

    texts = (docs.select(column(key).alias("id"), column(text).alias("text"))
             .join(docs.sparkSession.read.parquet(stored), "id"))
    keyed = (add_columns(texts, "text", "node long, grams array<long>, keys array<long>", gather)
             .where("node is not null").select("node", "grams", "keys").checkpoint())
    members = keyed.select("node", F.explode("keys").alias("group")).repartition("group")
    groups = (members.groupBy("group").agg(F.min("node").alias("lead"), F.max("node").alias("last"))
              .where("lead < last").select("group", "lead"))
    members = members.join(groups, "group").distinct().checkpoint()
    sets = keyed.select("node", "grams")

    def compare(grouped: DataFrame) -> DataFrame:
        return (grouped.join(sets, "node").groupBy("group", "block", "other")
                .applyInArrow(_join_groups(percent), "a long, b long"))

    home = members.groupBy("node").agg(F.min("lead").alias("group"))
    sizes = home.groupBy("group").agg(F.count("*").alias("n"))
    blocks = F.ceil(F.col("n") / BLOCK)
    placed = home.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), blocks))
    leads = sizes.select(F.col("group").alias("node"), "group", "n",
                         F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"))
    links = compare(placed.select("node", "group", "block").unionByName(leads.select("node", "group", "block"))
                    .distinct().withColumns({"other": F.col("block"), "component": F.col("node")}))

    known = connected_components(links)
    labelled = (members.join(known, "node", "left")
                .select("node", "group", F.coalesce("component", "node").alias("component")))
    # In a group, only different components are left to compare: the largest one against all
    # others, which are few where a group is large because of its copies.
    parts = labelled.groupBy("group", "component").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("node").cast("decimal(38,0)")).alias("same"))
    apart = (parts.groupBy("group").agg(F.count("*").alias("parts"), F.sum("n").alias("n"), F.max("n").alias("most"),
                                        F.max_by("component", F.struct("n", "component")).alias("main"),
                                        F.sum("same").alias("same"))
             .where("parts > 1").groupBy("n", "same", "most", "main").agg(F.min("group").alias("group")))
    apart = apart.checkpoint()
    pairs = F.col("n") * (F.col("n") - F.col("most"))
    around = labelled.join(apart.select("group", "main"), "group").select("main", "node", "component").distinct()
    whole = (around.groupBy("main").agg(F.count("*").alias("n"), F.count_if(F.col("component") == F.col("main")).alias("most"))
             .join(apart.groupBy("main").agg(F.sum(pairs).alias("single")), "main")
             .where(pairs <= F.col("single")).select("main", "n", "most").checkpoint())
    single = apart.join(whole, "main", "left_anti")
    large = single.where(F.col("n") > BLOCK)
    wide = (around.join(whole, "main").withColumn("group", F.col("main"))
            .unionByName(labelled.join(large.select("group", "main", "n", "most"), "group")))
    fits = F.col("n") <= 2 * BLOCK
    others = F.ceil((F.col("n") - F.col("most")) / BLOCK).cast("long")
    mains = F.ceil(F.col("most") / BLOCK).cast("long")
    in_main = F.col("component") == F.col("main")
    split = F.xxhash64("node")
    open_groups = (wide.withColumns({"others": others, "mains": mains})
                   .withColumn("own", F.when(fits, 0).when(in_main, F.col("others") + F.pmod(split, F.greatest("mains", F.lit(1))))
                               .otherwise(F.pmod(split, "others")))
                   .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), F.when(fits, 0).when(
                       in_main, F.col("others") - 1).otherwise(F.col("others") + F.col("mains") - 1))))
                   .select("node", "component", "group", F.least("own", "with").alias("block"),
                           F.greatest("own", "with").alias("other")))

    # Of the other groups, small ones with the same main component share a task.
    small = single.where(F.col("n") <= BLOCK)
    families = small.groupBy("main").agg(F.ceil(F.sum("n") / (8 * BLOCK)).alias("pieces"))
    placed = small.join(families, "main").select("group", "main", F.pmod(F.xxhash64("group"), "pieces").alias("piece"))
    gathered = (labelled.join(placed, "group").groupBy("main", "piece", "node", "component")
                .agg(F.collect_list("group").alias("groups")).join(sets, "node"))
    found = gathered.groupBy("main", "piece").applyInArrow(_join_families(percent), "a long, b long")

    merged = connected_components(compare(open_groups).unionByName(found)).select(
        F.col("node").alias("component"), F.col("component").alias("class"))
    classes = (described.join(known, "node", "left").withColumn("component", F.coalesce("component", "node"))
               .join(merged, "component", "left").withColumn("class", F.coalesce("class", "component")))
    named = classes.groupBy("class").agg(F.min("id").alias("component_id"))
    result = classes.join(named, "class", "left").select(
        "id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
    return result.withColumnRenamed("id", key)


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their three-word sequences."""
    return similar_documents(read(spark, data_dir, "documents"), words=3, percent=90)
