"""A trie of conversations by their common beginnings.

Turns are digested once; texts take no part in any shuffle. Conversations are
cut into blocks of a few turns and grouped by the digest of everything up to
the end of each block. Conversations that agree on a whole block share all its
turns, so its nodes come straight from one copy of the block. Only where
several different blocks follow the same beginning are their turns compared
one by one, to find where they part.

The digest up to a turn is the exclusive or of the digests of all turns so
far, each mixed with its position; a running aggregate gives it without
holding a conversation in one place. Sums over subtrees double their reach in
each step, so their number grows with the logarithm of the depth.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estate_analytics.session import ensure_checkpoint_dir

#: Turns in a block.
BLOCK = 4
NODE = ["conv_id", "depth"]


def _digested_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` from 1, two digests of position, role and text, and the text's bytes."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digests = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", F.octet_length(text).cast("long").alias("bytes"),
        *[F.xxhash64(F.lit(seed), role, text).alias(f"h{seed}") for seed in (1, 2)])
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "h1", "h2")
    placed = digests.withColumn("depth", F.row_number().over(order).cast("long"))
    return placed.select("conv_id", "depth", "bytes", *[F.xxhash64("depth", h).alias(h) for h in ("h1", "h2")])


def _blocks(turns: DataFrame) -> DataFrame:
    """Distinct blocks by what precedes them and what they hold, with their members."""
    blocks = (turns.withColumn("block", F.floor((F.col("depth") - 1) / BLOCK))
              .groupBy("conv_id", "block")
              .agg(F.sort_array(F.collect_list(F.struct("depth", "h1", "h2", "bytes"))).alias("turns"),
                   F.bit_xor("h1").alias("x1"), F.bit_xor("h2").alias("x2")))
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    return (blocks.withColumns({"e1": F.bit_xor("x1").over(so_far), "e2": F.bit_xor("x2").over(so_far)})
            .groupBy("block", F.col("e1").bitwiseXOR(F.col("x1")).alias("b1"),
                     F.col("e2").bitwiseXOR(F.col("x2")).alias("b2"), "e1", "e2", F.size("turns").alias("size"))
            .agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")))


def _turn_nodes(blocks: DataFrame) -> DataFrame:
    """One row per turn of each block, with the digests up to it (``e``) and up to the turn before (``q``)."""
    def up_to(h: str, start: str, length):
        return F.aggregate(F.slice("turns", F.lit(1), length), F.col(start),
                           lambda so_far, turn: so_far.bitwiseXOR(turn[h]))

    at = blocks.select("*", F.posexplode("turns").alias("at", "t"))
    return at.select(F.col("t.depth").alias("depth"), up_to("h1", "b1", F.col("at") + 1).alias("e1"),
                     up_to("h2", "b2", F.col("at") + 1).alias("e2"), up_to("h1", "b1", F.col("at")).alias("q1"),
                     up_to("h2", "b2", F.col("at")).alias("q2"), F.col("t.bytes").alias("bytes"), "conv_id", "n_convs")


def _nodes(turns: DataFrame, members: DataFrame) -> DataFrame:
    """Every node with its digests, smallest member and number of members; the root has depth 0."""
    blocks = _blocks(turns).checkpoint()
    follow = ["block", "b1", "b2"]
    parted = blocks.groupBy(*follow).agg(F.count("*").alias("siblings")).where("siblings > 1")
    same = _turn_nodes(blocks.join(parted, follow, "left_anti"))
    refined = (_turn_nodes(blocks.join(parted, follow, "left_semi")).groupBy("depth", "e1", "e2")
               .agg(F.min("q1").alias("q1"), F.min("q2").alias("q2"), F.min("bytes").alias("bytes"),
                    F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")))
    nothing = F.lit(0).cast("long")
    root = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        nothing.alias("depth"), nothing.alias("e1"), nothing.alias("e2"), F.lit(None).cast("long").alias("q1"),
        F.lit(None).cast("long").alias("q2"), nothing.alias("bytes"), "conv_id", "n_convs")
    return same.unionByName(refined).unionByName(root)


def _subtree_sums(shared: DataFrame) -> DataFrame:
    """Add up ``n_leaves`` and ``saved`` over subtrees; ``up`` names the parent by its ``conv_id``.

    After step k every node holds the sums of the 2^k levels from itself down,
    and knows its ancestor 2^k levels up.
    """
    reach = 1
    shared = shared.checkpoint()
    while shared.where("up is not null").head(1):
        below = (shared.where("up is not null").groupBy(F.col("up").alias("conv_id"), (F.col("depth") - reach).alias("depth"))
                 .agg(F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))
        above = shared.select(F.col("conv_id").alias("up"), (F.col("depth") + reach).alias("depth"), F.col("up").alias("next"))
        shared = (shared.join(below, NODE, "left").join(above, ["up", "depth"], "left")
                  .select(*NODE, F.col("next").alias("up"),
                          (F.col("n_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                          (F.col("saved") + F.coalesce("more_saved", F.lit(0))).alias("saved")).checkpoint())
        reach *= 2
    return shared.drop("up")


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    ``turns`` has ``conv_id``, ``turn``, ``role``, ``text``; null roles and texts
    count as empty, a null turn comes first, and turns that share a number come
    in a fixed order. Turns without a ``conv_id`` belong to no conversation.
    ``conversations`` lists all ``conv_id``, also those without turns; by default
    those that have some. Without conversations there is no node.

    Nodes: ``conv_id`` (smallest member) and ``depth``, which together name the
    node and its turns; ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves``
    and ``saved_tokens``: UTF-8 bytes that the members below need not repeat.
    Ends: ``member``, and its node's ``conv_id`` and ``depth``.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    members = ((conversations or turns).select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct())
    digested = _digested_turns(turns).checkpoint()
    nodes = _nodes(digested, members).checkpoint()

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("e1").alias("q1"), F.col("e2").alias("q2"),
                           F.col("conv_id").alias("parent_conv_id"))
    linked = (nodes.join(parents, ["depth", "q1", "q2"], "left")
              .select(*NODE, "parent_conv_id", "n_convs", "bytes", "e1", "e2").checkpoint())
    children = (linked.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                .agg(F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")))
    counted = (linked.join(children, NODE, "left")
               .withColumns({"n_children": F.coalesce("n_children", F.lit(0).cast("long")),
                             "single": F.coalesce("single", F.lit(0).cast("long"))}).checkpoint())

    # Below a node with one member there is a single leaf and nothing is saved.
    many = (F.col("n_convs") > 1) | (F.col("depth") == 0)
    sums = _subtree_sums(counted.where(many).select(
        *NODE, F.col("parent_conv_id").alias("up"),
        (F.col("single") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved")))
    trie = counted.join(sums, NODE, "left").select(
        *NODE, "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1).cast("long")).alias("n_leaves"),
        F.coalesce("saved", F.lit(0).cast("long")).alias("saved_tokens"))

    whole = digested.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("h1").alias("e1"),
                                            F.bit_xor("h2").alias("e2"))
    lasts = members.join(whole, "conv_id", "left").select(
        F.col("conv_id").alias("member"), *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("depth", "e1", "e2")])
    ends = lasts.join(linked.select("conv_id", "depth", "e1", "e2"), ["depth", "e1", "e2"]).select("member", *NODE)
    return trie, ends


def _runs(batch: pa.RecordBatch):
    """Consecutive rows of one node: its key and the values of the third column."""
    convs, depths, values = (c.to_pylist() for c in batch.columns[:3])
    start = 0
    for k in range(1, len(convs) + 1):
        if k == len(convs) or (convs[k], depths[k]) != (convs[start], depths[start]):
            yield convs[start], depths[start], values[start], values[start:k]
            start = k


def digest_ends(ends: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``ends_sha256``: digest of the ids, in order and joined by commas, that end there.

    Ids are joined in pieces over ranges of nodes and ids. One task then reads
    the pieces of a node in order, and holds one batch of them.
    """
    def join(batches):
        for batch in batches:
            runs = list(_runs(batch))
            yield pa.table({"conv_id": pa.array([r[0] for r in runs], pa.int64()),
                            "depth": pa.array([r[1] for r in runs], pa.int64()),
                            "first": pa.array([r[2] for r in runs], pa.int64()),
                            "ids": pa.array([",".join(map(str, r[3])) for r in runs])}).to_batches()[0]

    def digest(batches):
        node, state, done = None, None, []

        def flush():
            columns = list(zip(*done)) or [[], [], []]
            return pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.string())],
                names=["conv_id", "depth", "ends_sha256"])

        for batch in batches:
            for conv, depth, _, pieces in _runs(batch):
                text = ",".join(pieces).encode()
                if (conv, depth) == node:
                    state.update(b"," + text)
                    continue
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (conv, depth), hashlib.sha256(text)
            yield flush()
            done = []
        if node:
            done.append((*node, state.hexdigest()))
            yield flush()

    pieces = (ends.select(*NODE, "member").repartitionByRange(*NODE, "member").sortWithinPartitions(*NODE, "member")
              .mapInArrow(join, "conv_id long, depth long, first long, ids string"))
    return (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "first").select(*NODE, "ids")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def digested_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie's nodes, each with the digest of the conversations that end there."""
    trie, ends = build_trie(turns, conversations)
    nobody = F.lit(hashlib.sha256(b"").hexdigest())
    return (trie.join(digest_ends(ends), NODE, "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))
