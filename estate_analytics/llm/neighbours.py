"""Approximate nearest neighbours by cosine, with a hash-prefix forest.

Every tree of the forest is a sorted array of long hash strings: one bit per
random hyperplane. A query descends to its longest matching prefixes and then
ascends in all trees at once, one bit at a time, until the prefixes shared
hold enough other rows, which are compared exactly.

Rows are dealt into blocks of bounded size, each with its own forest, and
every block of queries visits every block of rows. Recall therefore does not
depend on the size of the table, and no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.frames import column, read

TREES = 128
#: Bits of a hash string.
BITS = 24
#: Prefixes are shortened until the trees together offer this share of a block's rows, and so many at least.
SHARE, LEAST = 0.45, 512
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component present and finite."""
    return F.coalesce(
        F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted hash strings of a block of unit vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        self.planes = random.standard_normal((TREES, vectors.shape[1], BITS))
        self.size = len(vectors)
        self.strings, self.rows = [], []
        for hashes in self._hash(vectors):
            order = np.argsort(hashes, kind="stable")
            self.strings.append(hashes[order])
            self.rows.append(order)

    def _hash(self, vectors: np.ndarray):
        weights = 1 << np.arange(BITS - 1, -1, -1)
        for planes in self.planes:
            yield (vectors @ planes > 0) @ weights

    def candidates(self, queries: np.ndarray, others, least: int):
        """Each query's place and the other rows that share its longest prefixes, in all trees at the same length.

        ``others`` gives a query's rows that count, as a mask. Prefixes are
        shortened until ``least`` of them are found, or all there are.
        """
        wanted = max(least, SHARE * self.size)
        hashes = list(self._hash(queries))
        first = np.zeros((TREES, len(queries)), np.int64)
        last = np.zeros((TREES, len(queries)), np.int64)
        climbing = np.ones(len(queries), bool)
        for free in range(BITS + 1):
            at = np.flatnonzero(climbing)
            if not len(at):
                break
            for tree, strings in enumerate(self.strings):
                prefix = hashes[tree][at] >> free << free
                first[tree, at] = np.searchsorted(strings, prefix)
                last[tree, at] = np.searchsorted(strings, prefix + (1 << free))
            # Trees may offer the same rows, so those with enough hits are counted exactly.
            for query in at[((last - first)[:, at].sum(axis=0) >= wanted) | (free == BITS)]:
                found = np.zeros(self.size, bool)
                for tree, rows in enumerate(self.rows):
                    found[rows[first[tree, query]:last[tree, query]]] = True
                found &= others(query)
                if free == BITS or np.count_nonzero(found) >= wanted:
                    climbing[query] = False
                    yield query, np.flatnonzero(found)


def _search_block(k: int):
    names = ["query_id", "vec_id", "score"]

    def run(block: pa.Table) -> pa.Table:
        asked = block["asked"].to_numpy()
        ids = block["vec_id"].to_numpy()
        vectors = np.asarray(block["vector"].combine_chunks().flatten(), dtype=np.float64)
        vectors = vectors.reshape(len(ids), -1)
        # Scaling by the largest component first keeps squares within range.
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit = unit / np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        rows, row_ids = unit[~asked], ids[~asked]
        queries, query_ids = unit[asked], ids[asked]
        found: list[list] = [[], [], []]
        if len(rows) and len(queries):
            others = lambda place: row_ids != query_ids[place]
            for place, near in Forest(rows).candidates(queries, others, max(k, LEAST)):
                query = queries[place]
                rough = rows[near] @ query
                if len(near) > k:
                    near = near[rough >= np.partition(rough, len(rough) - k)[len(rough) - k] - 1e-9]
                score = (rows[near] * query).sum(axis=1)
                best = np.lexsort((row_ids[near], -score))[:k]
                found[0] += [int(query_ids[place])] * len(best)
                found[1] += row_ids[near][best].tolist()
                found[2] += score[best].tolist()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                         pa.array(found[2], pa.float64())], names=names)
    return run


def nearest(rows: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Ties go to the smaller id. A query never finds the row with its own id.
    Rows repeated whole count once. Vectors that are not usable take no part,
    and vectors are only compared with those of the same length. With few
    candidates, all are returned; an empty table gives an empty result.
    """
    def chosen(df: DataFrame, asked: bool) -> DataFrame:
        return (df.select(column(key).cast("long").alias("vec_id"), column(vector).alias("vector"))
                .where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).distinct()
                .withColumns({"length": F.size("vector"), "asked": F.lit(asked)}))

    rows, queries = chosen(rows, False), chosen(queries, True)
    row_blocks = rows.count() // ROWS_PER_BLOCK + 1
    query_blocks = queries.count() // QUERIES_PER_BLOCK + 1

    def deal(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    found = (deal(rows, "row_block", row_blocks, "query_block", query_blocks)
             .unionByName(deal(queries, "query_block", query_blocks, "row_block", row_blocks))
             .groupBy("length", "row_block", "query_block")
             .applyInArrow(_search_block(k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth id, against the whole table."""
    rows = read(spark, data_dir, "embeddings")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
