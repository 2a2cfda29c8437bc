"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Document rates start at one copy and
are tilted exponentially, ``rate = exp(tilt * size)`` capped at three copies,
with one tilt per source such that the expected words meet the target: the
dual of "stay as close to the given corpus as possible (in relative entropy)
under the word constraints". Each constraint concerns one source, so the dual
falls apart into sources, which tasks solve side by side by Newton steps over
the source's documents counted by size. An iteration never reads a text. The
rates are then rounded into whole copies, longest documents first, carrying
each rounding error into the next size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.frames import WORD, column, read, without
from estate_analytics.session import ensure_checkpoint_dir

#: No document is taken more often than this.
MAX_COPIES = 3
#: Documents of one source and size are dealt into so many cells, so no cell is one hot group.
CELLS = 64
#: Tilts are per so many words.
UNIT = 1000.0


def word_count(text: Column) -> Column:
    """Words (runs without white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[int], max_copies: int = MAX_COPIES) -> DataFrame:
    """``source``, ``source_size``, ``target`` from one ``source``, ``source_size`` row per source.

    Sources in code-point order, null last, take the weights in turn and share
    all words by them. A target stops at ``max_copies`` times its source's
    size; what is above is shared again by weight among the others. The rows
    are one per source, few enough to be ordered in one task.
    """
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        ((F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                         % len(weights) + 1).cast("int"))
    most = F.col("source_size") * float(max_copies)
    ranked = sizes.withColumn("weight", turn).withColumn("most", most)
    everything = Window.partitionBy()
    # The level at which sources stop is found in order of most / weight: those that stop come first.
    filled = Window.orderBy(F.col("most") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    fits = ranked.withColumn("level", level).withColumn(
        "open", F.col("most") >= F.col("level") * F.col("weight"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "level"))).over(everything)
    return fits.withColumn("shared", shared["level"]).select(
        "source", "source_size",
        F.least("most", F.coalesce(F.col("shared") * F.col("weight"), F.col("most"))).alias("target"))


def solve_tilt(size: np.ndarray, n: np.ndarray, target: float, max_copies: int) -> float:
    """The tilt at which the expected words of one source meet its target.

    Newton steps on the dual; a step that leaves the interval known to hold the
    root halves it instead. Infinite if only the largest rates meet the target.
    """
    words = n * size
    if target >= words.sum() * max_copies * (1 - 1e-6):
        return np.inf
    tilt, low, high = 0.0, -1e4, 1e4
    for _ in range(100):
        rate = np.exp(np.minimum(tilt * size / UNIT, np.log(max_copies)))
        gap = (words * rate).sum() - target
        if abs(gap) <= 1e-6 * target:
            break
        low, high = (tilt, high) if gap < 0 else (low, tilt)
        slope = (words * rate * size / UNIT)[rate < max_copies].sum()
        step = tilt - gap / slope if slope > 0 else np.inf
        tilt = step if low < step < high else (low + high) / 2
    return tilt


def _copies_of_source(max_copies: int):
    def run(group: pa.Table) -> pa.Table:
        """Whole copies for each cell of a source, longest documents first."""
        group = group.sort_by([("size", "descending"), ("cell", "ascending")])
        sizes, numbers = (group[c].to_numpy().astype(float) for c in ("size", "n"))
        tilt = solve_tilt(sizes, numbers, group["target"][0].as_py(), max_copies) if sizes.any() else 0.0
        rates = np.exp(np.minimum(np.multiply(tilt, sizes, where=sizes > 0, out=np.zeros(len(sizes))) / UNIT,
                                  np.log(max_copies)))
        copies, owed = [], 0.0
        for size, n, rate in zip(sizes.tolist(), group["n"].to_pylist(), rates.tolist()):
            if size == 0:
                copies.append(n)
                continue
            wanted = n * rate * size + owed
            taken = min(max(round(wanted / size), 0), n * max_copies)
            owed = wanted - taken * size
            copies.append(taken)
        return (group.select(["cell", "n", "source_size", "target"])
                .append_column("copies", pa.array(copies, pa.int64())))
    return run


def mix_sources(docs: DataFrame, weights: list[int], max_copies: int = MAX_COPIES,
                text: str = "text", source: str = "source", key: str = "doc_id") -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``).

    The words of a source's copies come within about one short document of its
    target. A null or blank text has size 0 and gets one copy. A null source
    is a source of its own. Reruns agree: within a cell the copies go by key, then by text.
    Columns of ``docs`` with the new names are replaced.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    new = ["size", "source_size", "target", "copies"]
    kept = without(docs, new)
    # A cell holds the documents of one source and size, dealt into CELLS parts by key.
    sized = kept.withColumn("size", word_count(column(text))).withColumn(
        "__cell", F.xxhash64(column(source), "size", F.pmod(F.xxhash64(column(key)), F.lit(CELLS))))
    cells = (sized.groupBy(F.col("__cell").alias("cell"), column(source).alias("source"), "size")
             .agg(F.count("*").alias("n")).checkpoint())
    totals = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(totals, weights, max_copies).checkpoint()
    plan = (cells.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
            .groupBy("source")
            .applyInArrow(_copies_of_source(max_copies),
                          "cell long, n long, source_size long, target double, copies long")
            .withColumnRenamed("cell", "__cell"))
    place = F.row_number().over(Window.partitionBy("__cell").orderBy(column(key), F.xxhash64(column(text))))
    extra = (F.col("__place") <= F.col("__copies") % F.col("__n")).cast("int")
    return (sized.withColumn("__place", place)
            .join(plan.withColumnsRenamed({"n": "__n", "copies": "__copies"}), "__cell")
            .withColumn("copies", (F.floor(F.col("__copies") / F.col("__n")) + extra).cast("int"))
            .select(*[column(c) for c in kept.columns], *new))


def mix_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document when sources weigh 1, 2, 3 in turn."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mix_sources(docs, [1, 2, 3]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
