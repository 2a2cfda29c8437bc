"""Alignment of two tokenizers' tokens over the same text.

Both tokenizers cover the same bytes, so tokens are compared by the byte at
which they end. Where both have an end, a group of tokens is complete. Between
two neighbouring ends, of whichever tokenizer, the bytes belong to one token of
each, which is a link. Many texts are aligned at once, laid end to end.

Links are counted over the corpus as pairs of token ids. The most frequent
pairs, of a bounded number, are sent to every task; documents that hold others
are completed by a join.
"""

from __future__ import annotations

import os
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.frames import add_columns, column, read, rows_at_once
from estate_analytics.llm.token_counts import PRE_TOKENS, load_ranks
from estate_analytics.session import shared_dir

#: Most pairs of token ids that are sent to every task.
SENT_PAIRS = 1 << 20
#: Documents that a task passes to Python at once: their links take several times as much room as their texts.
DOCUMENTS_AT_ONCE = 512
#: A pair is the first id times this, plus the second.
PAIR = 1 << 32


def load_pieces(path: str | None = None) -> bytes:
    """A sentence-piece model; by default the 32k pieces in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def _marks(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per byte, whether a token of the first and of the second list ends there."""
    marks = np.zeros((2, max(a.max(initial=0), b.max(initial=0)) + 1), bool)
    marks[0, a] = marks[1, b] = True
    return marks


def align(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest groups ``(i, next i, j, next j)`` of tokens that end together, from both lists of token ends."""
    a, b = np.asarray(a, np.int64), np.asarray(b, np.int64)
    marks = _marks(a, b)
    bounds = [np.append(0, np.flatnonzero(shared) + 1) for shared in (marks[1, a], marks[0, b])]
    return np.stack([side for bound in bounds for side in (bound[:-1], bound[1:])], axis=1)


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of tokens that have bytes in common, from both lists of token ends."""
    marks = _marks(a, b)
    either = np.flatnonzero(marks[0] | marks[1])
    first, second = (np.cumsum(ended) - ended for ended in marks[:, either])
    return first, second


def aligner(ranks: dict[bytes, int], pieces: bytes):
    """A function from texts to the lists ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links``."""
    import sentencepiece
    import tiktoken
    encode_a = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    model = sentencepiece.SentencePieceProcessor(model_proto=pieces)
    bytes_a = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        bytes_a[rank] = token
    bytes_b = [bytes([int(model.id_to_piece(k)[3:5], 16)]) if model.is_byte(k)
               else model.id_to_piece(k).replace("▁", " ").encode() for k in range(model.get_piece_size())]
    length_a, length_b = (np.array([len(token) for token in tokens]) for tokens in (bytes_a, bytes_b))
    # Ids as they are written inside a group and at the end of its side, first those of a, then those of b.
    written = [f"{k}{mark}" for tokens, end in ((bytes_a, "|"), (bytes_b, ";")) for k in range(len(tokens))
               for mark in (",", end)]

    def encode(text: str | None) -> tuple[list[int], list[int]]:
        if text:
            whole = " " + text
            ids_a, ids_b, data = encode_a(whole), model.encode(text, num_threads=1), whole.encode()
            if b"".join([bytes_a[k] for k in ids_a]) == data == b"".join([bytes_b[k] for k in ids_b]):
                return ids_a, ids_b
        return [], []

    def run(texts: list[str | None]) -> tuple[list, ...]:
        encoded = [encode(text) for text in texts]
        n_a, n_b = (np.array([len(ids[side]) for ids in encoded], np.int64) for side in (0, 1))
        ids_a, ids_b = (np.fromiter(chain.from_iterable(ids[side] for ids in encoded), np.int64, n.sum())
                        for side, n in ((0, n_a), (1, n_b)))
        ends_a, ends_b = np.cumsum(length_a[ids_a]), np.cumsum(length_b[ids_b])
        start_a, next_a, start_b, next_b = align(ends_a, ends_b).T
        n_groups = np.diff(np.searchsorted(next_a, np.cumsum(n_a), "right"), prepend=0)

        # In each group, the ids of a come before those of b.
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        codes_a, codes_b = 2 * ids_a, 2 * (ids_b + len(bytes_a))
        codes_a[next_a - 1] += 1
        codes_b[next_b - 1] += 1
        order[np.arange(len(ids_a)) + np.repeat(start_b, next_a - start_a)] = codes_a
        order[np.arange(len(ids_b)) + np.repeat(next_a, next_b - start_b)] = codes_b
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join([written[k] for k in order[start:stop].tolist()])[:-1]
                  for start, stop in zip([0, *stops], stops)]

        first, second = overlaps(ends_a, ends_b)
        links = np.split(ids_a[first] * PAIR + ids_b[second], np.cumsum(n_a + n_b - n_groups)[:-1]) if texts else []
        return n_a, n_b, n_groups, groups, links
    return run


def align_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None, pieces: bytes | None = None,
                    text: str = "text") -> DataFrame:
    """Append ``n_a``, ``n_b``, ``n_groups``, ``groups`` and ``links`` to the documents.

    ``groups`` lists the smallest groups of tokens that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``. ``links`` holds every overlapping pair of tokens as first
    id * 2^32 + second id. A null or empty text has no tokens, nor has one whose
    bytes a tokenizer changes. Columns that clash with new ones are replaced.
    """
    sc = docs.sparkSession.sparkContext
    shared = sc.broadcast((ranks or load_ranks(), pieces or load_pieces()))

    return add_columns(docs, text, "n_a long, n_b long, n_groups long, groups string, links array<long>",
                       lambda: aligner(*shared.value), rows=64)


def count_links(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n`` (documents that hold it linked) and ``best``: 1 if no pair of its first id has more."""
    pairs = aligned.select(F.explode(F.array_distinct("links")).alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    highest = F.max("n").over(Window.partitionBy(F.shiftright("pair", 32)))
    return pairs.select("pair", "n", (F.col("n") == highest).cast("long").alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame, sent: int = SENT_PAIRS) -> DataFrame:
    """Append ``n_best`` and ``count_sum`` over each row's links; ``row`` must name the rows.

    At most ``sent`` pairs are sent to every task, the most frequent first; the
    links with other pairs are looked up by a join.
    """
    level = F.floor(F.log2("n")).cast("int")
    sizes = {r.level: r.n for r in counts.groupBy(level.alias("level")).agg(F.count("*").alias("n")).collect()}
    lowest, total = 64, 0
    for k in sorted(sizes, reverse=True):
        total += sizes[k]
        if total > sent:
            break
        lowest = k
    frequent = counts.where(level >= lowest).toArrow().sort_by("pair")
    table = aligned.sparkSession.sparkContext.broadcast(
        [frequent[c].to_numpy() for c in ("pair", "n", "best")])

    def start():
        pairs, n, best = table.value

        def run(links):
            own = links.flatten().to_numpy()
            row = np.repeat(np.arange(len(links)), np.diff(links.offsets.to_numpy()))
            at = np.minimum(np.searchsorted(pairs, own), max(len(pairs) - 1, 0))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            add = lambda values: np.bincount(row[known], values[at[known]], len(links)).astype(np.int64)
            rest = np.split(own[~known], np.cumsum(np.bincount(row[~known], minlength=len(links)))[:-1])
            return add(best), add(n), rest
        return run

    rated = add_columns(aligned, "links", "n_best long, count_sum long, rest array<long>", start, rows=256,
                        as_list=False)
    if all(k >= lowest for k in sizes):
        return rated.drop("rest")
    rare = (rated.select("row", F.explode("rest").alias("pair")).join(counts.where(level < lowest), "pair")
            .groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more_sum")))
    return (rated.join(rare, "row", "left")
            .withColumns({"n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)),
                          "count_sum": F.col("count_sum") + F.coalesce("more_sum", F.lit(0))})
            .drop("rest", "more_best", "more_sum"))


def aligned_documents_job(spark: SparkSession, data_dir: str, sent: int = SENT_PAIRS) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of each document line up.

    Texts are encoded once; the alignment is stored before links are counted.
    """
    docs = read(spark, data_dir, "documents").select(column("doc_id"), column("text"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    stored, counts_dir, rated_dir = (shared_dir(spark, f"token-{name}") for name in ("links", "pairs", "counts"))
    with rows_at_once(spark, DOCUMENTS_AT_ONCE):
        (align_documents(docs).select("doc_id", "n_a", "n_b", "n_groups", "links", digest.alias("groups_sha256"),
                                      F.monotonically_increasing_id().alias("row"))
         .write.option("compression", "zstd").parquet(stored))
        aligned = spark.read.parquet(stored).withColumn("n_links", F.size("links").cast("long"))
        count_links(aligned).write.parquet(counts_dir)
        (rate_links(aligned, spark.read.parquet(counts_dir), sent)
         .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
         .write.parquet(rated_dir))
    return spark.read.parquet(rated_dir)
