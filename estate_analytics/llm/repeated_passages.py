"""Removal of passages that an earlier document already holds.

A passage repeats if one of its windows, a run of 50 words, also starts in a
document with a smaller id. Every window is marked by one short phrase in it,
chosen by its words alone, so equal windows carry equal phrases. Phrases found
in more than one document are compiled into Aho-Corasick automata, one for
each shard of documents, with the phrases that occur there. The documents
stream through the automaton of their shard, which locates every occurrence.
Windows around them are then compared across shards by digest, to confirm them
and to find the first document of each.

A shard holds a bounded amount of text and tells others a window once, however
many of its documents repeat it, so a passage that very many documents share
puts no more than one row per shard into any task.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.frames import column, read

#: Words of a phrase.
PHRASE = 5
#: Characters of the documents of one shard.
SHARD = 1 << 23
#: Bytes of text that are digested at a time.
SLICE = 1 << 20
_MIX, _BASE = np.uint64(0x9E3779B97F4A7C15), 0xC2B2AE3D27D4EB4F
_BACK = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


def _mixed(codes: np.ndarray) -> np.ndarray:
    codes = (codes ^ (codes >> np.uint64(31))) * _MIX
    return codes ^ (codes >> np.uint64(29))


def slices(texts: pa.Array):
    """Offset and length of runs of texts with about ``SLICE`` bytes each."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)), 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE, "right")))
        yield start, end - start
        start = end


class Words:
    """Digests of the words of some texts, and of the windows and phrases they form."""

    def __init__(self, texts: pa.Array, window: int):
        self.window = window
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
        bounds = bounds - bounds[0]
        solid = (data != 32) & ((data < 9) | (data > 13))
        opens = solid.copy()
        opens[1:] &= ~solid[:-1]
        first = bounds[:-1][bounds[:-1] < len(data)]
        opens[first] = solid[first]
        starts = np.flatnonzero(opens)
        #: The text that each word belongs to.
        self.row = np.searchsorted(bounds, starts, "right") - 1
        letters = data[solid].astype(np.uint64) + np.uint64(1)
        at = np.cumsum(solid)[starts] - 1
        sizes = np.diff(np.append(at, len(letters)))
        letters *= _powers(_BASE, int(sizes.max(initial=0)))[np.arange(len(letters)) - np.repeat(at, sizes)]
        self.codes = _mixed(np.add.reduceat(letters, at)) if len(at) else np.empty(0, np.uint64)
        #: Whether the window that starts at a word lies in one text.
        self.inside = self.row[:max(0, len(starts) - window + 1)] == self.row[window - 1:]

    def windows(self) -> np.ndarray:
        """A digest of each window, by the word at which it starts."""
        n = len(self.codes)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.codes * _powers(_BASE, n), dtype=np.uint64)])
        return _mixed((sums[self.window:] - sums[:-self.window]) * _powers(_BACK, n)[:len(self.inside)])

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """The rank of each phrase, and for each window the lowest rank of a phrase in it."""
        n = len(self.codes)
        rank = np.zeros(max(0, n - PHRASE + 1), np.uint64)
        for k in range(PHRASE):
            rank = _mixed(rank ^ self.codes[k:n - PHRASE + 1 + k])
        return rank, extreme(np.minimum, rank, self.window - PHRASE + 1)

    def letters(self) -> np.ndarray:
        """One character code per word, for automata; 20 bits of its digest."""
        return (self.codes >> np.uint64(44)).astype(np.uint32) + np.uint32(0x10000)


def extreme(pick, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    reach = 1
    if len(values) < width:
        return values[:0]
    while 2 * reach <= width:
        values, reach = pick(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def _chosen_phrases(window: int):
    """The phrases that mark the windows of each text, with the text's shard and id."""
    def run(batches):
        for batch in batches:
            for start, length in slices(batch.column(2)):
                part = batch.slice(start, length)
                words = Words(part.column(2), window)
                if not words.inside.any():
                    continue
                rank, lowest = words.phrases()
                lowest = np.where(words.inside, lowest, 0)
                edge = np.zeros(window - PHRASE, np.uint64)
                marks = extreme(np.maximum, np.concatenate([edge, lowest, edge]), window - PHRASE + 1)
                at = np.flatnonzero((marks == rank) & (marks > 0))
                letters = words.letters()[at[:, None] + np.arange(PHRASE)]
                ends = np.arange(0, 4 * PHRASE * len(at) + 1, 4 * PHRASE, dtype=np.int32)
                phrases = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(letters.tobytes())])
                rows = pa.array(words.row[at])
                yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), phrases],
                                                 names=["shard", "id", "phrase"])
    return run


def _located_windows(window: int):
    """Windows of a shard's documents whose phrase the automaton finds, with the shard's first and last holder."""
    def run(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        import ahocorasick
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases["phrase"].to_pylist():
            automaton.add_word(phrase.decode("utf-32-le"))
        automaton.make_automaton()
        found, ids = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        texts, all_ids = docs["text"].combine_chunks(), docs["id"].to_numpy()
        for start, length in slices(texts) if len(automaton) else ():
            words = Words(texts.slice(start, length), window)
            text = words.letters().tobytes().decode("utf-32-le")
            at = np.fromiter((end for end, _ in automaton.iter(text)), np.int64) - (PHRASE - 1)
            if len(at):
                rank, lowest = words.phrases()
                hit = np.flatnonzero(words.inside & np.isin(lowest, rank[at]))
                found.append(words.windows()[hit])
                ids.append(all_ids[start + words.row[hit]])
        digest, own = np.concatenate(found).view(np.int64), np.concatenate(ids)
        order = np.lexsort((own, digest))
        digest, own = digest[order], own[order]
        new = np.flatnonzero(np.append(True, digest[1:] != digest[:-1])[:len(digest)])
        last = np.append(new[1:], len(digest))[:len(new)] - 1
        shard = docs["shard"][0].as_py() if len(docs) else 0
        return pa.table({"shard": np.full(len(new), shard, np.int64), "digest": digest[new], "first": own[new],
                         "last": own[last]})
    return run


def _without_repeats(window: int):
    """Leave out the words of windows that have an earlier first document."""
    def run(docs: pa.Table, repeats: pa.Table) -> pa.Table:
        order = np.argsort(repeats["digest"].to_numpy())
        digest, holder = repeats["digest"].to_numpy()[order], repeats["holder"].to_numpy()[order]
        texts, ids = docs["text"].combine_chunks(), docs["id"].to_numpy()
        n_words, n_removed, kept = [], [], []
        for start, length in slices(texts):
            part = texts.slice(start, length)
            words = Words(part, window)
            cover = np.zeros(len(words.codes) + 1, np.int64)
            if len(digest) and len(words.inside):
                own = words.windows().view(np.int64)
                at = np.minimum(np.searchsorted(digest, own), len(digest) - 1)
                gone = np.flatnonzero(words.inside & (digest[at] == own)
                                      & (holder[at] < ids[start + words.row[:len(own)]]))
                cover[gone] += 1
                cover[gone + window] -= 1
            stay = np.cumsum(cover)[:-1] == 0
            sizes = np.bincount(words.row, minlength=length)
            left = np.bincount(words.row[stay], minlength=length)
            n_words.append(sizes)
            n_removed.append(sizes - left)
            at = np.cumsum(sizes) - sizes
            for k, text in enumerate(part.cast(pa.binary()).to_pylist()):
                own = (text or b"").split()
                if left[k] < sizes[k]:
                    own = compress(own, stay[at[k]:at[k] + sizes[k]].tolist())
                kept.append(b" ".join(own))
        none = [np.empty(0, np.int64)]
        return pa.table({"doc_id": docs["doc_id"], "n_words": np.concatenate(none + n_words),
                         "n_removed": np.concatenate(none + n_removed),
                         "text": pa.array(kept, pa.binary()).cast(pa.string())})
    return run


def remove_repeats(docs: DataFrame, window: int = 50, text: str = "text", key: str = "doc_id",
                   shard_chars: int = SHARD) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and the remaining ``text``, its words joined by a space.

    Words are runs of anything but ASCII white space. A word is removed if a
    window of ``window`` words covers it that also starts in a document with a
    smaller id; windows are judged on the given texts. Rows with equal ids
    remove nothing from each other. Documents without an id come last: they
    lose what any other holds, but nothing to each other. A null text has no
    words. Other columns are not carried along.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"a window has at least {2 * PHRASE} words")
    size = docs.agg(F.sum(F.length(column(text)))).first()[0] or 0
    own = column(key).cast("long")
    keyed = docs.select(F.pmod(F.xxhash64(own, column(text)), F.lit(size // shard_chars + 1)).alias("shard"),
                        F.coalesce(own, F.lit((1 << 63) - 1)).alias("id"), column(text).alias("text"),
                        own.alias("doc_id"))
    phrases = (keyed.select("shard", "id", "text")
               .mapInArrow(_chosen_phrases(window), "shard long, id long, phrase binary")
               .groupBy("phrase").agg(F.min("id").alias("first"), F.max("id").alias("last"),
                                      F.collect_set("shard").alias("shards"))
               .where("first < last").select("phrase", F.explode("shards").alias("shard")))
    windows = (keyed.groupBy("shard").cogroup(phrases.groupBy("shard"))
               .applyInArrow(_located_windows(window), "shard long, digest long, first long, last long"))
    repeats = (windows.withColumn("holder", F.min("first").over(Window.partitionBy("digest")))
               .where("last > holder").select("shard", "digest", "holder"))
    return (keyed.groupBy("shard").cogroup(repeats.groupBy("shard"))
            .applyInArrow(_without_repeats(window), "doc_id long, n_words long, n_removed long, text string"))


def unrepeated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents less their passages of 50 words or more that an earlier document holds."""
    kept = remove_repeats(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
