"""Language identification by rank-order profiles.

Every language has a profile: its most frequent character n-grams (one to
three letters, words padded with a blank) in order of frequency. A document
gets the language whose profile is nearest to the document's own ranking by
out-of-place distance: the sum of rank differences, an n-gram that the profile
lacks counting as the profile's length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estate_analytics.llm.frames import add_columns, id_remainder, read

#: N-grams in a profile.
PROFILE_SIZE = 400
#: Documents of a language that its profile is learned from, about.
MAX_LABELLED = 5_000
#: Characters counted at once, which bounds a task's memory for texts of any length.
_STEP = 1 << 19
_BLANK = 1


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def _count(found: np.ndarray, bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Different values and their counts; by a table where the values are dense."""
    if bins > 4 * len(found):
        return np.unique(found, return_counts=True)
    count = np.bincount(found, minlength=bins)
    code = np.flatnonzero(count)
    return code, count[code]


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of the letter n-grams of a text; both empty if it has no letter.

    A code packs up to three code points of 21 bits; a blank is code point 1.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = np.where(_letters()[points], points, _BLANK)
    alphabet = np.flatnonzero(np.bincount(points, minlength=_BLANK + 1))
    if alphabet[-1] == _BLANK:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if alphabet[0] != _BLANK:
        alphabet = np.concatenate([[_BLANK], alphabet])
    place = np.zeros(alphabet[-1] + 1, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    size = len(alphabet)
    # Letters by their place in the text's alphabet; 0 is the blank, also around the text.
    padded = np.zeros(len(points) + 2, np.int64)
    padded[1:-1] = place[points]
    totals: dict[int, list] = {1: [], 2: [], 3: []}
    for start in range(1, len(points) + 1, _STEP):
        end = min(start + _STEP, len(points) + 1)
        here, before = padded[start:end], padded[start - 1:end - 1]
        pair = before * size + here
        word = here > 0
        totals[1].append(_count(here[word], size))
        totals[2].append(_count(pair[pair > 0], size ** 2))
        totals[3].append(_count((pair * size + padded[start + 1:end + 1])[word], size ** 3))
    codes, counts = [], []
    for length, parts in totals.items():
        code, count = parts[0]
        if len(parts) > 1:
            code, at = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
            count = np.bincount(at, weights=np.concatenate([n for _, n in parts])).astype(np.int64)
        packed = alphabet[code % size]
        for k in range(1, length):
            packed = packed | (alphabet[code // size ** k % size] << (21 * k))
        codes.append(packed)
        counts.append(count)
    return np.concatenate(codes), np.concatenate(counts)


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE, most: int = MAX_LABELLED) -> DataFrame:
    """The profile of every non-null ``lang`` in ``docs``: ``lang``, ``gram``, ``rank`` from 0.

    Profiles are fitted on about ``most`` texts of each language, chosen by a
    hash of the text. Ties in frequency go to the smaller n-gram code. A
    language whose texts hold no letter gets no profile.
    """
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    shares = labelled.groupBy("lang").agg((most * float(1 << 20) / F.count("*")).alias("share"))
    # One row a language, fewer than the profiles that every task gets; so no text is shuffled.
    chosen = (labelled.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share"))
              .select("lang", "text"))

    def count(batches):
        for batch in batches:
            texts: dict[str, list[str]] = {}
            pending: dict[str, int] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(lang, []).append(text)
                pending[lang] = pending.get(lang, 0) + len(text)
                if pending[lang] > _STEP:
                    yield counted(lang, texts.pop(lang))
                    pending[lang] = 0
            for lang, rest in texts.items():
                yield counted(lang, rest)

    def counted(lang, texts):
        gram, n = gram_counts("\n".join(texts))
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(gram), pa.string()),
                                           pa.array(gram), pa.array(n)], names=["lang", "gram", "n"])

    counts = (chosen
              .mapInArrow(count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    return (counts.withColumn("rank", F.row_number().over(order) - 1)
            .where(F.col("rank") < size).select("lang", "gram", "rank"))


def identify(docs: DataFrame, profiles: DataFrame, text: str = "text",
             size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (1 less the relative distance, 0 to 1).

    ``und`` with score 0 if the text is null or has no letter, or if there is
    no profile. Equal distances go to the first language by name. The profiles
    are small (``size`` rows a language) and go to every task.
    """
    ranked: dict[str, list[tuple[int, int]]] = {}
    for row in profiles.collect():
        ranked.setdefault(row.lang, []).append((row.gram, row.rank))
    names = sorted(ranked)
    tables = [np.array(sorted(ranked[n]), dtype=np.int64).T for n in names]

    def predict(value: str | None) -> tuple[str, float]:
        gram, n = gram_counts(value) if value else ((), ())
        if not len(gram) or not names:
            return "und", 0.0
        if len(gram) > size:
            least = np.partition(n, len(n) - size)[len(n) - size]
            gram, n = gram[n >= least], n[n >= least]
        gram = gram[np.lexsort((gram, -n))][:size]
        rank = np.arange(len(gram))
        distances = []
        for known, place in tables:
            at = np.minimum(np.searchsorted(known, gram), len(known) - 1)
            off = np.where(known[at] == gram, np.minimum(abs(place[at] - rank), size), size)
            distances.append(off.sum() / (size * len(gram)))
        best = int(np.argmin(distances))
        return names[best], float(1 - distances[best])

    return add_columns(docs, text, "lang_pred string, score double",
                       lambda: lambda values: list(map(list, zip(*map(predict, values)))))


def predict_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a quarter of them are held out of learning."""
    docs = read(spark, data_dir, "documents").withColumn(
        "held_out", id_remainder(F.col("doc_id"), 4) == 2)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return (identify(docs.select("doc_id", "held_out", "text"), profiles)
            .select("doc_id", "held_out", "lang_pred", "score"))
