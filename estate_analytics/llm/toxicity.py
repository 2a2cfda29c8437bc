"""Toxicity scores from a learned lexicon that also catches misspelled terms.

The lexicon holds the words and word beginnings that labelled toxic documents
use far more often than others. Misspelled words are found by running a
Levenshtein automaton for the word over a trie of the lexicon. Around every
hit a window of words tells address ("you") from quotation ("said"), and a
logistic model turns hits and contexts into a score.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.frames import add_columns, id_remainder, read
from estate_analytics.session import ensure_checkpoint_dir

#: Labelled documents that the lexicon and the model are fitted on, about.
MAX_LABELLED = 20_000
#: A lexicon has at most so many terms, each from so many toxic documents at least.
MAX_TERMS, MIN_TOXIC = 2_000, 4
#: Log odds from which a term belongs to the lexicon.
MIN_WEIGHT = 2.0
STEMS = (5, 6, 7)
WINDOW = 6
#: Words that mark reported speech, and words that address someone, in the corpus's languages.
REPORTING = frozenset("said says wrote called quote quoted word dit écrit sagte schrieb dijo escribió".split())
ADDRESS = frozenset("you your yourself u tu toi vous votre du dich dir ihr usted ustedes tú".split())
_EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»„“”‘’…"


def split_words(text: str | None) -> list[str]:
    """Lower-case words without the signs around them."""
    return [w for x in (text or "").lower().split() if (w := x.strip(_EDGES))]


def terms_of(text: str | None) -> set[str]:
    """The words of a text and their beginnings, which end in ``*``."""
    words = set(split_words(text))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


class Lexicon(dict):
    """Weighted terms; maps a word to the one that it is, begins with, or misspells by one edit.

    The value is the term's weight and the edits between them, or None. Signs
    around the word do not count. Answers are kept for words that return.
    """

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.words = {t: w for t, w in weights.items() if not t.endswith("*")}
        self.stems = {t[:-1]: w for t, w in weights.items() if t.endswith("*")}
        self.tries: dict[tuple[int, str], dict] = {}
        for term, weight in self.words.items():
            if len(term) >= 5 and term.isalpha():
                # One edit leaves one half of the term as it is; a trie for each half holds the others.
                half = len(term) // 2
                for key, rest in (((len(term), term[:half]), term[half:]), ((-len(term), term[half:]), term[:half])):
                    node = self.tries.setdefault(key, {})
                    for letter in rest:
                        node = node.setdefault(letter, {})
                    node[""] = weight

    def __missing__(self, word: str) -> tuple[float, int] | None:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = self.look_up(word.strip(_EDGES))
        return found

    def look_up(self, word: str) -> tuple[float, int] | None:
        stems = [self.stems[word[:n]] for n in STEMS if word[:n] in self.stems and len(word) > n]
        if word in self.words or stems:
            return max([self.words.get(word, 0.0), *stems]), 0
        weight = self.misspelled(word)
        return (weight, 1) if weight else None

    def misspelled(self, word: str) -> float:
        """The largest weight of a term within one edit."""
        best = 0.0
        for n in range(max(5, len(word) - 1), len(word) + 2):
            half = n // 2
            if trie := self.tries.get((n, word[:half])):
                best = max(best, self.within_one_edit(trie, word[half:]))
            if trie := self.tries.get((-n, word[half - n:])):
                best = max(best, self.within_one_edit(trie, word[:half - n]))
        return best

    @staticmethod
    def within_one_edit(trie: dict, word: str) -> float:
        """The largest weight in a trie within one edit of ``word``.

        The automaton's state is two sets of positions in the word, as bits:
        those reached without an edit and those reached with one.
        """
        places: dict[str, int] = {}
        for k, letter in enumerate(word):
            places[letter] = places.get(letter, 0) | 2 << k
        end, best = 1 << len(word), 0.0
        stack = [(trie, 1, 3)]
        while stack:
            node, exact, edited = stack.pop()
            if edited & end and "" in node:
                best = max(best, node[""])
            for letter, branch in node.items():
                if letter:
                    here = places.get(letter, 0)
                    ahead = exact << 1 & here
                    after = edited << 1 & here | exact | exact << 1 | ahead | ahead << 1
                    if after:
                        stack.append((branch, ahead, after))
        return best


def describe(text: str | None, lexicon: Lexicon) -> list[float]:
    """Hits of the lexicon in a text and their contexts, as the model's inputs."""
    words = (text or "").lower().split()
    hit = {w: found for w in set(words) if (found := lexicon[w])}
    if not hit:
        return [0.0] * 6 + [math.log1p(len(words))]
    times = quoted = addressed = edited = 0
    for k, word in enumerate(words):
        if word in hit:
            around = [w.strip(_EDGES) for w in words[max(0, k - WINDOW):k + WINDOW + 1]]
            times += 1
            quoted += not REPORTING.isdisjoint(around)
            addressed += not ADDRESS.isdisjoint(around)
            edited += hit[word][1]
    weights = [w for w, _ in hit.values()]
    return [math.log1p(len(hit)), math.log1p(times), max(weights), quoted / times, addressed / times,
            edited / times, math.log1p(len(words))]


def _counts(labelled: DataFrame, known: frozenset[str] | None) -> DataFrame:
    def count(batches):
        for batch in batches:
            n: dict[str, int] = {}
            for text in batch.column(0).to_pylist():
                terms = terms_of(text)
                for term in terms if known is None else terms & known:
                    n[term] = n.get(term, 0) + 1
            yield pa.RecordBatch.from_arrays([pa.array(list(n), pa.string()), pa.array(list(n.values()), pa.int64())],
                                             names=["term", "n"])
    return labelled.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Terms with their log odds, from ``text`` and ``toxic`` (0 or 1)."""
    n = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic = (_counts(labelled.where("toxic = 1"), None).where(F.col("n") >= MIN_TOXIC)
             .orderBy(F.desc("n"), "term").limit(20 * MAX_TERMS).collect())
    clean = {r.term: r.n for r in _counts(labelled.where("toxic = 0"), frozenset(r.term for r in toxic)).collect()}
    weights = {r.term: math.log((r.n + 0.5) / (n.get(1, 0) + 1))
               - math.log((clean.get(r.term, 0) + 0.5) / (n.get(0, 0) + 1)) for r in toxic}
    best = sorted((-w, t) for t, w in weights.items() if w >= MIN_WEIGHT)[:MAX_TERMS]
    return {t: -w for w, t in best}


def score_toxicity(docs: DataFrame, labelled: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, 0 to 1, learned from ``labelled`` (``text``, ``toxic``).

    Labels other than 0 and 1 are left out. A null text counts as empty. With
    labels of one kind only, every score is that label, and 0 without any.
    """
    labelled = labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = min(1.0, MAX_LABELLED / max(1, labelled.count()))
    ensure_checkpoint_dir(docs.sparkSession)
    labelled = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).checkpoint()
    kinds = {r.toxic for r in labelled.select("toxic").distinct().collect()}
    if len(kinds) < 2:
        return docs.withColumn("score", F.lit(float(max(kinds, default=0))))
    weights = learn_lexicon(labelled)

    def inputs():
        lexicon = Lexicon(weights)
        return lambda values: [[describe(v, lexicon) for v in values]]

    known = add_columns(labelled, "text", "inputs array<double>", inputs)
    model = LogisticRegression(regParam=0.001, labelCol="toxic").fit(
        known.select("toxic", array_to_vector("inputs").alias("features")))
    factors, base = model.coefficients.toArray().tolist(), float(model.intercept)

    def score():
        lexicon = Lexicon(weights)

        def run(values):
            margins = [base + sum(a * b for a, b in zip(factors, describe(v, lexicon))) for v in values]
            return [[1 / (1 + math.exp(-max(-50.0, min(50.0, m)))) for m in margins]]
        return run

    return add_columns(docs, text, "score double", score)


def toxic_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of them are held out of learning."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text").withColumn(
        "held_out", id_remainder(F.col("doc_id"), 5) == 0)
    labels = read(spark, data_dir, "labels").select("doc_id", "toxic")
    labelled = docs.where(~F.col("held_out")).join(labels, "doc_id")
    return (score_toxicity(docs, labelled)
            .select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
