"""Personal data in texts: strict patterns, and boosted trees for what they miss.

E-mail addresses, IP addresses, card numbers and phone numbers in their strict
forms are always found. Looser generators propose further spans, such as
``name (at) host (dot) org`` or a phone number without its plus. Gradient-boosted
trees judge the proposals by format and context. They learn from proposals
that hold a strict match, without seeing the signs that make it strict, and
a threshold selects what is added. It is calibrated on all proposals, each
judged by trees that learned from the others.

Everything is built from Spark SQL functions. The trees become a column
expression too, so a corpus is read once, row by row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil, sqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.frames import column, read, without

KINDS = ["email", "ip", "card", "phone"]
# Each pattern starts where a run of its characters starts, or where the last match ended, so
# that a long run without a match is read once. A card match is a whole chain of 14 to 19 digits.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = r"(?:@|\x20?[\[(](?:at|AT)[\])]\x20?)", r"(?:\.|\x20?[\[(](?:dot|DOT)[\])]\x20?)"
GENERATORS = {
    "email": rf"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9A-Za-z.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7})(?![0-9A-Za-z])",
    "number": r"(?<![0-9A-Za-z])[+(]{0,2}[0-9](?:[\x20().-]{0,2}[0-9]){8,18}+(?![0-9A-Za-z])",
}
#: Every match of a generator has one of these characters.
PROPOSED = r"[0-9@(\[:]"
#: Characters of context on either side that the trees see.
CONTEXT = 24
HINTS = ["mail|contact|write|schreib|écri|escrib", "phone|call|tel|mobile|fax|ring", "card|visa|credit|pay|karte|carte",
         "address|host|server|ip|login", "version|isbn|order|invoice|id|no|nr"]
#: Lengths from here on are alike to the trees, so that proposals have a bounded number of forms.
LONGEST = 60
#: Proposals above the threshold are personal data at least this often, judged by trees that did not see them.
PRECISION = 0.95
#: Parts of the proposals; each is judged by trees that learned from the others.
FOLDS = 2


def matches(text: Column, pattern: str) -> Column:
    """All matches as ``start``, ``end`` (characters, end exclusive), ``hit``, ``before`` and ``after``."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start:int,end:int,hit:string,before:string,after:string>>")

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.char_length(x["gap"])
        end = start + F.char_length(x["hit"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(F.struct(
            start.alias("start"), end.alias("end"), x["hit"].alias("hit"),
            F.right(x["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(x["next"], F.lit(CONTEXT)).alias("after")))).alias("found"))

    steps = F.zip_with(F.zip_with(hits, F.slice(gaps, F.lit(1), F.size(hits)),
                                  lambda h, g: F.struct(h.alias("hit"), g.alias("gap"))),
                       F.slice(gaps, F.lit(2), F.size(hits)),
                       lambda x, g: F.struct(x["hit"].alias("hit"), x["gap"].alias("gap"), g.alias("next")))
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("found")), add, lambda s: s["found"])
    return F.when(F.regexp_like(text, F.lit(pattern)), found).otherwise(none)


def digits(hit: Column) -> Column:
    return F.regexp_replace(hit, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.filter(F.split(F.reverse(number), ""), lambda c: c != ""), lambda c, k: F.when(
        k % 2 == 0, c.cast("int")).otherwise(c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


VALID = {
    "email": lambda hit: F.lit(True),
    "ip": lambda hit: ~F.exists(F.split(hit, r"\."), lambda p: ~p.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")),
    "card": lambda hit: luhn(digits(hit)),
    "phone": lambda hit: F.length(digits(hit)).between(10, 15),
}


def strict_spans(text: Column) -> Column:
    """Spans ``start``, ``kind`` (place in KINDS), ``end`` of the strict patterns, in order."""
    def of_kind(k: int, kind: str) -> Column:
        held = F.filter(matches(text, PATTERNS[kind]), lambda m: VALID[kind](m["hit"]))
        return F.transform(held, lambda m: F.struct(
            m["start"].alias("start"), F.lit(k).alias("kind"), m["end"].alias("end")))

    return F.array_sort(F.concat(*[of_kind(k, kind) for k, kind in enumerate(KINDS)]))


def _inputs(m: Column, generator: int) -> Column:
    """What the trees see of a proposal: its format and its surroundings."""
    number, context = digits(m["hit"]), F.lower(F.concat(m["before"], F.lit(" "), m["after"]))
    lengths = [F.length(m["hit"]), F.length(number),
               F.length(F.regexp_replace(m["hit"], "[^A-Za-z]", "")),
               F.length(F.regexp_replace(m["hit"], r"[^\x20.()-]", "")),
               F.length(F.regexp_replace(m["hit"], "[^()]", ""))]
    values = [F.lit(generator), *[F.least(n, F.lit(LONGEST)) for n in lengths],
              F.when(m["before"] == "", 2).when(m["before"].rlike(r"\s$"), 1).otherwise(0),
              F.when(m["after"] == "", 2).when(m["after"].rlike(r"^[\s.,;]"), 1).otherwise(0),
              *[context.rlike(rf"\b({hint})").cast("int") for hint in HINTS]]
    return F.array(*[v.cast("double") for v in values])


def proposals(text: Column) -> Column:
    """Spans proposed by the generators, with the trees' ``inputs``; they may overlap."""
    def kind(name: str, m: Column) -> Column:
        if name in KINDS:
            return F.lit(KINDS.index(name))
        return F.when(F.length(digits(m["hit"])) >= 14, KINDS.index("card")).otherwise(KINDS.index("phone"))

    def of_generator(k: int, name: str) -> Column:
        return F.transform(matches(text, GENERATORS[name]), lambda m: F.struct(
            m["start"].alias("start"), kind(name, m).alias("kind"), m["end"].alias("end"),
            _inputs(m, k).alias("inputs")))

    return F.concat(*[of_generator(k, name) for k, name in enumerate(GENERATORS)])


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _tree(node, inputs: Column) -> Column:
    """A fitted regression tree as a column expression."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    return F.when(inputs[split.featureIndex()] <= float(split.threshold()),
                  _tree(node.leftChild(), inputs)).otherwise(_tree(node.rightChild(), inputs))


def known_proposals(docs: DataFrame, text: str = "text") -> DataFrame:
    """The proposals of all texts by form: ``inputs``, ``label``, ``fold``, and their number ``n``."""
    draw = F.xxhash64("of", "p.start", "p.kind", "p.end")
    return (docs.select(column(text).alias("text")).where(F.col("text").rlike(PROPOSED))
            .select("text", strict_spans(F.col("text")).alias("strict"))
            .select("strict", F.xxhash64("text").alias("of"), F.explode(proposals(F.col("text"))).alias("p"))
            .select(F.exists("strict", lambda s: overlaps(s, F.col("p"))).cast("int").alias("label"),
                    F.col("p.inputs").alias("inputs"), F.pmod(draw, F.lit(FOLDS)).alias("fold"))
            .groupBy("inputs", "label", "fold").agg(F.count("*").alias("n")))


def fit_trees(docs: DataFrame, text: str = "text"):
    """The function from ``inputs`` to whether a proposal is selected, or None if nothing can be learned."""
    # Forms are few. In one order, they give the same trees however the documents are partitioned.
    known = (known_proposals(docs, text).repartition(1)
             .sortWithinPartitions("inputs", "label", "fold").persist())
    if known.select("fold", "label").distinct().count() < 2 * FOLDS:
        known.unpersist()
        return None
    # With this many bins, every form counts where the trees may split.
    bins = max(100, ceil(sqrt(known.count())))

    def fit(part: DataFrame) -> Callable[[Column], Column]:
        """Trees that learned from ``part``: the function from ``inputs`` to the share that is personal data."""
        model = GBTClassifier(maxIter=10, maxDepth=4, maxBins=bins, seed=5, labelCol="label", weightCol="n").fit(
            part.select("label", "n", array_to_vector("inputs").alias("features")))
        trees = [(float(w), t._java_obj.rootNode()) for w, t in zip(model.treeWeights, model.trees)]
        return lambda inputs: 1 / (1 + F.exp(-2 * sum((w * _tree(root, inputs) for w, root in trees), F.lit(0.0))))

    others = [fit(known.where(F.col("fold") != k)) for k in range(FOLDS)]
    score = F.coalesce(*[F.when(F.col("fold") == k, judge(F.col("inputs"))) for k, judge in enumerate(others)])
    judge = fit(known)
    steps = (known.groupBy(F.floor(score * 50).alias("step"))
             .agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).orderBy(F.desc("step")).collect())
    known.unpersist()
    threshold, right, n = None, 0, 0
    for row in steps:
        right, n = right + row.right, n + row.n
        if right < PRECISION * n:
            break
        threshold = row.step / 50
    if threshold is None:
        return None
    return lambda inputs: judge(inputs) >= threshold


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``strict`` and ``spans``: arrays of ``start``, ``kind``, ``end`` in order.

    ``spans`` holds the strict spans and what the trees select besides, as long
    as it overlaps no strict span and no longer selected one. A null or empty
    text has none. Clashing columns are replaced.
    """
    select = fit_trees(docs, text)
    value = F.coalesce(column(text), F.lit(""))
    found = without(docs, ["strict", "spans"]).withColumn("strict", strict_spans(value))
    if select is None:
        return found.withColumn("spans", F.col("strict"))
    length = lambda s: s["end"] - s["start"]
    found = found.withColumn("__more", F.when(value.rlike(PROPOSED), F.filter(proposals(value), lambda p: ~F.exists(
        F.col("strict"), lambda s: overlaps(s, p)) & select(p["inputs"]))))
    added = F.filter("__more", lambda p: ~F.exists("__more", lambda q: overlaps(p, q) & (
        (length(q) > length(p)) | (length(q) == length(p)) & (F.struct(q["start"], q["kind"]) < F.struct(p["start"], p["kind"])))))
    spans = F.transform(added, lambda p: F.struct(p["start"].alias("start"), p["kind"].alias("kind"), p["end"].alias("end")))
    return found.withColumn("spans", F.array_sort(F.concat(
        "strict", F.coalesce(spans, F.slice("strict", 1, 0))))).drop("__more")


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*[F.lit(f"[{kind.upper()}]") for kind in KINDS])
    done = F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
                       lambda state, s: F.when(s["start"] < state["at"], F.struct(
                           F.greatest(s["end"], state["at"]).alias("at"), state["parts"].alias("parts"))).otherwise(F.struct(
                               s["end"].alias("at"), F.concat(state["parts"], F.array(
                                   F.substring(text, state["at"] + 1, s["start"] - state["at"]),
                                   names[s["kind"]])).alias("parts"))),
                       lambda state: F.concat(F.array_join(state["parts"], ""),
                                              F.substring(text, state["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, done).otherwise(text)


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of strict spans, their digest, and all spans."""
    docs = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("strict", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS)]
    return docs.select("doc_id", *counts, F.sha2(listed(F.col("strict")), 256).alias("base_sha256"),
                       listed(F.col("spans")).alias("spans"))
