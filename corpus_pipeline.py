"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, data_dir)``, works on all rows that the stage
before it kept, and returns documents with the same columns, whatever their
names; the last one adds the number of each copy. ``run`` applies them in order and stores every
stage's result, so that a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm import decontaminate, language, mixing, ngram_join, personal_data
from estate_analytics.llm.frames import column, read
from estate_analytics.session import shared_dir


def set_aside(docs: DataFrame) -> tuple[DataFrame, Callable[..., list[Column]]]:
    """``docs`` with only the columns that the operators read, and the way back to all of them.

    The others travel in one column, so that none clashes with what an operator
    adds. The way back takes changed columns by name.
    """
    seen = [c for c in docs.columns if c in ("doc_id", "text", "lang", "source")]
    packed = F.struct(F.lit(True).alias("row"), *[column(c).alias(f"c{k}") for k, c in enumerate(docs.columns)
                                                  if c not in seen])

    def restored(changed: dict[str, Column] | None = None) -> list[Column]:
        return [((changed or {}).get(c, F.col(c) if c in seen else F.col("__others")[f"c{k}"])).alias(c)
                for k, c in enumerate(docs.columns)]

    return docs.select(*seen, packed.alias("__others")), restored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any text in a language: null, blank, or no letter at all."""
    read_columns, restored = set_aside(docs)
    judged = language.identify(read_columns, language.learn_profiles(docs))
    # Without any known language to compare with, texts with letters are undetermined too.
    return judged.where((F.col("lang_pred") != "und") | F.col("text").rlike(r"\p{L}")).select(restored())


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents with similar five-word sequences.

    A document without an id is known by its text and comes after those with one.
    """
    by_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    known = docs.withColumns({"__id": F.coalesce("doc_id", by_text), "__text": F.xxhash64("text")})
    groups = ngram_join.similar_documents(known, key="__id")
    first = groups.where("component_id = __id").select("__id").distinct()
    return known.join(first, "__id", "left_semi").dropDuplicates(["__id", "__text"]).select(
        [column(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    read_columns, restored = set_aside(docs)
    judged = decontaminate.find_passages(read_columns, read(spark, data_dir, "benchmark"))
    return judged.where(F.size("passages") == 0).select(restored())


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    read_columns, restored = set_aside(docs)
    found = personal_data.find_personal_data(read_columns)
    text = personal_data.redact(F.col("text"), F.col("spans"))
    return (found.withColumn("__text", text)
            .select(restored({"text": F.col("__text"), "n_chars": F.length("__text").cast("long")})))


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 1, 2, 3 in turn; ``copy`` counts from 1.

    If documents have a column of that name, the number is called ``copy_number``.
    """
    read_columns, restored = set_aside(docs)
    mixed = mixing.mix_sources(read_columns, [1, 2, 3]).where("copies > 0")
    name = "copy_number" if "copy" in map(str.lower, docs.columns) else "copy"
    return mixed.select(*restored(), F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(name))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("mixing", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished corpus from the ``documents`` table."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        out = shared_dir(spark, "corpus", name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
