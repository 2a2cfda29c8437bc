"""Stages of the corpus pipeline over documents that lack an id or a language.

All texts are made up for the tests.
"""

from __future__ import annotations

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(k, text, None, "a", len(text or "")) for k, text in rows], DOCS)


def test_documents_without_an_id_are_kept_once(spark):
    long = " ".join(f"w{k}" for k in range(100))
    rows = [(None, "one of its kind in this table"), (None, long), (None, long), (None, long + " more"),
            (7, "a text with an id and a copy"), (None, "a text with an id and a copy"), (9, "alone here")]
    kept = corpus_pipeline.keep_one_of_similar(spark, documents(spark, rows), "").collect()
    assert len(kept) == 4 and {r.doc_id for r in kept} == {None, 7, 9}
    assert sum(r.text.startswith("w0 ") for r in kept) == 1 and "one of its kind in this table" in {r.text for r in kept}


def test_texts_are_kept_when_no_language_is_known(spark):
    rows = [(1, "some words"), (2, "12 !"), (3, None), (4, " "), (5, "été")]
    kept = corpus_pipeline.keep_known_languages(spark, documents(spark, rows), "").collect()
    assert {r.doc_id for r in kept} == {1, 5}


def test_columns_of_any_name_pass_all_stages(spark, tmp_path):
    """One of two copies and the leaked text go; the number is masked; the rest stays as it is."""
    passage = " ".join(f"question{k} about item{k * 7}" for k in range(12))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["words of a letter to Ann " * 3, "words of a letter to Ann " * 3, f"before {passage} after",
             "please write to ann@example.org about the house", "a house with a garden and seven doors"]
    rows = [(k, t, "en", "a", len(t), 0.5, 7, "own", "dotted", [k], "kept") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS + ", score double, copies int, copy string, `a.b` string, "
                                              "passages array<int>, spans string")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
    assert docs.columns == columns + ["copy_number"]
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {0, 3, 4}
    assert kept[3].text == "please write to [EMAIL] about the house" and kept[3].n_chars == len(kept[3].text)
    assert all(tuple(r)[5:11] == (0.5, 7, "own", "dotted", [k], "kept") for k, r in kept.items())
