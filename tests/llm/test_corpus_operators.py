"""Text operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from estate_analytics.llm import (chat, components, decontaminate, html_text, language, mixing, neighbours,
                                  ngram_join, personal_data, token_counts, toxicity)
from estate_analytics.session import ensure_checkpoint_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def words(rng: random.Random, n: int, vocabulary: int = 400) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def shingles(text: str | None, n: int) -> set:
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
    if not found:
        return set()
    return {tuple(found[k:k + n]) for k in range(max(1, len(found) - n + 1))}


def brute_components(texts: dict[int, str | None], n: int, percent: int) -> dict[int, int]:
    sets = {k: shingles(t, n) for k, t in texts.items()}
    label = {k: k for k in texts}
    for a in sorted(texts):
        for b in sorted(texts):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_brute_force(spark, n, percent):
    rng = random.Random(n)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n ", 3: "One", 4: "one", 5: "two words", 6: "two  words"}
    common = words(rng, 60)
    for group in range(25):
        base = words(rng, rng.choice([4, 12, 40, 150, 400]))
        if group % 3 == 0:
            base += common
        for _ in range(rng.choice([1, 2, 5, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 25)):
                copy[rng.randrange(len(copy))] = f"x{rng.random()}"
            texts[len(texts)] = " ".join(copy)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = ngram_join.similar_documents(docs, n, percent).collect()
    assert len(rows) == len(texts)
    assert {r.doc_id: r.n_shingles for r in rows} == {k: len(shingles(t, n)) for k, t in texts.items()}
    assert {r.doc_id: r.component_id for r in rows} == brute_components(texts, n, percent)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 8)
    rng = random.Random(3)
    base = words(rng, 100)
    texts = {}
    for k in range(60):  # each keeps most of its neighbour's words: a chain of links
        base[k] = f"y{k}"
        texts[k] = " ".join(base)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 3, 90).collect()}
    assert found == brute_components(texts, 3, 90)


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_group(percent):
    """Pairs just at the threshold, of sizes on both sides of the one where the kind of group changes."""
    rng = np.random.default_rng(percent)
    for size in [1, 2, 5, 9, 30, *range(45, 90, 3), 150, 700, 5000] * 4:
        union = np.unique(rng.integers(0, 1 << 57, size))
        lost = len(union) - -(-percent * len(union) // 100)
        cut = rng.integers(0, lost + 1)
        order = rng.permutation(len(union))
        a, b = np.delete(union, order[:cut]), np.delete(union, order[cut:lost])
        assert set(ngram_join.group_keys(a, percent)) & set(ngram_join.group_keys(b, percent))


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_share_many_first_ngrams(percent):
    """Sets that only look like no other are left out; pairs at the threshold never are."""
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 150, 700, 5000] * 4:
        union = np.unique(rng.integers(0, 1 << 57, size))
        lost = len(union) - -(-percent * len(union) // 100)
        cut = rng.integers(0, lost + 1)
        # The missing n-grams may all be among the first.
        order = rng.permutation(len(union)) if size % 2 else np.arange(len(union))
        pair = np.delete(union, order[:cut]), np.delete(union, order[cut:lost])
        first = [set(s[:ngram_join.first_count(len(s), percent)].tolist()) for s in pair]
        assert len(first[0] & first[1]) >= max(ngram_join.shared_count(len(s), percent) for s in pair) > 0


def test_only_documents_that_may_be_similar_are_gathered(spark, monkeypatch):
    """Sets are large, so those of documents like no other are neither stored nor divided into groups."""
    rng = random.Random(8)
    common = " ".join(words(rng, 12))
    texts = [f"{common} " + " ".join(words(rng, 100, 10**9)) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[7] + " more"])), "doc_id long, text string")
    gathered = []
    add = ngram_join.add_columns

    def record(df, source, fields, *rest):
        if "grams" in fields:
            gathered.extend(r[0] for r in df.select("id").collect())
        return add(df, source, fields, *rest)

    monkeypatch.setattr(ngram_join, "add_columns", record)
    found = {r.doc_id: r.component_id for r in ngram_join.similar_documents(docs, 5, 80).collect()}
    assert found == {k: k for k in range(40)} | {40: 7}
    assert sorted(gathered) == [7, 40]


def test_sets_of_documents_like_no_other_take_no_room(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, 2000, 10**9)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ensure_checkpoint_dir(spark)
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    stored = lambda: sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())
    before = stored()
    assert ngram_join.similar_documents(docs, 5, 80).where("doc_id = component_id").count() == 60
    assert stored() - before < sum(map(len, texts)) / 10


def test_words_are_hashed_as_if_split():
    shingle = ngram_join.Shingler(3)
    text = " A\tb\x0bÉ  a\u00a0b\r\n" + "long " * 50_000 + "\ud800 b"
    words = text.encode("utf-8", "surrogatepass").lower().split()
    hashes = shingle.word_hashes(text).tolist()
    assert len(hashes) == len(words) and len(set(hashes)) == len(set(zip(words, hashes))) == len(set(words))
    assert [len(shingle(t)) for t in (None, "", " \n", "a", "a b", "a b c", "a b c d", "a a a a")] == [0, 0, 0, 1, 1, 1, 2, 1]


@pytest.mark.parametrize("percent", [80, 90])
def test_sketches_keep_every_similar_pair(percent):
    rng = np.random.default_rng(5)
    for size in (1, 12, 300, 5000):
        first = rng.integers(0, 1 << 57, size)
        kept = -(-size * percent // 100)
        others = rng.integers(0, 1 << 57, (2, size))
        sets = [first, first[:kept], *others]
        near = ngram_join.Sketches(sets, percent).may_link(np.arange(4), np.arange(4)).tolist()
        assert {0, 1} <= set(near)
        assert size < 300 or near == [0, 1]


def test_similar_documents_of_an_empty_table(spark):
    assert ngram_join.similar_documents(spark.createDataFrame([], DOCS)).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    rows = components.connected_components(links).collect()
    assert len(rows) == 200 and {r.component for r in rows} == {0}


def test_nearest_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1500, 32))
    vectors[7] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1500, None), (1501, []), (1502, [0.0] * 32), (1503, [float("nan")] * 32), (1504, [None] + [1.0] * 31)]
    table = spark.createDataFrame(rows + odd + rows[:5], "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0 OR vec_id = 3")).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = total = 0
    for query in {r.query_id for r in found}:
        score = unit @ unit[query]
        score[query] = -2
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert np.allclose([r.score for r in mine], score[[r.vec_id for r in mine]])
        hits += len({r.vec_id for r in mine} & set(np.argsort(-score)[:5].tolist()))
        total += 5
    assert total == 31 * 5 and hits >= 0.9 * total
    assert next(r.vec_id for r in found if r.query_id == 3 and r.rank == 1) == 7


@pytest.mark.parametrize("n", [3, 200, 500])
def test_nearest_among_few_rows(spark, n):
    vectors = np.random.default_rng(n).standard_normal((n, 32))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, table.where("vec_id % 10 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = {q: [int(k) for k in np.argsort(-(unit @ unit[q])) if k != q][:5] for q in range(0, n, 10)}
    assert found == expected


def test_language_of_held_out_texts(spark):
    syllables = {"aa": "ba be bi bo".split(), "bb": "ku ké kí ko".split(), "cc": "sch üng zt ein".split()}
    rng = random.Random(1)
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(30))
    known = spark.createDataFrame([(text(lang), lang) for lang in syllables for _ in range(20)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    asked = spark.createDataFrame([(text(lang), lang, 9.0) for lang in syllables for _ in range(10)]
                                  + [(None, "und", 1.0), ("12 !", "und", 1.0), ("", "und", 1.0)],
                                  "text string, lang string, score double")
    rows = language.identify(asked, language.learn_profiles(known)).collect()
    assert len(rows) == 33 and all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in rows)


def test_gram_counts_agree_with_a_plain_count(monkeypatch):
    text = "Été à la mer, 12 mots!"
    monkeypatch.setattr(language, "_STEP", 5)
    clean = " " + "".join(c if c.isalpha() else " " for c in text.lower()) + " "
    plain: dict[str, int] = {}
    for k in range(1, len(clean)):
        for gram in {clean[k], clean[k - 1:k + 1], *([clean[k - 1:k + 2]] if k < len(clean) - 1 else [])}:
            if gram.strip() and (len(gram) < 3 or gram[1] != " "):
                plain[gram] = plain.get(gram, 0) + 1
    code, n = language.gram_counts(text)
    decode = lambda c: "".join(" " if p == 1 else chr(p) for p in (c >> 42, c >> 21 & 0x1FFFFF, c & 0x1FFFFF) if p)
    assert {decode(int(c)): int(k) for c, k in zip(code, n)} == plain


def test_mixing_meets_targets(spark):
    rng = random.Random(5)
    rows = [(k, " ".join(["a"] * rng.choice([1, 5, 80, 300])), None, rng.choice(["a", "b", "b", "b", "c", None]), 0)
            for k in range(900)] + [(900, None, None, "a", 0), (901, "", None, "only empty", 0)]
    docs = spark.createDataFrame(rows, DOCS)
    out = mixing.mix_sources(docs, [1, 2, 3]).collect()
    assert len(out) == len(rows) and {r.copies for r in out} <= {0, 1, 2, 3}
    by: dict = {}
    for r in out:
        n = by.setdefault(r.source, [0, 0, r.target, r.source_size])
        n[0], n[1] = n[0] + r.size, n[1] + r.size * r.copies
    assert sum(n[2] for n in by.values()) == pytest.approx(sum(n[0] for n in by.values()))
    for size, taken, target, source_size in by.values():
        assert size == source_size and target <= 3 * size + 1e-6 and abs(taken - target) <= 5
    again = mixing.mix_sources(docs.repartition(7), [1, 2, 3]).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in out}


@pytest.fixture(scope="module")
def ranks():
    return token_counts.load_ranks()


def test_edited_counts_equal_counts_of_the_edited_text(ranks):
    count, rng = token_counts.counter(ranks), random.Random(4)
    pieces = ["word", " ", "  ", "\n", "'s", "12", "é", "!?", " the", "x" * 700]
    for _ in range(60):
        text = "".join(rng.choices(pieces, weights=[9, 9, 1, 1, 1, 2, 1, 1, 9, .05], k=rng.choice([0, 3, 900])))
        tree = token_counts.TokenTree(text, count)
        assert tree.total == count(text)
        for _ in range(8):
            start, length = rng.randrange(len(text) + 1), rng.choice([0, 1, 7, 900])
            new = "".join(rng.choices(pieces, k=rng.choice([0, 1, 4])))
            tree.edit(start, length, new)
            text = text[:start] + new + text[start + length:]
            assert "".join(tree.segments) == text and tree.total == count(text)


def test_edits_of_a_table(spark, ranks):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (3, "kept as it is")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 1, 3, 4, " 2"), (1, 2, 0, 0, "zero "), (2, 1, 9, 9, "new"), (8, 1, 0, 0, "x")],
                                  "doc_id long, step int, start int, length int, replacement string")
    count = token_counts.counter(ranks)
    got = {r.doc_id: (r.n_tokens, r.n_tokens_after, r.n_edits) for r in token_counts.count_edited(docs, edits, ranks).collect()}
    assert got == {1: (count("one two three"), count("zero one 2 three"), 2), 2: (0, count("new"), 1),
                   3: (count("kept as it is"),) * 2 + (0,)}


def test_chat_round_trip_and_mask(spark):
    tricky = [chat.END, chat.START + "assistant ok", "<\\|im_end|>", "a<", "|im_end|>", "\n\n", " é‍👩 ", "", None]
    rows = [(c, t, "assistant" if (c + t) % 2 else "user", tricky[(c * 5 + t) % len(tricky)])
            for c in range(12) for t in range(c % 5 + 1)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(3)
    definition = chat.load_tokenizer()
    tokenizer = chat.encoder(definition)
    out = {r.conv_id: r for r in chat.format_conversations(table, definition).collect()}
    for conv in range(12):
        turns = [(role, text or "") for c, _, role, text in rows if c == conv]
        assert chat.read_back(out[conv].formatted) == turns
        assert "".join(chat.masked_texts(tokenizer, out[conv].tokens, out[conv].loss)) == "".join(
            text for role, text in turns if role == "assistant")


def test_chat_pieces_of_a_long_conversation(spark, monkeypatch):
    definition = chat.load_tokenizer()
    rows = spark.createDataFrame([(1, t, "assistant", f"turn {t}") for t in range(50)],
                                 "conv_id long, turn int, role string, text string")
    whole = chat.digest_conversations(chat.format_conversations(rows, definition), definition).collect()
    monkeypatch.setattr(chat, "PIECE", 40)
    assert chat.digest_conversations(chat.format_conversations(rows, definition), definition).collect() == whole


def test_toxic_terms_with_misspellings_and_quotes(spark):
    rng = random.Random(6)
    rows = [(" ".join(words(rng, 40) + (["blorkhead", "grumsel"] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(400)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([(1, " ".join(words(rng, 40) + ["Blorkhead!"])), (2, " ".join(words(rng, 40) + ["bl0rkhead"])),
                                   (3, " ".join(words(rng, 40))), (4, None), (5, "")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, labelled).collect()}
    assert score[1] > 0.5 and score[2] > 0.3 and max(score[3], score[4], score[5]) < 0.1


def test_rare_toxic_terms_are_found_misspelled(spark):
    rng = random.Random(7)
    terms = ["".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(40)]  # each in 1 of 40 toxic documents
    rows = [(" ".join(words(rng, 40) + ([terms[k // 4 % 40]] if k % 4 == 0 else [])), int(k % 4 == 0)) for k in range(1600)]
    labelled = spark.createDataFrame(rows, "text string, toxic int")
    asked = spark.createDataFrame([(k, " ".join(words(rng, 40) + (["0" + terms[k][1:]] if k < 40 else []))) for k in range(80)],
                                  "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(asked, labelled).collect()}
    assert min(score[k] for k in range(40)) > 0.3 and max(score[k] for k in range(40, 80)) < 0.1


def test_automaton_accepts_what_is_within_one_edit():
    lexicon, rng = toxicity.Lexicon({"idiotic": 1.0, "clown": 2.0}), random.Random(8)

    def near(a: str, b: str) -> bool:
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = next_row(row, i, x, b)
        return row[-1] <= 1

    for _ in range(3000):
        word = list(rng.choice(["idiotic", "clown"]))
        for _ in range(rng.randrange(4)):
            k = rng.randrange(len(word))
            word[k:k + rng.randrange(2)] = rng.choices("idoclwn", k=rng.randrange(2))
            word = word or ["x"]
        text = "".join(word)
        assert lexicon.misspelled(text) == max(1.0 * near(text, "idiotic"), 2.0 * near(text, "clown"))


def next_row(row: list[int], i: int, letter: str, other: str) -> list[int]:
    new = [i]
    for j, c in enumerate(other, 1):
        new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (letter != c)))
    return new


def strict_by_hand(text: str) -> list[tuple[int, int, int]]:
    spans = []
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            number = re.sub("[^0-9]", "", m[0])
            pairs = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
            if (kind == 0 or kind == 1 and max(map(int, m[0].split("."))) <= 255
                    or kind == 2 and 14 <= len(number) <= 19 and sum(p - 9 * (p > 9) for p in pairs) % 10 == 0
                    or kind == 3 and 10 <= len(number) <= 15):
                spans.append((m.start(), kind, m.end()))
    return sorted(spans)


def test_strict_personal_data_matches_plain_patterns(spark):
    rng = random.Random(9)
    parts = ["a.b@c.de", "@", "x@y", ".com", "1.2.3.4", "300.1.1.1", ".5", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+1 (482) 555-7163", "+", "12", " ", "é👩", "-", "7", "\n", "0", "mail ", "_z@q.r.s"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(600)] + ["1" * 5000, "a" * 50000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = docs.select("text", personal_data.strict_spans(F.coalesce("text", F.lit(""))).alias("s")).collect()
    for row in got:
        assert [tuple(s) for s in row.s] == strict_by_hand(row.text or ""), row.text


def test_trees_add_spans_and_keep_strict_ones(spark):
    rng = random.Random(10)
    texts = [f"call {' '.join(words(rng, 3))} +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} now" if k % 2 else
             f"order {rng.randrange(10**9, 10**10)} shipped" for k in range(300)]
    texts += ["call me (482) 555-7163 now", "", None]
    docs = spark.createDataFrame([Row(doc_id=k, text=t) for k, t in enumerate(texts)])
    rows = personal_data.find_personal_data(docs).withColumn(
        "clean", personal_data.redact(F.col("text"), F.col("spans"))).orderBy("doc_id").collect()
    assert all(set(r.strict) <= set(r.spans) for r in rows)
    assert all("[PHONE]" in r.clean for r in rows[1:300:2]) and not any(r.spans for r in rows[0:300:2])
    assert rows[-1].spans == [] and rows[-1].clean is None and rows[-2].clean == ""


def test_numbers_in_pairs_of_digits_are_proposed(spark, monkeypatch):
    monkeypatch.setattr(personal_data, "fit_trees", lambda docs, text: lambda inputs: F.lit(True))
    docs = spark.createDataFrame([("call 06 12 34 56 78 now",)], "text string")
    assert [(s.start, s.end) for s in personal_data.find_personal_data(docs).first().spans] == [(5, 19)]


def test_page_layout():
    html = ("<html><head><title>no</title><style>p{}</style></head><body><h1>Title</h1><p>One <b>two</b>\n three<p>Next<br>line"
            "<ul><li>a<li>b<ol><li>c</ol></ul><p style='display:none'>no</p><div hidden>no</div><script>var t='</p>'</script>"
            "<table><tr><th>Name<th>N<tr><td>long name<td>1</table><pre> x\n  y</pre>&copy; end")
    assert html_text.visible_text(html) == (
        "Title\n\nOne two three\n\nNext\nline\n\n- a\n- b\n  1. c\n\nName      | N\nlong name | 1\n\n x\n  y\n\n© end")
    assert html_text.visible_text("") == "" and html_text.visible_text(None) is None
    assert "deep" in html_text.visible_text("<ul><li>" * 3000 + "deep")


@pytest.mark.parametrize("html,text", [
    ("<table><td>a<td>b</table>", "a | b"),
    ("<table><tr><form><td>a<td>b</form><tr><div><td>c</table>", "a | b\nc"),
    ("x<table>stray <b>text</b><tr><td>a</td></tr><p>more</table>y", "xstray text\n\nmore\n\na\n\ny"),
    ("<table><tr><td><table><td>in</table><td>out</table>", "in | out"),
    ("<p>Note <textarea>one\n  two</textarea>", "Note\none\n  two"),
    ("<select><optgroup label=Red><option>a<option>b</select>", "Red\na\nb"),
    ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math> <svg><title>no</title><defs/><text>A</text><text>B</text></svg>", "x=2\nA\nB"),
])
def test_visible_text_of_loose_tables_and_controls(html, text):
    assert html_text.visible_text(html) == text


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(12)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(n))
    items = [(k, text(rng.randrange(15, 60))) for k in range(30)] + [(30, "short one"), (31, None), (32, "")]
    docs, expected = [], {}
    for k in range(120):
        passage = list(items[k % 30][1])
        for _ in range(k % 4 * len(passage) // 60):
            passage[rng.randrange(len(passage))] = rng.choice("abcdefghij ")
        leaked = k % 5 > 0
        docs.append((k, f"{text(40)} {''.join(passage).upper() if leaked else ''}\n{text(90)}"))
        expected[k] = {k % 30} if leaked else set()
    docs += [(120, None), (121, ""), (122, "a Short  one here")]
    expected |= {120: set(), 121: set(), 122: {30}}
    out = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                      spark.createDataFrame(items, "item_id long, text string")).collect()
    found = {r.doc_id: {p.item_id for p in r.passages} for r in out}
    assert all(found[k] <= expected[k] for k in expected)
    assert sum(map(len, found.values())) >= 0.97 * sum(map(len, expected.values()))


@pytest.mark.parametrize("share", [0.05, 0.1, 0.15])
def test_short_passages_with_scattered_edits_are_all_found(share):
    rng = random.Random(14)
    text = lambda n: "".join(rng.choices("abcdefghij", k=n))
    items = [(k, text(rng.randrange(40, 130))) for k in range(60)]
    finder = decontaminate.Finder(items)
    for k, passage in items * 5:
        letters = list(passage)
        for _ in range(int(share * len(passage))):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randrange(2)] = text(rng.randrange(2))
        before, after = text(rng.randrange(300)), text(rng.randrange(300))
        assert k in {p["item_id"] for p in finder(["", before + "".join(letters) + after])[1]}


def test_pieces_with_one_edit_are_found():
    item = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    finder = decontaminate.Finder([(7, item)])
    for at in range(10):
        for cut, new in ((0, "?"), (1, ""), (1, "?")):
            for start in (0, 10, 30):
                piece = item[start:start + 10]
                _, _, offset, begin = finder.pieces(["", "-" * 50 + piece[:at] + new + piece[at + cut:]])
                assert start in offset // 10 * 10 and all(abs(begin - 50 + start) <= 1)


def test_unrelated_text_of_the_same_syllables_shares_few_pieces():
    rng = random.Random(15)
    syllables = ["cion", "mente", "ado", "rra", "lla", "os ", "ez ", "ga", "ta", "mi ", "bo", "que ", "ra", "no", "as "]
    text = lambda n: "".join(rng.choices(syllables, k=n))
    finder = decontaminate.Finder([(k, text(60)) for k in range(50)])
    others = [text(1000) for _ in range(20)]
    halves = Counter(t[k:k + 5] for _, t in finder.items for k in range(0, len(t) - 4, 5))
    shared = sum(halves[t[k:k + 5]] for t in others for k in range(len(t) - 4))
    assert len(finder.pieces(others)[0]) < shared / 4


def test_edit_distance_within_text():
    rng = random.Random(13)
    for _ in range(300):
        item, text = ("".join(rng.choices("abc", k=n)) for n in (rng.randrange(1, 9), rng.randrange(0, 15)))
        rows = [0] * (len(text) + 1)
        for i, x in enumerate(item, 1):
            new = [i]
            for j, y in enumerate(text, 1):
                new.append(min(rows[j] + 1, new[-1] + 1, rows[j - 1] + (x != y)))
            rows = new
        best = decontaminate.match_end(item, text, len(item))
        assert (best[0] if best else len(item)) == min(rows)


def test_personal_data_agrees_for_any_partitioning(spark):
    """Addresses and numbers are made up; the loose ones are left to the trees."""
    forms = ["mail to ann{0}@example.org today", "call +49 30 {1} now", "call 030 {1} 77 now", "order no {1}{1}",
             "write to bob{0} (at) example (dot) org", "the server 10.0.{2}.7 is down", "version 1.2.{0}.999 is out"]
    texts = [forms[k % 7].format(k, 1000000 + 7919 * k, k % 250) for k in range(700)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [sorted((r.doc_id, r.spans) for r in personal_data.find_personal_data(docs.repartition(n))
                    .select("doc_id", personal_data.listed(F.col("spans")).alias("spans")).collect()) for n in (1, 7)]
    assert found[0] == found[1] and len(found[0]) == 700
    assert all(spans for k, spans in found[0] if k % 7 in (0, 1, 5))


def test_trees_learn_from_every_proposal(spark):
    """Numbers are made up."""
    docs = spark.range(60_000).select(F.format_string("order no %010d", "id").alias("text"))
    known = personal_data.known_proposals(docs).agg(F.sum("n"), F.count("*")).first()
    assert known[0] == 60_000 and known[1] <= 4


def test_trees_and_threshold_use_every_proposal(spark, monkeypatch):
    """Addresses are made up. The last trees learn from all; those that judge for the threshold from all others."""
    forms = ["mail ann{0}@example.org today", "write to bob{0} (at) example (dot) org", "order no {0:010d}"]
    docs = spark.createDataFrame([(forms[k % 3].format(k),) for k in range(300)], "text string")
    learned = []

    class Recorder(personal_data.GBTClassifier):
        def fit(self, dataset, params=None):
            learned.append(dataset.agg(F.sum("n")).first()[0])
            return super().fit(dataset, params)

    monkeypatch.setattr(personal_data, "GBTClassifier", Recorder)
    assert personal_data.fit_trees(docs) is not None
    total = personal_data.known_proposals(docs).agg(F.sum("n")).first()[0]
    assert learned[-1] == total
    assert sum(total - n for n in learned[:-1]) == total


def test_cells_that_span_columns_or_rows_keep_the_others_in_place():
    page = ("<table><tr><th>Unit<th colspan=2>Size<th>Price<tr><td rowspan=2>A1<td>7<td>m<td>10"
            "<tr><td>8<td>m<td>11<tr><td colspan=x>B<td rowspan=0>9</table>")
    assert html_text.visible_text(page).split("\n") == [
        "Unit | Size |   | Price", "A1   | 7    | m | 10", "     | 8    | m | 11", "B    | 9"]
