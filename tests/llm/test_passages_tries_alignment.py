"""Repeated passages, conversation tries and token alignment against brute force.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from estate_analytics.llm import prefix_trie, repeated_passages, token_alignment
from estate_analytics.llm.token_counts import load_ranks


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_removal(rows: list[tuple], window: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    last = 1 << 63
    for doc_id, text in rows:
        words = split(text)
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            first[key] = min(first.get(key, last), last if doc_id is None else doc_id)
    result = []
    for doc_id, text in rows:
        words, gone = split(text), set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k:k + window])] < (last if doc_id is None else doc_id):
                gone.update(range(k, k + window))
        result.append((doc_id, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return result


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(1)
    some = lambda n, of=5000: [f"w{rng.randrange(of)}é" for _ in range(n)]
    shared = [some(n) for n in (10, 12, 13, 30, 80)]
    rows: list[tuple] = [(0, None), (1, ""), (2, " \n\t"), (3, "short text"), (None, " ".join(shared[4]))]
    for doc_id in range(4, 120):
        parts = some(rng.randrange(0, 40))
        for _ in range(rng.randrange(4)):
            passage = rng.choice(shared)
            cut = rng.randrange(len(passage) // 2)
            parts += passage[cut:cut + rng.randrange(8, 90)] + some(rng.randrange(0, 15))
        rows.append((doc_id, rng.choice([" ", "\n ", " "]).join(parts)))
    rows += [(7, rows[20][1]), rows[30], rows[30], (200, "a " * 40), (201, "a " * 4000), (202, " ".join(some(30, 2))),
             (203, "x y " * 30), (None, rows[40][1]), (-5, rows[50][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("shard", F.lit("own")).repartition(5)
    for shard in (500, 1 << 23):
        got = repeated_passages.remove_repeats(docs, 12, shard_chars=shard).collect()
        key = lambda r: (r[0] is None, r[0] or 0, r[3])
        assert sorted(map(tuple, got), key=key) == sorted(brute_removal(rows, 12), key=key)
    assert repeated_passages.remove_repeats(docs.limit(0)).collect() == []


def test_trie_matches_brute_force(spark):
    rng = random.Random(2)
    turn = lambda: (rng.choice(["user", "assistant", None]), rng.choice(["yes", "no", "é", "", None]))
    stems = [[turn() for _ in range(rng.randrange(1, 14))] for _ in range(6)]
    talks = {c: rng.choice(stems)[:rng.randrange(0, 14)] + [turn() for _ in range(rng.choice([0, 0, 1, 6]))]
             for c in range(-3, 90)}
    for c in range(90, 100):
        talks[c] = stems[0]
    rows = [(c, None if k == 0 else k, r, t) for c, ts in talks.items() for k, (r, t) in enumerate(ts)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "no conversation")],
                                  "conv_id long, turn int, role string, text string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    got = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.digested_trie(turns, ids).collect()}

    clean = {c: tuple((r or "", t or "") for r, t in ts) for c, ts in talks.items()}
    members = defaultdict(list)
    for c in sorted(clean):
        for d in range(len(clean[c]) + 1):
            members[clean[c][:d]].append(c)
    assert len(got) == len(members)
    for node, own in members.items():
        below = [m for m in members if m[:len(node)] == node]
        leaf = lambda m: not any(o[:len(m)] == m and len(o) == len(m) + 1 for o in members)
        ends = ",".join(str(c) for c in own if len(clean[c]) == len(node))
        assert got[own[0], len(node)] == (
            members[node[:-1]][0] if node else None, len(own), sum(len(m) == len(node) + 1 for m in below),
            sum(map(leaf, below)), sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m),
            hashlib.sha256(ends.encode()).hexdigest())
    assert prefix_trie.digested_trie(turns.limit(0)).collect() == []


def test_stretches_cover_both_token_lists():
    rng = random.Random(3)
    for _ in range(300):
        size = rng.randrange(1, 60)
        shared = sorted(rng.sample(range(size), rng.randrange(size)))
        a, b = (sorted({*shared, size, *rng.sample(range(size), rng.randrange(size) // 4)}) for _ in range(2))
        cuts = []
        i = j = 0
        for start, end, other, other_end in token_alignment.align(a, b):
            assert (start, other) == (i, j)
            i, j = end, other_end
            one_to_one = a[start:end] == b[other:other_end]
            cuts += a[start:end] if one_to_one else [a[end - 1]]
            assert a[end - 1] == b[other_end - 1]
        assert (i, j) == (len(a), len(b)) and cuts == sorted(set(a) & set(b))


def test_texts_aligned_together_equal_each_alone():
    run = token_alignment.aligner(load_ranks(), token_alignment.load_pieces())
    texts = ["Hello world, tokenizers differ.", None, "", "▁ changes its bytes", "12345 67.89", "🙂 漢字", "word " * 300, None]
    plain = lambda columns: [(*map(int, row[:3]), row[3], list(row[4])) for row in zip(*columns)]
    together = plain(run(texts))
    assert together == [row for text in texts for row in plain(run([text]))]
    assert [row[0] > 0 for row in together] == [True, False, False, False, True, True, True, False]


def test_documents_are_aligned_a_few_at_once(spark, tmp_path, monkeypatch):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, sizes = spark.conf.get(name), []

    def noted(*args, rate=token_alignment.rate_links):
        rated = rate(*args)
        count = lambda batches: (pa.RecordBatch.from_pydict({"n": [b.num_rows]}) for b in batches)
        sizes.extend(r.n for r in rated.coalesce(1).mapInArrow(count, "n long").collect())
        return rated

    monkeypatch.setattr(token_alignment, "rate_links", noted)
    spark.range(1500).selectExpr("id AS doc_id", "concat('word ', id) AS text").write.parquet(
        str(tmp_path / "documents.parquet"))
    out = token_alignment.aligned_documents_job(spark, str(tmp_path))
    assert out.count() == sum(sizes) == 1500 and max(sizes) <= token_alignment.DOCUMENTS_AT_ONCE
    assert spark.conf.get(name) == before


def test_alignment_matches_brute_force(spark):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    decoder = {token: raw for raw, token in load_ranks().items()}
    texts = [None, "", "Hello world, tokenizers differ.", "<|endoftext|> and <s> are text", "Größe  über   alles\n\n\tx",
             "🙂 emoji 漢字 text", "▁ changes its bytes", "word " * 3000, "Hello world", "Hello world", "12345 67.89"]

    expected, seen = [], Counter()
    for text in texts:
        groups, links = [], []
        if text and "▁" not in text:
            a = first.encode(" " + text, add_special_tokens=False).ids
            b = second.encode(text)
            spans = []
            for ids, raw in ((a, [decoder[k] for k in a]),
                             (b, [bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k)
                                  else second.id_to_piece(k).replace("▁", " ").encode() for k in b])):
                assert b"".join(raw) == (" " + text).encode()
                ends = np.cumsum([len(t) for t in raw]).tolist()
                spans.append(list(zip(ids, [0] + ends, ends)))
            j = 0
            for x, s, e in spans[0]:
                while spans[1][j][2] <= s:
                    j += 1
                k = j
                while k < len(b) and spans[1][k][1] < e:
                    links.append((x, spans[1][k][0]))
                    k += 1
            cuts = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
            sides = [defaultdict(list), defaultdict(list)]
            for side, tokens in zip(sides, spans):
                for k, _, e in tokens:
                    side[np.searchsorted(cuts, e)].append(str(k))
            groups = [f"{','.join(sides[0][g])}|{','.join(sides[1][g])}" for g in range(len(cuts))]
            expected.append((len(a), len(b), groups, links))
        else:
            expected.append((0, 0, groups, links))
        seen.update(set(links))
    highest = {}
    for (x, _), n in seen.items():
        highest[x] = max(n, highest.get(x, 0))

    docs = spark.createDataFrame(list(enumerate(texts)), "row long, text string").repartition(3)
    aligned = token_alignment.align_documents(docs).cache()
    counts = token_alignment.count_links(aligned)
    for sent in (0, 3, 1 << 20):
        rated = {r.row: r for r in token_alignment.rate_links(aligned, counts, sent).collect()}
        for k, (n_a, n_b, groups, links) in enumerate(expected):
            r = rated[k]
            assert (r.n_a, r.n_b, r.n_groups, r.groups) == (n_a, n_b, len(groups), ";".join(groups))
            assert r.n_best == sum(seen[link] == highest[link[0]] for link in links)
            assert r.count_sum == sum(seen[link] for link in links)
    nothing = token_alignment.align_documents(docs.limit(0))
    assert token_alignment.rate_links(nothing, token_alignment.count_links(nothing)).collect() == []
