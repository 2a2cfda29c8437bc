"""Token counts that follow edits without encoding whole documents again.

A document is cut into segments at places where the tokenizer's pre-tokens
always end: a single space between two other characters. Token counts of
segments therefore add up to the count of the text. A segment tree holds the
characters and tokens of each segment and of every span above it. An edit
finds its segments by character position on the way down, encodes only them
(and a neighbour, if the edit broke the boundary between them), and updates
the sums on the way up.
"""

from __future__ import annotations

import base64
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.frames import add_columns, column

#: The split pattern of the byte-pair vocabularies: contractions, letters, numbers, signs, space.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a segment ends at the next safe place.
SEGMENT = 512


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Byte-pair ranks from a rank file; by default the 50k byte vocabulary in TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def counter(ranks: dict[bytes, int]):
    """A function from text to its number of tokens."""
    import tiktoken
    encode = tiktoken.Encoding("counts", pat_str=PRE_TOKENS, mergeable_ranks=ranks,
                               special_tokens={}).encode_ordinary
    return lambda text: len(encode(text)) if text else 0


def splits_safely(text: str, at: int) -> bool:
    """Whether every pre-token ends at ``at``, whatever the rest of the text is."""
    return (0 < at < len(text) - 1 and text[at] == " " and not text[at - 1].isspace()
            and not text[at + 1].isspace())


def cut(text: str) -> list[str]:
    segments, start = [], 0
    while start < len(text):
        end = start + SEGMENT
        while end < len(text) and not splits_safely(text, end):
            end = text.find(" ", end + 1)
            if end < 0:
                end = len(text)
        segments.append(text[start:end])
        start = end
    return segments


class TokenTree:
    """Segments of a text with sums of their characters and tokens in a binary tree."""

    def __init__(self, text: str, count):
        self.count = count
        self.encoded = 0
        self.build(cut(text))

    def build(self, segments: list[str], tokens: list[int] | None = None) -> None:
        self.width = 1
        while self.width < len(segments):
            self.width *= 2
        self.segments = segments + [""] * (self.width - len(segments))
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for k, segment in enumerate(segments):
            self.chars[self.width + k] = len(segment)
            self.tokens[self.width + k] = tokens[k] if tokens else self.encode(segment)
        for k in range(self.width - 1, 0, -1):
            self.add_up(k)

    def encode(self, segment: str) -> int:
        self.encoded += len(segment)
        return self.count(segment)

    def add_up(self, k: int) -> None:
        self.chars[k] = self.chars[2 * k] + self.chars[2 * k + 1]
        self.tokens[k] = self.tokens[2 * k] + self.tokens[2 * k + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def find(self, at: int) -> tuple[int, int]:
        """The segment that holds character ``at``, and the characters before the segment."""
        k, before = 1, 0
        while k < self.width:
            k *= 2
            if at >= before + self.chars[k] and self.chars[k + 1]:
                before += self.chars[k]
                k += 1
        return k - self.width, before

    def set(self, k: int, segment: str) -> None:
        self.segments[k] = segment
        at = self.width + k
        self.chars[at], self.tokens[at] = len(segment), self.encode(segment)
        while at > 1:
            at //= 2
            self.add_up(at)

    def step(self, k: int, by: int) -> int | None:
        """The next segment with text before or after ``k``."""
        k += by
        while 0 <= k < self.width and not self.segments[k]:
            k += by
        return k if 0 <= k < self.width else None

    def edit(self, start: int, length: int, new: str) -> None:
        """Replace ``length`` characters from ``start``; both are cut to the text."""
        start = min(max(start, 0), self.chars[1])
        end = min(start + max(length, 0), self.chars[1])
        first, before = self.find(start)
        last = first if end == start else self.find(end - 1)[0]
        region = "".join(self.segments[first:last + 1])
        region = region[:start - before] + new + region[end - before:]
        while (left := self.step(first, -1)) is not None and not (
                region and splits_safely(self.segments[left][-1] + region[:2], 1)):
            first, region = left, self.segments[left] + region
        while (right := self.step(last, 1)) is not None and not (
                region and splits_safely(region[-1] + self.segments[right][:2], 1)):
            last, region = right, region + self.segments[right]
        for k in range(first + 1, last + 1):
            if self.segments[k]:
                self.set(k, "")
        if len(region) <= 4 * SEGMENT:
            self.set(first, region)
            return
        parts = cut(region)
        kept = [(s, t) for s, t in zip(self.segments, self.tokens[self.width:])]
        fresh = [(s, self.encode(s)) for s in parts]
        rows = [r for r in kept[:first] + fresh + kept[last + 1:] if r[0]]
        self.build([s for s, _ in rows], [t for _, t in rows])


def count_edited(docs: DataFrame, edits: DataFrame, ranks: dict[bytes, int], text: str = "text",
                 key: str = "doc_id") -> DataFrame:
    """Token counts of each document before and after its edits.

    ``edits`` has ``doc_id``, ``step`` (their order), ``start``, ``length`` and
    ``replacement``; positions are characters of the text as left by earlier
    edits. The result has the id, ``n_tokens``, ``n_tokens_after``,
    ``n_edits`` and ``encoded_chars``, the characters encoded again. A null text
    counts as empty, a null replacement as none, and positions beyond the text
    as its end. Edits of unknown documents change nothing; a repeated document
    gets the edits on each of its rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    listed = (edits.groupBy(F.col("doc_id").alias("__id"))
              .agg(F.array_sort(F.collect_list(F.struct("step", "start", "length", "replacement")))
                   .alias("edits")))
    rows = (docs.select(column(key).alias(key), F.coalesce(column(text), F.lit("")).alias("__text"))
            .join(listed, F.col(key) == F.col("__id"), "left")
            .select(key, F.struct("__text", "edits").alias("work")))

    def prepare():
        count = counter(shared.value)

        def run(values):
            out = []
            for value in values:
                tree = TokenTree(value["__text"], count)
                before, tree.encoded = tree.total, 0
                todo = value["edits"] or []
                for e in todo:
                    tree.edit(e["start"] or 0, e["length"] or 0, e["replacement"] or "")
                out.append((before, tree.total, len(todo), tree.encoded))
            return list(map(list, zip(*out))) if out else [[], [], [], []]
        return run

    return add_columns(rows, "work", "n_tokens long, n_tokens_after long, n_edits int, encoded_chars long",
                       prepare).drop("work")
