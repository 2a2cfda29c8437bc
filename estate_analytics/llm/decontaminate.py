"""Finding benchmark passages in documents, also with small edits.

Items are cut into short pieces. An edit changes one piece at most, so a passage
within the edits allowed still holds a known number of its item's pieces with one
edit at most, all shifted by about the same distance. Such a piece has one half as
it is, and next to it some letters of the other half. Only places of a document
with that many pieces are compared with the whole item by exact edit distance, and
no passage within the limit is missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estate_analytics.llm.frames import add_columns, read

#: Characters of a piece. Its halves have five.
PIECE = 10
#: What one edit leaves of a piece's other half, next to its unchanged first or second half: where characters begin,
#: counted from the unchanged half, how many they are, and by how much they may be shifted.
BESIDE = [[(5, 2, (0,)), (7, 3, (-1, 0, 1))], [(-2, 2, (0,)), (-5, 3, (-1, 0, 1))]]
#: Items with fewer characters have to occur as they are.
SHORTEST = 40
#: Edits allowed, as a share of an item's length.
MAX_EDITS = 0.15
#: Items are held by every task, so there is a limit to their text.
MAX_ITEM_CHARS = 50_000_000


def normalize(text: str | None) -> str:
    """Lower case, with white space of any kind and length as one space."""
    return " ".join((text or "").lower().split())


def match_end(item: str, text: str, most: int) -> tuple[int, int] | None:
    """The least edit distance of ``item`` to any part of ``text``, and where that part ends.

    None if it is above ``most``. Columns of the distance table are kept as
    bits of two integers, one for steps up and one for steps down.
    """
    places: dict[str, int] = {}
    for k, letter in enumerate(item):
        places[letter] = places.get(letter, 0) | 1 << k
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance, best = full, 0, len(item), None
    for k, letter in enumerate(text):
        same = places.get(letter, 0)
        vertical = same | down
        same = ((same & up) + up) ^ up | same
        rise, fall = down | ~(same | up) & full, up & same
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1, fall << 1
        up, down = (fall | ~(vertical | rise)) & full, rise & vertical & full
        if distance <= most and (best is None or distance < best[0]):
            best = distance, k + 1
    return best


class Runs:
    """Numbers for the runs of 2, 3 and 5 characters at every position of the joined texts."""

    def __init__(self, texts: list[str]):
        joined = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        self.begins = np.cumsum([0] + [len(t) for t in texts])
        self.two = joined[:-1] << np.uint64(21) | joined[1:]
        self.three = self.two[:-1] << np.uint64(21) | joined[2:]
        self.halves = self.three[:-2] * np.uint64(0x9E3779B97F4A7C15)
        self.halves += self.two[3:]
        self.halves *= np.uint64(0x9E3779B97F4A7C15)

    def beside(self, at: np.ndarray, place: int, size: int, shift: int = 0) -> np.ndarray:
        """Hashes of the halves at the positions ``at``, each with ``size`` characters at ``place`` from there."""
        codes = (self.two if size == 2 else self.three).take(at + (place + shift), mode="clip")
        codes += self.halves[at]
        codes *= np.uint64(0xC2B2AE3D27D4EB4F + 2 * place)
        return codes


def slots(codes: np.ndarray) -> np.ndarray:
    """The first 20 bits of hashes."""
    return (codes >> np.uint64(44)).view(np.int64)


class Finder:
    """Pieces of the items, and the search for them in documents."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.whole = [k for k, (_, text) in enumerate(items) if len(text) < SHORTEST]
        lengths = np.array([len(text) for _, text in items], np.int64)
        self.longest = int(lengths.max(initial=0))
        self.most = (MAX_EDITS * lengths).astype(np.int64)
        # Every other piece takes two edits.
        self.least = lengths // PIECE - self.most // 2
        runs = Runs([text for _, text in items])
        pieces = np.where(lengths < SHORTEST, 0, lengths // PIECE)
        item = np.repeat(np.arange(len(items)), pieces)
        offset = PIECE * (np.arange(len(item)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        self.quick_halves, self.quick = np.zeros((2, 1 << 20), bool), np.zeros(1 << 20, bool)
        codes, offsets = [], []
        for half, beside in enumerate(BESIDE):
            at = runs.begins[item] + offset + half * PIECE // 2
            self.quick_halves[half, slots(runs.halves[at])] = True
            for place, size, _ in beside:
                codes.append(runs.beside(at, place, size))
                offsets.append(offset + half * PIECE // 2)
        codes = np.concatenate(codes)
        order = np.argsort(codes, kind="stable")
        self.item, self.offset = np.tile(item, len(offsets))[order], np.concatenate(offsets)[order]
        self.codes, self.first, self.times = np.unique(codes[order], return_index=True, return_counts=True)
        self.quick[slots(self.codes)] = True

    def pieces(self, texts: list[str]) -> tuple[np.ndarray, ...]:
        """Pieces with one edit at most: text, item, offset in the item, and where the item would begin in the text.

        A piece may be listed several times, and a few have more edits.
        """
        runs = Runs(texts)
        slot, near, codes = slots(runs.halves), [], []
        for quick, beside in zip(self.quick_halves, BESIDE):
            at = np.flatnonzero(quick[slot])
            for place, size, shifts in beside:
                for shift in shifts:
                    code = runs.beside(at, place, size, shift) if len(at) else np.zeros(0, np.uint64)
                    known = np.flatnonzero(self.quick[slots(code)])
                    near.append(at[known])
                    codes.append(code[known])
        near, codes = np.concatenate(near), np.concatenate(codes)
        known = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        same = np.flatnonzero(self.codes[known] == codes)
        near, known = near[same], known[same]
        owner = np.searchsorted(runs.begins, near, side="right") - 1
        times = self.times[known]
        hit = np.arange(times.sum()) + np.repeat(self.first[known] - np.cumsum(times) + times, times)
        offset = self.offset[hit]
        return np.repeat(owner, times), self.item[hit], offset, np.repeat(near - runs.begins[owner], times) - offset

    def places(self, texts: list[str]):
        """Text, item, and the range of positions where the item may begin, for places with enough pieces."""
        owner, item, offset, begin = self.pieces(texts)
        # Pieces of a passage are shifted by as many places as there are edits, at most:
        # they are all in one of the stretches of twice that length that overlap by half. A piece
        # that occurs again in a stretch counts once.
        span = self.longest + max(map(len, texts)) + 2
        stretch = (owner * len(self.items) + item) * span + (begin + self.longest) // (self.most[item] + 1) + 1
        stretch = np.concatenate([stretch, stretch - 1])
        room = self.longest // PIECE + 1
        held = np.sort(stretch * room + np.tile(offset // PIECE, 2))
        held = held[np.diff(held, prepend=-1) > 0]
        stretch, n = np.unique(held // room, return_counts=True)
        group, at = np.divmod(stretch, span)
        owner, item = np.divmod(group, max(1, len(self.items)))
        enough = n >= self.least[item]
        width = self.most[item] + 1
        start = (at - 1) * width - self.longest
        yield from zip(*(x[enough].tolist() for x in (owner, item, start, start + 2 * width)))

    def __call__(self, texts: list[str | None]) -> list[list[dict]]:
        texts = [normalize(t) for t in texts]
        best: list[dict[int, int]] = [{} for _ in texts]
        for owner, k, start, end in self.places(texts):
            if best[owner].get(k) == 0:
                continue
            passage, most = self.items[k][1], int(self.most[k])
            part = texts[owner][max(0, start - most):max(0, end + len(passage) + 2 * most)]
            if passage in part:
                best[owner][k] = 0
            elif (match := match_end(passage, part, most)) and match[0] < best[owner].get(k, most + 1):
                best[owner][k] = match[0]
        for text, found in zip(texts, best):
            found |= {k: 0 for k in self.whole if f" {self.items[k][1]} " in f" {text} "}
        return [[{"item_id": self.items[k][0], "edits": d} for k, d in sorted(found.items())] for found in best]


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``passages``: the ``item_id`` and ``edits`` of each benchmark item found.

    Case and white space are ignored. Items under ``SHORTEST`` characters have to occur
    as they are, between spaces; null and blank ones are not searched for. A
    null text has no passages.
    """
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > MAX_ITEM_CHARS:
        raise ValueError(f"items hold {size} characters; search for at most {MAX_ITEM_CHARS} at a time")
    listed = sorted({(r.item_id, normalize(r.text)) for r in items.select("item_id", "text").collect()
                     if r.item_id is not None and normalize(r.text)})
    shared = docs.sparkSession.sparkContext.broadcast(listed)

    def prepare():
        finder = Finder(shared.value)
        # Few texts at a time keep the arrays in the processor's cache.
        return lambda values: [[found for k in range(0, len(values), 128) for found in finder(values[k:k + 128])]]

    return add_columns(docs, text, "passages array<struct<item_id: long, edits: int>>", prepare)


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each benchmark item in each document that holds it: ``doc_id``, ``item_id``, ``edits``."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return (find_passages(docs, read(spark, data_dir, "benchmark"))
            .select("doc_id", F.inline("passages")))
