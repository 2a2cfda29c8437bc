"""Chat formatting with a loss mask aligned by character offsets.

A conversation is rendered as one text: every turn is
``<|im_start|>role<|im_sep|>text<|im_end|>``. The text is encoded once, with
the character offsets of its tokens, and the spans of the assistant's turns
are found among the sorted offsets by binary search. The markers are tokens of
their own, so no token belongs to a marker and a text at once.

Control strings inside roles and texts are escaped: any ``<``, backslashes,
``|`` gets one more backslash, which reading back removes.
"""

from __future__ import annotations

import hashlib
import os
import re
from bisect import bisect_left

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: A conversation longer than this is rendered and encoded in pieces of whole turns.
PIECE = 1 << 20
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.S)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def load_tokenizer(path: str | None = None) -> str:
    """A tokenizer's definition as text; by default the 50k byte vocabulary in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoder(definition: str):
    from tokenizers import AddedToken, Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False)
                                  for t in (START, SEPARATOR, END)])
    return tokenizer


def render(turns: list[tuple[str, str]], learned: str) -> tuple[str, list[tuple[int, int]]]:
    """The formatted text and the spans of the texts of role ``learned``."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{SEPARATOR}", escape(text)
        parts += [head, body, END]
        if role == learned and body:
            spans.append((length + len(head), length + len(head) + len(body)))
        length += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> list[bool]:
    """Which tokens lie within the spans; both lists are in order of the text."""
    mask, starts = [False] * len(offsets), [start for start, _ in offsets]
    for start, end in spans:
        for k in range(bisect_left(starts, start), bisect_left(starts, end)):
            mask[k] = True
    return mask


def format_conversations(rows: DataFrame, tokenizer: str, learned: str = "assistant") -> DataFrame:
    """``conv_id``, ``piece``, ``formatted``, ``tokens``, ``loss`` from ``conv_id, turn, role, text``.

    Turns are in order of ``turn``, then role and text; repeated rows stay
    repeated turns. A null role or text is empty, a null ``conv_id`` a
    conversation of its own. Each task reads its conversations as a stream, so
    only a piece is in memory at a time; most conversations are one piece.
    """
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches):
        encode = encoder(shared.value)

        def piece(conv, number, turns):
            text, spans = render(turns, learned)
            encoded = encode.encode(text, add_special_tokens=False)
            return {"conv_id": conv, "piece": number, "formatted": text, "tokens": encoded.ids,
                    "loss": loss_mask(encoded.offsets, spans)}

        current, number, turns, length, done = None, 0, [], 0, []
        for batch in batches:
            for conv, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if turns and (conv != current or length > PIECE):
                    done.append(piece(current, number, turns))
                    number, turns, length = number + 1, [], 0
                if conv != current:
                    current, number = conv, 0
                turns.append((role, text))
                length += len(text)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        if turns:
            yield pa.RecordBatch.from_pylist([piece(current, number, turns)], schema=schema)

    schema = pa.schema({"conv_id": pa.int64(), "piece": pa.int32(), "formatted": pa.string(),
                        "tokens": pa.list_(pa.int32()), "loss": pa.list_(pa.bool_())})
    ordered = (rows.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                           F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text"))
    return ordered.select("conv_id", "role", "text").mapInArrow(
        run, "conv_id long, piece int, formatted string, tokens array<int>, loss array<boolean>")


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def masked_texts(tokenizer, tokens: list[int], loss: list[bool]) -> list[str]:
    """The text of each run of tokens under the mask."""
    texts, run = [], []
    for token, learned in zip(tokens + [0], loss + [False]):
        if learned:
            run.append(token)
        elif run:
            texts.append(unescape(tokenizer.decode(run, skip_special_tokens=False)))
            run = []
    return texts


def digest_conversations(formatted: DataFrame, tokenizer: str) -> DataFrame:
    """Per conversation, lengths and SHA-256 digests of what the formatted output says.

    ``turns_sha256`` covers role, newline, text, newline of every turn, and
    ``loss_sha256`` the text that the masked tokens stand for.
    """
    shared = formatted.sparkSession.sparkContext.broadcast(tokenizer)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def run(batches):
        decoder = encoder(shared.value)
        state, done = None, []

        def closed():
            conv, n, turns, chars, loss, length = state
            return dict(zip(names, (conv, n, turns.hexdigest(), chars, loss.hexdigest(), length)))

        for batch in batches:
            for row in batch.to_pylist():
                if row["piece"] == 0:
                    if state:
                        done.append(closed())
                    state = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_back(row["formatted"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                for text in masked_texts(decoder, row["tokens"], row["loss"]):
                    state[3] += len(text)
                    state[4].update(text.encode("utf-8", "surrogatepass"))
                state[5] += len(row["formatted"])
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=schema)
                done = []
        if state:
            yield pa.RecordBatch.from_pylist([closed()], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
            .mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                             "loss_sha256 string, formatted_chars long"))
