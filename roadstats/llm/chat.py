"""Chat formatting by tokens.

The pieces of a turn are encoded on their own, and the marks around them are reserved ids
that no text can produce. The loss mask comes from the pieces' lengths. Control strings that
occur inside a text are escaped, so the printed form can be read back as well.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.batches import bound_batches

#: Marks of the template. Each has a reserved id behind the vocabulary, in this order.
START, BODY, END = "<|turn|>", "<|text|>", "<|end|>"
MARKS = (START, BODY, END)
#: Strings that are escaped inside texts: the template's marks and those of other templates.
CONTROL = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
ESCAPE = "\\"


def _inside_controls(sign: str) -> re.Pattern[str]:
    """The first character of a control string with `sign` behind it, and maybe more escape signs."""
    parts = []
    for first in sorted({c[0] for c in CONTROL}):
        rest = "|".join(re.escape(c[1:]) for c in CONTROL if c[0] == first)
        parts.append(f"{re.escape(first)}{sign}(?={re.escape(ESCAPE)}*(?:{rest}))")
    return re.compile("|".join(parts))


_TO_ESCAPE, _ESCAPED = _inside_controls(""), _inside_controls(re.escape(ESCAPE))

#: How the vocabulary's text was split before its merges were made.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

FORMATTED = "conv_id long, turn_no long, ids array<int>, loss array<boolean>, formatted string"
REPORT = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Break each control string with an escape sign after its first character; one that is
    broken already gets another sign."""
    return _TO_ESCAPE.sub(lambda found: found[0] + ESCAPE, text)


def unescape(text: str) -> str:
    """Undo `escape`."""
    return _ESCAPED.sub(lambda found: found[0][0], text)


@cache
def encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    marks = {mark: len(ranks) + i for i, mark in enumerate(MARKS)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=marks)


def format_turn(role: str, text: str, encoder: tiktoken.Encoding) -> tuple[np.ndarray, np.ndarray, str]:
    """Token ids, loss mask and printed form of one turn; only an assistant's text is learnt."""
    start, body, end = (encoder.encode_single_token(mark) for mark in MARKS)
    role, text = escape(role), escape(text)
    pieces = [[start], encoder.encode_ordinary(role), [body], encoder.encode_ordinary(text), [end]]
    ends = np.cumsum([len(p) for p in pieces])
    steps = np.zeros(ends[-1] + 1, np.int8)
    if role == "assistant":
        steps[ends[2]] += 1
        steps[ends[3]] -= 1
    return np.concatenate(pieces).astype(np.int32), np.cumsum(steps[:-1]) > 0, f"{START}{role}{BODY}{text}{END}"


def format_conversations(turns: DataFrame, tokenizers: str) -> DataFrame:
    """One row per turn, in the order of its conversation: ids, loss mask and printed form.

    A conversation's training sequence is its rows' ids one after the other, in the order of
    `turn_no`; rows keep the size of a turn however long a conversation grows. Turns are
    ordered by `turn`, those without one last, ties by role and text. A null role or text is
    empty; rows without a conv_id form one conversation. `tokenizers` is the folder that holds
    the vocabulary file on every machine.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last, number = encoding(tokenizers), object(), 0
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                number = number + 1 if conv == last else 0
                last = conv
                rows.append((conv, number, *format_turn(role, text, encoder)))
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.string())
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "turn_no", "ids", "loss", "formatted"]
            )

    bound_batches(turns.sparkSession)
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = filled.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(work, FORMATTED)


class _Reading:
    """What has been read back of one conversation; holds digests, not texts."""

    def __init__(self, conv: int | None):
        self.conv, self.turns, self.loss_chars, self.chars = conv, 0, 0, 0
        self.all, self.learnt = hashlib.sha256(), hashlib.sha256()

    def add(self, ids: np.ndarray, loss: np.ndarray, formatted: str, encoder: tiktoken.Encoding) -> None:
        body = int(np.flatnonzero(ids == encoder.encode_single_token(BODY))[0])
        role, text = (unescape(encoder.decode(part.tolist())) for part in (ids[1:body], ids[body + 1 : -1]))
        learnt = unescape(encoder.decode(ids[loss].tolist()))
        self.turns += 1
        self.all.update(f"{role}\n{text}\n".encode())
        self.learnt.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv, self.turns, self.all.hexdigest(), self.loss_chars, self.learnt.hexdigest(), self.chars


def read_back(formatted: DataFrame, tokenizers: str) -> DataFrame:
    """One row per conversation with digests of what its token ids decode to.

    `formatted` comes from `format_conversations` without a shuffle in between, so that the
    turns of a conversation follow one another.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, reading = encoding(tokenizers), None
        names = REPORT.replace(",", "").split()[::2]

        def out(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in rows], schema)

        schema = pa.schema([(n, pa.string() if n.endswith("sha256") else pa.int64()) for n in names])
        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                conv = batch["conv_id"][i].as_py()
                if reading is None or conv != reading.conv:
                    done += [reading.row()] if reading else []
                    reading = _Reading(conv)
                ids, loss = (batch[c][i].values.to_numpy(zero_copy_only=False) for c in ("ids", "loss"))
                reading.add(ids, loss, batch["formatted"][i].as_py(), encoder)
            yield out(done)
        yield out([reading.row()] if reading else [])

    return formatted.mapInArrow(work, REPORT)


def conversation_report(turns: DataFrame, tokenizers: str) -> DataFrame:
    """Format every conversation and read it back: turns, digests, lengths."""
    return read_back(format_conversations(turns, tokenizers), tokenizers)
