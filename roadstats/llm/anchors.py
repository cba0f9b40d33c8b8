"""Anchors: a sample of places that equal passages have in common.

A document is a sequence of values (word hashes, or bytes). Of all runs of `run` values that
start in a window, the window's anchor is the one with the smallest hash, so two equal
windows always have equal anchors at the same offset. Each anchor stands for the windows that
chose it, and about two in (length - run) places are anchors. Passages that occur more than
once are found by joining anchors instead of all windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.batches import bound_batches
from roadstats.llm.hashing import prefix_sums, span_hash
from roadstats.session import stored

ANCHORS = "doc long, text_hash long, start int, n int, edge long, context long"
#: Low bits of a sort key that hold the place, so that the first of equal hashes is chosen.
_PLACE = np.uint64((1 << 31) - 1)
#: Documents without an id come before all others.
NO_ID = -(1 << 63)


def document_id() -> Column:
    return F.coalesce(F.col("doc_id"), F.lit(NO_ID)).cast("long")


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values, by their start."""
    n = len(x) - width + 1
    padded = np.full(-(-len(x) // width) * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(values: np.ndarray, length: int, run: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, hash of the anchor, and hash of all that the windows
    cover, for each anchor of a sequence with windows of `length` values."""
    windows = len(values) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, t) for t in (np.int32, np.int32, np.int64, np.int64))
    sums = prefix_sums(values)
    starts = np.arange(len(values) - run + 1)
    hashes = span_hash(sums, starts, starts + run)
    chosen = (sliding_min((hashes & ~_PLACE) | starts.astype(np.uint64), length - run + 1) & _PLACE).astype(np.int64)
    firsts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    ends = np.append(firsts[1:], windows)
    context = span_hash(sums, firsts, ends + length - 1)
    return firsts.astype(np.int32), (ends - firsts).astype(np.int32), hashes[chosen[firsts]].view(np.int64), context.view(np.int64)


def anchor_table(docs: DataFrame, values: Callable[[bytes], np.ndarray], length: int, run: int) -> DataFrame:
    """The anchors of all documents, stored. `edge` is the anchor's hash and `context` that of
    the passage made of its windows."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [anchors(values(text.as_py() or b""), length, run) for text in batch["text"]]
            times = [len(f[0]) for f in found]
            if not found:
                continue
            ids = [pa.array(np.repeat(batch[c].to_numpy(zero_copy_only=False), times)) for c in ("doc", "text_hash")]
            columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([*ids, *columns], ["doc", "text_hash", "start", "n", "edge", "context"])

    bound_batches(docs.sparkSession)
    texts = docs.select(document_id().alias("doc"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    return stored(texts.mapInArrow(work, ANCHORS))


def spans_by_document(spans: DataFrame) -> DataFrame:
    """All runs of windows (start, n) of a document in one row, at most its anchors' number."""
    return spans.distinct().groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def is_covered(spans: list[dict] | None, length: int, size: int) -> np.ndarray:
    """Which of a document's values lie in a window that starts in one of the spans."""
    steps = np.zeros(size + 1, np.int32)
    if spans:
        starts = np.array([s["start"] for s in spans])
        ends = starts + np.array([s["n"] for s in spans]) + length - 1
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
    return np.cumsum(steps[:-1]) > 0


def packed_texts(docs: DataFrame) -> DataFrame:
    """Documents with compressed texts, for joins that move all texts; null stays null."""

    @F.arrow_udf("binary")
    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor(level=1)
        return pa.array([None if t is None else packer.compress(t) for t in texts.to_pylist()], pa.binary())

    bound_batches(docs.sparkSession)
    return docs.select("doc_id", document_id().alias("doc"), F.xxhash64("text").alias("text_hash"), pack(F.col("text").cast("binary")).alias("packed"))
