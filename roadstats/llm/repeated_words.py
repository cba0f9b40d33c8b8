"""Substring dedup on words with a compacted De Bruijn graph.

Runs of words at anchors are the edges of a sampled De Bruijn graph. Where all occurrences of
an edge read on in the same way, the graph does not branch there: the edge stands for its
whole passage, and passages that touch are compacted into one span. Where it branches, the
single windows of 50 words are looked up at their source coordinates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.anchors import anchor_table, is_covered, packed_texts, spans_by_document
from roadstats.llm.hashing import window_hashes, word_hashes
from roadstats.session import stored

RUN = 10


def later_spans(docs: DataFrame, length: int = 50) -> DataFrame:
    """Windows of `length` words that also start in a document with a smaller doc_id, as runs
    (doc, text_hash, start, n) of consecutive windows."""
    found = anchor_table(docs, word_hashes, length, RUN)
    # Summaries are stored before they meet the rows they sum up: Spark then knows their size,
    # and can split the rows of a frequent key over several tasks.
    edges = stored(
        found.groupBy("edge")
        .agg(F.min("doc").alias("first"), F.max("doc").alias("last"), F.min("context").alias("c1"), F.max("context").alias("c2"))
        .where("first < last")
        .select("edge", "first", (F.col("c1") != F.col("c2")).alias("branches"))
    )
    repeated = stored(found.join(edges, "edge"))
    straight = repeated.where("not branches and doc > first").select("doc", "text_hash", "start", "n")
    branching = repeated.where("branches").drop("first")
    contexts = stored(branching.groupBy("context").agg(F.min("doc").alias("first")))
    placed = stored(branching.join(contexts, "context").select("doc", "text_hash", "start", "n", "first"))
    whole = placed.where("doc > first").select("doc", "text_hash", "start", "n")
    # One document per passage is left, whose windows may lie in other passages as well.
    windows = stored(_windows(docs, placed.where("doc = first"), length))
    firsts = stored(windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").select("window", "first"))
    single = windows.join(firsts, "window").where("doc > first").select("doc", "text_hash", "start", F.lit(1).alias("n"))
    return straight.unionByName(whole).unionByName(single)


def _windows(docs: DataFrame, spans: DataFrame, length: int) -> DataFrame:
    """The hash of every window in the spans, with its place."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            parts = []
            for doc, text_hash, packed, spans in zip(*(batch[c].to_pylist() for c in ("doc", "text_hash", "packed", "spans")), strict=True):
                hashes = window_hashes(word_hashes(unpacker.decompress(packed)), length)
                at = np.unique(np.concatenate([np.arange(s["start"], s["start"] + s["n"]) for s in spans]))
                parts.append((hashes[at].view(np.int64), np.full(len(at), doc), np.full(len(at), text_hash), at.astype(np.int32)))
            if parts:
                columns = [pa.array(np.concatenate(c)) for c in zip(*parts, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["window", "doc", "text_hash", "start"])

    wanted = packed_texts(docs).drop("doc_id").join(spans_by_document(spans), ["doc", "text_hash"])
    return wanted.mapInArrow(work, "window long, doc long, text_hash long, start int")


def without_later_copies(docs: DataFrame, length: int = 50) -> DataFrame:
    """One row per row of `docs`: doc_id, n_words, n_removed, kept_sha256, kept_text.

    A word goes when it lies in a run of `length` words that also starts in a document with a
    smaller doc_id; a missing doc_id comes before all others. Runs are judged on the input.
    The kept words are joined by one space. A null text has no words.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, spans in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                words = unpacker.decompress(packed).split() if packed else []
                gone = is_covered(spans, length, len(words))
                kept = b" ".join(w for w, g in zip(words, gone.tolist(), strict=True) if not g) if spans else b" ".join(words)
                rows.append((len(words), int(gone.sum()), hashlib.sha256(kept).hexdigest(), kept.decode()))
            columns = list(zip(*rows, strict=True)) or [()] * 4
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"],
            )

    spans = stored(spans_by_document(later_spans(docs, length)))
    return packed_texts(docs).join(spans, ["doc", "text_hash"], "left").mapInArrow(
        work, "doc_id long, n_words long, n_removed long, kept_sha256 string, kept_text string"
    )
