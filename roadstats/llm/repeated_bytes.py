"""Substring dedup on bytes with suffix arrays.

Anchors first narrow the corpus to passages that may occur more than once, and equal passages
are counted once. The different passages around one anchor go to the same shard. Each shard
sorts its suffixes by Larsson-Sadakane refinement: groups of equal prefixes are sorted by the
rank of what follows them, which doubles the compared length at each step. Neighbours in the
final order whose common prefix, found by Kasai's recurrence, is long enough are repeated
strings. An anchor with very many passages is split over several shards, whose sorted strings
are merged by binary search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.anchors import anchor_table, document_id, is_covered, packed_texts, spans_by_document
from roadstats.llm.columns import free_name
from roadstats.llm.hashing import BYTE_VALUES, prefix_sums, span_hash
from roadstats.session import stored

RUN = 24
#: Passages around one anchor that share a shard, and bytes that are sorted at once.
SHARD_PASSAGES, SHARD_BYTES = 1024, 500_000
#: Ranges of the string order in which the shards of a split anchor are merged.
MERGE_RANGES = 1024

SPANS = "doc long, text_hash long, start int, n int"
SORTED = SPANS + ", merge int, strings binary"
_SORTED = ["doc", "text_hash", "start", "n", "merge", "strings"]
#: A string of a split anchor: its hash, its place, and whether its copy is known already.
STRING = np.dtype([("string", "<u8"), ("doc", "<i8"), ("text_hash", "<i8"), ("start", "<i4"), ("known", "<i4")])


def _byte_values(text: bytes) -> np.ndarray:
    return BYTE_VALUES[np.frombuffer(text, np.uint8)]


def _eight_bytes(data: np.ndarray, past: int) -> np.ndarray:
    """The eight bytes from each place on as one number; zeros follow for `past` more places."""
    padded = np.concatenate([data, np.zeros(past + 8, np.uint8)]).astype(np.uint64)
    n = len(data) + past
    key = padded[:n]
    for i in range(1, 8):
        key = (key << np.uint64(8)) | padded[i : n + i]
    return key


def suffix_array(data: np.ndarray, length: int) -> np.ndarray:
    """Places in the order of their suffixes, compared by `length` bytes at least."""
    n = len(data)
    key = _eight_bytes(data, 0)
    rank = np.full(n + 2 * length, -1, np.int64)  # past the end comes rank -1
    order = np.argsort(key)
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    live = order[~(new & np.append(new[1:], True))]
    depth = 8
    while depth < length and len(live):
        pair = (rank[live] << 32) | (rank[live + depth] + 1)
        by_pair = np.argsort(pair)
        live, pair = live[by_pair], pair[by_pair]
        group = pair >> 32
        new_group = np.append(True, group[1:] != group[:-1])
        new = np.append(True, pair[1:] != pair[:-1])
        at = np.arange(len(live))
        inside = at - np.maximum.accumulate(np.where(new_group, at, 0))
        rank[live] = group + np.maximum.accumulate(np.where(new, at, 0)) - (at - inside)
        live = live[~(new & np.append(new[1:], True))]
        depth *= 2
    # A rank is the position of its group's first suffix; those still equal follow it in the order
    # of their places, so that most of them move on together with their neighbours.
    rank = rank[:n]
    live = np.sort((rank[live] << 32) | live) & 0xFFFFFFFF
    at = np.arange(len(live))
    rank[live] += at - np.maximum.accumulate(np.where(np.diff(rank[live], prepend=-1) != 0, at, 0))
    order[rank] = np.arange(n)
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in `order`, the bytes it shares with the one before it, at most `length`.

    Kasai's recurrence: if two neighbours share h bytes, the suffixes one byte on share h - 1.
    Places whose neighbours move on together thus form a run, and bytes past a run's end are
    compared once for all of it.
    """
    n = len(order)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    last = np.append((before[1:] != before[:-1] + 1) | (before[:-1] < 0), True)
    ends = np.flatnonzero(last)
    # Where a run's last byte differs already, nothing follows.
    differs = (before < 0) | (data != data[before])
    shared = np.zeros(len(ends), np.int64)
    words = _eight_bytes(data, 2 * length)
    live = np.flatnonzero(~differs[ends])
    for step in range(0, length, 8):
        differ = words[ends[live] + 1 + step] ^ words[before[ends[live]] + 1 + step]
        shared[live] += 8 - np.searchsorted(np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64), differ, side="right")
        live = live[differ == 0]
    # From each place on, the first one in its run whose byte differs from its neighbour's.
    stop = np.minimum.accumulate(np.where(differs | last, at, n)[::-1])[::-1]
    run = np.cumsum(last) - last
    prefix = np.where(differs[stop], stop - at, stop - at + 1 + shared[run])
    return np.minimum(prefix, length)[order]


def string_classes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """A number for the string of `length` bytes at each start; equal strings, and only
    they, have equal numbers."""
    order = suffix_array(data, length)
    classes = np.empty(len(data), np.int64)
    classes[order] = np.cumsum(common_prefixes(data, order, length) < length) - 1
    return classes[starts]


def _runs(doc: np.ndarray, text_hash: np.ndarray, start: np.ndarray) -> list[np.ndarray]:
    """Places as runs of consecutive starts."""
    order = np.lexsort((start, text_hash, doc))
    doc, text_hash, start = doc[order], text_hash[order], start[order]
    new = np.append(True, (np.diff(start) != 1) | (np.diff(doc) != 0) | (np.diff(text_hash) != 0)) if len(doc) else np.zeros(0, bool)
    firsts = np.flatnonzero(new)
    sizes = np.diff(np.append(firsts, len(doc)))
    return [doc[firsts], text_hash[firsts], start[firsts].astype(np.int32), sizes.astype(np.int32)]


def _sort_shard(passages: list[dict], length: int, keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Repeated strings of one shard as spans, and the strings of split anchors by range."""
    # Passages of a document share no starts, so this puts all strings in order of their places.
    passages = sorted(passages, key=lambda p: (p["doc"], p["text_hash"], p["start"]))
    data = np.frombuffer(b"".join(p["text"] for p in passages), np.uint8)
    n = np.array([p["n"] for p in passages])
    offsets = np.cumsum([0] + [len(p["text"]) for p in passages[:-1]])
    owner = np.repeat(np.arange(len(passages)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    at = offsets[owner] + inside
    classes = string_classes(data, at, length)
    doc, text_hash, start = (np.array([p[c] for p in passages], np.int64)[owner] for c in ("doc", "text_hash", "start"))
    start = start + inside
    places = np.arange(len(classes))
    firsts = np.empty(classes.max() + 1, np.int64)
    firsts[classes[::-1]] = places[::-1]  # the last one assigned stays, which is the first place
    first = firsts[classes] == places
    if keep_first:
        repeated, found = np.zeros(len(classes), bool), ~first
    else:
        known = np.array([p["copies"] > 1 for p in passages])[owner]
        repeated = np.bincount(classes, weights=1 + known)[classes] > 1
        found = repeated & ~known
    columns = _runs(doc[found], text_hash[found], start[found])
    none = [pa.nulls(len(columns[0]), t) for t in (pa.int32(), pa.binary())]
    yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *none], _SORTED)

    own = np.flatnonzero(np.array([p["parts"] > 1 for p in passages])[owner] & first)
    if len(own):
        strings = np.empty(len(own), STRING)
        strings["string"] = span_hash(prefix_sums(BYTE_VALUES[data]), at[own], at[own] + length)
        strings["doc"], strings["text_hash"], strings["start"], strings["known"] = doc[own], text_hash[own], start[own], repeated[own]
        strings.sort(order="string")
        ranges = (strings["string"] >> np.uint64(54)).astype(np.int32)
        cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        parts = [x.tobytes() for x in np.split(strings, cuts[1:])]
        none = [pa.nulls(len(parts), t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32())]
        yield pa.RecordBatch.from_arrays([*none, pa.array(ranges[cuts]), pa.array(parts, pa.binary())], _SORTED)


def _merge(batches: Iterator[pa.RecordBatch], keep_first: bool) -> Iterator[pa.RecordBatch]:
    """Look up each shard's strings in those of the other shards of the same range."""

    def rows() -> Iterator[tuple[int, bytes]]:
        for batch in batches:
            yield from zip(batch["merge"].to_pylist(), batch["strings"].to_pylist(), strict=True)

    for _, lists in groupby(rows(), key=lambda r: r[0]):
        own = [np.frombuffer(strings, STRING) for _, strings in lists]
        merged = np.concatenate(own)
        merged = merged[np.lexsort([merged[c] for c in ("start", "text_hash", "doc", "string")])]
        strings = np.ascontiguousarray(merged["string"])
        found = []
        for x in own:
            at = np.searchsorted(strings, x["string"], "left")
            if keep_first:
                found.append(x[merged[at] != x])
            else:
                found.append(x[(np.searchsorted(strings, x["string"], "right") - at > 1) & (x["known"] == 0)])
        hits = np.concatenate(found)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _runs(hits["doc"], hits["text_hash"], hits["start"])], ["doc", "text_hash", "start", "n"])


def repeated_spans(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """Strings of `length` bytes that start at more than one place of the corpus, as runs
    (doc, text_hash, start, n) of consecutive starts. With `keep_first`, the first place of each
    string, by doc_id, is not among them."""
    found = anchor_table(docs, _byte_values, length, RUN)
    # Stored before it meets the anchors: Spark then knows its size, and can split the rows of
    # a frequent edge over several tasks.
    place = F.struct("doc", "text_hash", "start", "n")
    goes = place != F.col("first") if keep_first else F.lit(True)
    edges = stored(
        found.groupBy("edge")
        .agg(F.count("*").alias("times"), F.min("context").alias("c1"), F.max("context").alias("c2"), *([F.min(place).alias("first")] if keep_first else []))
        .where("times > 1")
        .withColumn("branches", F.col("c1") != F.col("c2"))
        .drop("times", "c1", "c2")
    )
    repeated = stored(found.join(edges, "edge"))
    straight = repeated.where(~F.col("branches") & goes).select("doc", "text_hash", "start", "n")
    branching = repeated.where("branches").drop("first")
    passages = stored(branching.groupBy("edge", "context").agg(F.count("*").alias("copies"), F.min(place).alias("at")))
    # Written on its own, so that Spark can split the rows of a frequent context.
    several = passages.where("copies > 1").select("edge", "context", F.col("at").alias("first"))
    copied = stored(branching.join(several, ["edge", "context"]).where(goes).select("doc", "text_hash", "start", "n"))

    parts = stored(passages.groupBy("edge").agg(F.ceil(F.count("*") / SHARD_PASSAGES).cast("int").alias("parts")))
    shards = passages.join(parts, "edge").select("edge", "parts", F.pmod("context", "parts").cast("int").alias("part"), "copies", "at.*")
    sorted_strings = stored(_sorted_shards(docs, shards, length, keep_first))
    inside = sorted_strings.where("doc is not null").select("doc", "text_hash", "start", "n")
    ranges = sorted_strings.where("merge is not null").select("merge", "strings").repartition("merge").sortWithinPartitions("merge")
    across = ranges.mapInArrow(lambda batches: _merge(batches, keep_first), SPANS)
    return straight.unionByName(copied).unionByName(inside).unionByName(across)


def _sorted_shards(docs: DataFrame, shards: DataFrame, length: int, keep_first: bool) -> DataFrame:
    columns = ("doc", "text_hash", "start", "n", "edge", "part", "parts", "copies")
    schema = "doc long, text_hash long, start int, n int, edge long, part int, parts int, copies long, text binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for doc, text_hash, packed, passages in zip(*(batch[c].to_pylist() for c in ("doc", "text_hash", "packed", "passages")), strict=True):
                text = unpacker.decompress(packed)
                rows = [p | {"doc": doc, "text_hash": text_hash, "text": text[p["start"] : p["start"] + p["n"] + length - 1]} for p in passages]
                yield pa.RecordBatch.from_pylist(rows, cut_schema)

    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    cut_schema = pa.schema([(name, kinds[kind]) for name, kind in (part.split() for part in schema.split(", "))])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[dict]:
            for batch in batches:
                yield from batch.to_pylist()

        waiting, size = [], 0
        for _, group in groupby(rows(), key=lambda p: (p["edge"], p["part"])):
            own = list(group)
            waiting += own
            size += sum(len(p["text"]) for p in own)
            if size >= SHARD_BYTES:
                yield from _sort_shard(waiting, length, keep_first)
                waiting, size = [], 0
        if waiting:
            yield from _sort_shard(waiting, length, keep_first)

    wanted = shards.groupBy("doc", "text_hash").agg(F.collect_list(F.struct(*columns[2:])).alias("passages"))
    passages = packed_texts(docs).drop("doc_id").join(wanted, ["doc", "text_hash"]).dropDuplicates(["doc", "text_hash"])
    pieces = passages.select("doc", "text_hash", "packed", "passages").mapInArrow(cut, schema)
    return pieces.repartition("edge", "part").sortWithinPartitions("edge", "part").mapInArrow(sort, SORTED)


def without_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per row of `docs`: doc_id, text_hash, n_bytes, n_removed, n_spans, kept_sha256,
    kept_text.

    A byte of a UTF-8 text goes when it lies in a string of `length` bytes that also starts
    anywhere else, in the same document or another one; every copy goes. Strings are judged
    on the input. `kept_text` leaves out characters of which only a part is kept. A null text
    is empty. Rows that repeat a document are copies of each other.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, spans in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                text = unpacker.decompress(packed) if packed else b""
                gone = is_covered(spans, length, len(text))
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text
                count = int((np.diff(gone.astype(np.int8), prepend=0) > 0).sum())
                rows.append((len(text), int(gone.sum()), count, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = (*[pa.int64()] * 3, pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_hash"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "text_hash", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"],
            )

    spans = stored(spans_by_document(repeated_spans(docs, length)))
    return packed_texts(docs).join(spans, ["doc", "text_hash"], "left").mapInArrow(
        work, "doc_id long, text_hash long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string"
    )


def cut_repeats(docs: DataFrame, length: int = 400, keep_first: bool = False) -> DataFrame:
    """`docs`, all columns and rows as they are, with the repeated strings cut from `text`
    and `n_chars` brought up to date where there is such a column. A null text stays null.

    With `keep_first`, each string stays where it occurs first: in the document with the
    smallest doc_id, a missing one before all others. Rows that repeat a document are then one
    place, so they keep the same text.
    """

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept = []
        for text, own in zip(texts.to_pylist(), spans.to_pylist(), strict=True):
            if text is not None and own:
                data = np.frombuffer(text, np.uint8)
                text = data[~is_covered(own, length, len(data))].tobytes()
            kept.append(None if text is None else text.decode(errors="ignore"))
        return pa.array(kept, pa.string())

    doc, text_hash, cuts = (free_name(docs, name) for name in ("cut_doc", "cut_hash", "cuts"))
    spans = spans_by_document(repeated_spans(docs.select("doc_id", "text"), length, keep_first))
    spans = stored(spans.select(F.col("doc").alias(doc), F.col("text_hash").alias(text_hash), F.col("spans").alias(cuts)))
    joined = docs.join(spans, (document_id() == F.col(doc)) & (F.xxhash64("text") == F.col(text_hash)), "left")
    done = joined.withColumn("text", cut(F.col("text").cast("binary"), F.col(cuts)))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done.select(*docs.columns)
