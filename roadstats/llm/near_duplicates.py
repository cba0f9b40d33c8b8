"""Near-duplicate documents by min-max hashing.

Under each permutation of the hash space both the smallest and the largest hash of a
document's shingles are kept, so a signature needs half the permutations. Bands of the
signature put documents into buckets; documents that meet in buckets form candidate groups,
and links within a group are confirmed on the full sets.

Large groups are not compared pair by pair. A few members (pivots) are compared with all
others, which joins nearly every group of copies; only what stays apart from the group's
largest part is then compared with the whole group. All work is split into blocks of bounded
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.anchors import packed_texts
from roadstats.llm.batches import bound_batches
from roadstats.llm.bloom import MAX_FILTER_MB, bloom_filter, passes
from roadstats.llm.columns import free_name
from roadstats.llm.components import connected
from roadstats.llm.hashing import mix, shingle_set
from roadstats.session import stored

BANDS = 20
#: Two permutations, each with its minimum and maximum, make a band.
PERMUTATIONS = 2 * BANDS
_FACTORS = mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64))[:, None] | np.uint64(1)
_SHIFTS = mix(np.arange(1001, PERMUTATIONS + 1001, dtype=np.uint64))[:, None]
#: Most pivots of a group, and most shingles in a block or in its pivots, as expected values.
PIVOTS, BLOCK_SHINGLES = 128, 400_000
FILTER_BITS = 10

SIGNED = "doc_id long, text_hash long, n_shingles long, same long, bands array<long>"


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band of the min-max signature of a set that is not empty."""
    lows = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    highs = np.zeros(PERMUTATIONS, np.uint64)
    for start in range(0, len(shingles), 4096):
        hashes = shingles[start : start + 4096] * _FACTORS + _SHIFTS
        np.minimum(lows, hashes.min(axis=1), out=lows)
        np.maximum(highs, hashes.max(axis=1), out=highs)
    parts = np.concatenate([lows.reshape(BANDS, 2), highs.reshape(BANDS, 2)], axis=1)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in parts.T:
        key = mix(key ^ column)
    return key.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, same, bands = [], [], []
        for text in batch["text"]:
            own = shingle_set(text.as_py() or b"")
            sizes.append(len(own))
            same.append(int(np.bitwise_xor.reduce(mix(own + np.uint64(1))).view(np.int64)) if len(own) else 0)
            bands.append(band_keys(own) if len(own) else None)
        columns = [batch["doc_id"], batch["text_hash"], pa.array(sizes, pa.int64()), pa.array(same, pa.int64()), pa.array(bands, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_hash", "n_shingles", "same", "bands"])


class _Sets:
    """Some sets, indexed by shingle, to be compared with one set at a time."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.values, which = np.unique(np.concatenate(sets), return_inverse=True)
        self.has = np.zeros((len(self.values) + 1, len(sets)), bool)
        self.has[which, np.repeat(np.arange(len(sets)), self.sizes)] = True

    def linked(self, own: np.ndarray, percent: int) -> np.ndarray:
        """Places of the sets whose intersection with `own` is large enough."""
        at = np.searchsorted(self.values, own)
        at = at[self.values[np.minimum(at, len(self.values) - 1)] == own]
        shared = self.has[at].sum(axis=0)
        return np.flatnonzero(100 * shared >= percent * (self.sizes + len(own) - shared))


def _compare(percent: int):
    """Compare the queries of each block with its members; emit links that join new parts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(batch[c].to_pylist() for c in ("cluster", "block", "part", "is_member", "doc_id", "packed")), strict=True)

        links: list[tuple[int, int]] = []
        unpacker = zstandard.ZstdDecompressor()
        for _, block in groupby(rows(), key=lambda r: r[:3]):
            ids, sets, index = [], [], None
            for _, _, _, is_member, doc, packed in block:
                own = shingle_set(unpacker.decompress(packed))
                if not is_member:
                    ids.append(doc)
                    sets.append(own)
                    continue
                if not sets:
                    break
                if index is None:
                    index, part = _Sets(sets), list(range(len(sets)))
                found = index.linked(own, percent)
                joined = set()
                for i in found.tolist():
                    while part[i] != i:
                        i = part[i]
                    joined.add(i)
                root = min(joined, default=0)
                for i in joined:
                    part[i] = root
                    links.append((doc, ids[i]))
            if len(links) > 10_000:
                yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], _LINKS)
                links = []
        yield pa.RecordBatch.from_pylist([{"a": a, "b": b} for a, b in links], _LINKS)

    return work


_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Compressed texts of the members, and of few other documents.

    A Bloom filter keeps most other texts from being moved. It has ten bits per member; where
    that is more than a filter may have, all texts are moved.
    """
    count = members.count()
    if count * FILTER_BITS <= 8e6 * MAX_FILTER_MB:
        key = F.xxhash64("doc_id", F.xxhash64("text"))
        held = bloom_filter(members.select(F.xxhash64("doc_id", "text_hash").alias("hash")), count, 0, FILTER_BITS)
        docs = docs.where(passes(held)(key))
    return packed_texts(docs)


def _links(texts: DataFrame, members: DataFrame, is_query: str, percent: int) -> DataFrame:
    """Confirmed links between the queries and the members of each cluster.

    `texts` has the members' compressed texts. `members` has doc_id, text_hash, cluster, n_shingles, blocks. Members are dealt over the
    blocks of their cluster; every block gets all queries, in parts of bounded size.
    """
    queries = members.where(is_query)
    sizes = queries.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all"))
    parts = F.ceil(F.greatest(F.col("n") / (2 * PIVOTS), F.col("all") / (2 * BLOCK_SHINGLES))).cast("int")
    split = sizes.select("cluster", parts.alias("parts"))
    dealt = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(5)), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    with_parts = members.join(split, "cluster")
    as_member = with_parts.withColumn("block", dealt("blocks")).withColumn("part", every("parts")).withColumn("is_member", F.lit(True))
    as_query = with_parts.where(is_query).withColumn("part", dealt("parts")).withColumn("block", every("blocks")).withColumn("is_member", F.lit(False))
    places = as_member.unionByName(as_query).groupBy("doc_id", "text_hash", "cluster").agg(F.collect_list(F.struct("block", "part", "is_member")).alias("place"))
    sent = texts.join(places, ["doc_id", "text_hash"]).select("cluster", F.explode("place").alias("at"), "doc_id", "packed").select("cluster", "at.*", "doc_id", "packed")
    grouped = sent.repartition("cluster", "block", "part").sortWithinPartitions("cluster", "block", "part", "is_member")
    return grouped.mapInArrow(_compare(percent), "a long, b long")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of `docs`: doc_id, n_shingles, component_id, kept.

    Documents are linked when `percent` of the union of their sets of distinct five-word
    shingles (A-Z lower-cased) is shared; `component_id` is the smallest doc_id that links
    reach, and the document that has it is kept. A text of fewer than five words is one
    shingle. Without words, or without text, a document is linked with nothing. Rows that
    share a doc_id are in one component; a row without doc_id has no component and is kept.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    signed = stored(texts.mapInArrow(_sign, SIGNED))
    real = signed.where("n_shingles > 0 and doc_id is not null")
    # Documents with equal sets are one class; only its smallest id is compared further.
    classes = stored(real.groupBy("same", "n_shingles").agg(F.min(F.struct("doc_id", "text_hash", "bands")).alias("r")).select("same", "n_shingles", "r.*"))
    banded = classes.select("doc_id", F.explode("bands").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    met = banded.join(buckets, "key").where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    clusters = connected(met).select(F.col("id").alias("doc_id"), F.col("component").alias("cluster"))
    members = classes.join(clusters, "doc_id").select("doc_id", "text_hash", "n_shingles", "cluster")
    sizes = members.groupBy("cluster").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("all"))
    coin = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    members = stored(
        members.join(sizes, "cluster").select(
            "doc_id",
            "text_hash",
            "n_shingles",
            "cluster",
            F.ceil(F.col("all") / BLOCK_SHINGLES).cast("int").alias("blocks"),
            (coin < F.least(F.lit(PIVOTS) / F.col("n"), F.lit(BLOCK_SHINGLES) / F.col("all"))).alias("pivot"),
        )
    )
    member_texts = _member_texts(docs, members)
    links = stored(_links(member_texts, members, "pivot", percent))
    parts = connected(links)
    apart = _apart(members, parts)
    if apart.head(1):
        links = links.union(_links(member_texts, apart, "open", percent))
        parts = connected(links)
    same = classes.join(parts, F.col("doc_id") == F.col("id"), "left").select("same", "n_shingles", F.coalesce("component", "doc_id").alias("part"))
    of_id = real.join(same, ["same", "n_shingles"]).select("doc_id", "part")
    return _with_component(signed, of_id)


def _apart(members: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of clusters in which pairs may still be unseen; `open` marks the documents
    outside the cluster's largest part, which are yet to be compared with all others."""
    placed = members.join(parts, F.col("doc_id") == F.col("id"), "left").withColumn("part_id", F.coalesce("component", "doc_id")).drop("id", "component")
    counts = placed.groupBy("cluster", "part_id").agg(F.count("*").alias("n"), F.count(F.when(~F.col("pivot"), 1)).alias("unseen"))
    largest = (
        counts.groupBy("cluster")
        .agg(F.max(F.struct("n", "part_id"))["part_id"].alias("largest"), F.count("*").alias("parts"), F.sum("unseen").alias("unseen"))
        .where("parts > 1 and unseen > 0")
        .select("cluster", "largest")
    )
    return stored(placed.join(largest, "cluster").withColumn("open", (F.col("part_id") != F.col("largest")) & ~F.col("pivot")).drop("part_id", "largest"))


def _with_component(signed: DataFrame, of_id: DataFrame) -> DataFrame:
    """Each row's component; `of_id` has a part for each row, several for a repeated id."""
    own = of_id.groupBy("doc_id").agg(F.min("part").alias("part"), F.max("part").alias("other"))
    # Different texts under one id tie all their parts to the smallest.
    several = own.where("part != other").select("doc_id", F.col("part").alias("a"))
    ties = stored(of_id.join(several, "doc_id").where("part != a").select("a", F.col("part").alias("b")).distinct())
    if ties.head(1):
        tied = connected(ties)
        own = own.join(tied, F.col("part") == F.col("id"), "left").select("doc_id", F.least("part", "component").alias("part"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "doc_id"))
    return signed.join(own.select("doc_id", "part"), "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def one_of_each(docs: DataFrame, percent: int = 80) -> DataFrame:
    """`docs`, all columns as they are, with one document of each group of near-duplicates.

    Rows that repeat both id and text are reduced to one.
    """
    own_id, content = free_name(docs, "going_id"), free_name(docs, "content")
    going = near_duplicates(docs.select("doc_id", "text"), percent).where("not kept").select(F.col("doc_id").alias(own_id)).distinct()
    staying = docs.join(going, F.col("doc_id") == F.col(own_id), "left_anti")
    return staying.withColumn(content, F.xxhash64("text")).dropDuplicates(["doc_id", content]).drop(content)
