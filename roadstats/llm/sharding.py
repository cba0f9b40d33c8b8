"""Shuffled shards by a permutation of row numbers.

Rows are numbered over the whole table, and a Feistel network permutes the numbers. Where a
network over a power of four leads outside the table, it is applied again until it leads back
in (cycle walking), so any number of rows has a permutation of its own. Shard and slot follow
from a row's number alone, and the other way round: a reader can look up which row a slot
holds without reading the shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.measures import running_sum
from roadstats.llm.hashing import mix

ROUNDS = 6


def permuted(numbers: np.ndarray, n: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Where each of `numbers` (0 to n - 1) goes, or with `inverse` where it came from."""
    half = np.uint64(max(1, -(-(n - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(ROUNDS, dtype=np.uint64) + np.uint64(ROUNDS * seed + 1))
    out, outside = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(outside):
        left, right = out[outside] >> half, out[outside] & mask
        for key in keys[::-1] if inverse else keys:
            if inverse:
                left, right = right ^ (mix(left ^ key) & mask), left
            else:
                left, right = right, left ^ (mix(right ^ key) & mask)
        out[outside] = (left << half) | right
        outside = outside[out[outside] >= n]
    return out.astype(np.int64)


def place_of(numbers: np.ndarray, n: int, shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Shard and slot of the rows with these numbers, of `n` rows in all."""
    at = permuted(numbers, n, seed)
    return at % shards, at // shards


def row_at(shard: np.ndarray, slot: np.ndarray, n: int, shards: int, seed: int) -> np.ndarray:
    """Numbers of the rows at these places."""
    return permuted(slot * shards + shard, n, seed, inverse=True)


def in_shards(docs: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """`docs` with the columns `row_number`, `shard` (0 to shards - 1) and `slot` (from 0).

    Slots have no gaps and shards differ by one row at most. Rows are numbered by doc_id, a
    missing one first, then by their content, so the result does not depend on files or
    partitions. Rows that are equal in all columns take their numbers in any order. Columns
    of `docs` with one of the three names are replaced. No column may hold maps.
    """

    @F.arrow_udf("struct<shard: int, slot: long>")
    def place(numbers: pa.Array, totals: pa.Array) -> pa.Array:
        n = totals[0].as_py() if len(totals) else 1
        shard, slot = place_of(numbers.to_numpy(zero_copy_only=False), n, shards, seed)
        return pa.StructArray.from_arrays([pa.array(shard.astype(np.int32)), pa.array(slot)], ["shard", "slot"])

    added = ("row_number", "shard", "slot")
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64(*kept).alias("content"), F.struct(*kept).alias("row"))
    # Equal rows differ in where they were read, so that many of them don't share one task.
    rows = rows.withColumn("read", F.monotonically_increasing_id())
    numbered = running_sum(rows, F.lit(1), "number", [F.col("id"), F.col("content"), F.col("read")], total_out="n")
    placed = numbered.withColumn("number", F.col("number") - 1).withColumn("place", place("number", "n"))
    return placed.select("row.*", F.col("number").alias("row_number"), "place.shard", "place.slot")


def write_shards(docs: DataFrame, folder: str, shards: int, seed: int = 11) -> None:
    """Write `docs` as Parquet below `folder`, a new one: a folder per shard (`shard=0`, ...)
    whose files, in the order of their names, hold its rows by slot."""
    placed = in_shards(docs, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def shard_report(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size (bytes and one), text_crc32, law, shard, slot,
    grown_shard. The law is `rows`: shards hold equally many rows, give or take one. With
    another number of shards nearly all rows move, so `grown_shard` is null."""
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return in_shards(sized, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
