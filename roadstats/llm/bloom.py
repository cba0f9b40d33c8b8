"""Bloom filters over 64-bit key hashes, built by Spark and applied inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.hashing import mix

#: A filter travels with every task; more keys need more bits than this (in MB) allows.
MAX_FILTER_MB = 256


class BloomFilter:
    """Bits set for a set of 64-bit key hashes; `level` gives each filter its own bits."""

    def __init__(self, words: np.ndarray, probes: int, level: int):
        self.words, self.probes, self.level = words, probes, level

    @staticmethod
    def positions(hashes: np.ndarray, bits: int, probes: int, level: int) -> np.ndarray:
        first = mix(hashes ^ mix(np.array([level + 1], np.uint64)))
        step = mix(first) | np.uint64(1)
        return (first + np.arange(probes, dtype=np.uint64)[:, None] * step) % np.uint64(bits)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        at = self.positions(hashes, 64 * len(self.words), self.probes, self.level)
        return ((self.words[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def bloom_filter(keys: DataFrame, count: int, level: int, bits_per_key: int) -> BloomFilter:
    """The filter of one level; tasks find the bits, Spark merges them by 64-bit word."""
    bits = 64 * max(1, -(-count * bits_per_key // 64))
    if bits > 8e6 * MAX_FILTER_MB:
        raise ValueError(f"{count} listed keys need more than {MAX_FILTER_MB} MB of filter; split the list")
    probes = max(1, round(bits_per_key * 0.69))

    @F.arrow_udf("array<long>")
    def bit_positions(hashes: pa.Array) -> pa.Array:
        at = BloomFilter.positions(hashes.to_numpy(zero_copy_only=False).view(np.uint64), bits, probes, level)
        return pa.array(list(at.T.astype(np.int64)), pa.list_(pa.int64()))

    at = keys.select(F.explode(bit_positions("hash")).alias("at"))
    one = F.expr("shiftleft(1L, cast(at % 64 as int))")
    merged = at.groupBy((F.col("at") / 64).cast("long").alias("word")).agg(F.bit_or(one).alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy().view(np.uint64)
    return BloomFilter(words, probes, level)


def passes(level: BloomFilter):
    @F.arrow_udf("boolean")
    def passes(hashes: pa.Array) -> pa.Array:
        return pa.array(level.holds(hashes.to_numpy(zero_copy_only=False).view(np.uint64)))

    return passes
