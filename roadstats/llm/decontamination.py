"""Benchmark decontamination: size-partitioned MinHash containment search.

Test items are short, documents can be long, so the similarity of the two sets says little;
what counts is the share of the item's shingles that the document has. Items are partitioned
by the size of their shingle sets. Each keeps the smallest hashes of its set, as many as its
partition needs so that a document that holds enough of the item cannot miss them all. A
document that has one of them is a candidate and is verified on the full sets. All steps are
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.columns import free_name
from roadstats.session import stored

SPACE = r"[\x20\x09-\x0D]+"
#: Shingles of all items together up to which the items are broadcast (about 60 MB).
BROADCAST_SHINGLES = 1_000_000


def shingles(text: Column, size: int = 5) -> Column:
    """Hashes of all runs of `size` words, lower-cased; none if there are fewer words."""
    words = F.transform(F.array_remove(F.split(F.lower(text), SPACE), ""), lambda w: F.xxhash64(w))
    # The one-element array gives the hashed words a name inside the inner functions.
    runs = F.transform(
        F.array(words),
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - size + 1, F.lit(0))),
            lambda first, i: F.xxhash64(first, *[F.get(h, i + j) for j in range(1, size)]),
        ),
    )
    return F.get(runs, F.lit(0))


def signatures(benchmark: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """One row per item and kept hash: item_id, the item's whole set, `least`.

    A document with at least `threshold` of n shingles misses at most (1 - threshold) * n of
    them, so one more than that many hashes always include one that it has. The number is
    taken for the largest size of the partition, whose bounds are powers of two.
    """
    items = benchmark.select("item_id", F.array_sort(F.array_distinct(shingles(F.col("text"), size))).alias("item")).where(F.size("item") > 0)
    partition_end = F.pow(F.lit(2.0), F.floor(F.log2(F.size("item"))) + 1) - 1
    kept = (F.floor(partition_end * (1 - threshold) + 1e-9) + 1).cast("int")
    return items.select("item_id", "item", F.explode(F.slice("item", F.lit(1), kept)).alias("least"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8, size: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item it holds: doc_id, text_hash, item_id, shared,
    containment.

    `containment` is the share of the item's distinct shingles that occur in the document,
    at least `threshold`. Items and documents with fewer than `size` words, or without text,
    have no shingles and are in no pair. Repeated rows count once.
    """
    kept = signatures(benchmark, threshold, size)
    largest = kept.agg(F.max("least")).first()[0]
    total = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    own = texts.select("doc_id", "text_hash", shingles(F.col("text"), size).alias("own"))
    # The outer form keeps the optimizer from computing `own` once more to drop empty arrays.
    sketch = own.select("*", F.explode_outer("own").alias("hash")).where(F.col("hash") <= F.lit(largest))
    if total <= 6 * BROADCAST_SHINGLES:
        candidates = sketch.join(F.broadcast(kept), F.col("hash") == F.col("least"))
    else:
        # Only ids and hashes meet; the texts of candidates are fetched once, the sets made after.
        met = sketch.select("doc_id", "text_hash", "hash").join(kept.select("item_id", "least"), F.col("hash") == F.col("least"))
        pairs = stored(met.select(F.col("doc_id").alias("doc"), F.col("text_hash").alias("of_text"), F.col("item_id").alias("of_item")).distinct())
        same_text = (F.col("text_hash") == F.col("of_text")) & F.col("doc_id").eqNullSafe(F.col("doc"))
        found = texts.join(pairs, same_text).select("doc_id", "text_hash", "of_item", shingles(F.col("text"), size).alias("own"))
        items = kept.select("item_id", "item").distinct()
        candidates = found.join(items, F.col("of_item").eqNullSafe(F.col("item_id")))
    shared = F.size(F.array_intersect("item", "own"))
    return (
        candidates.select("doc_id", "text_hash", "item_id", shared.alias("shared"), (shared / F.size("item")).alias("containment"))
        .where(F.col("containment") >= threshold)
        .distinct()
    )


def leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it."""
    return find_leaks(docs, benchmark).drop("text_hash").distinct()


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs`, all columns as they are, that hold no benchmark item."""
    own_id, own_hash = free_name(docs, "leaked_id"), free_name(docs, "leaked_hash")
    leaks = find_leaks(docs, benchmark).select(F.col("doc_id").alias(own_id), F.col("text_hash").alias(own_hash)).distinct()
    same = F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.xxhash64("text") == F.col(own_hash))
    return docs.join(leaks, same, "left_anti")
