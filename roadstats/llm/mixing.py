"""Mixing sources to target weights.

Each source gets a share of the mix by its weight. A document is emitted floor(rate) times,
rate being its source's target over its size, plus one more time if a coin seeded by the
document's id says so.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.llm.columns import free_name

WORD = r"[^\x20\x09-\x0D]+"
#: Sources up to which their table of targets is broadcast (about 100 bytes each).
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _coin(seed: int) -> Column:
    """A number in [0, 1) fixed by the document's id and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(1 << 40)) / F.lit(float(1 << 40))


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, max_rate: float, slots: int) -> DataFrame:
    """One row per source: `source_size`, `target`, `copies` each document surely gets, and
    the `threshold` below which a document's coin gives it one copy more.

    Targets are the weights' shares of the mix; where one would exceed `max_rate` times the
    source, it stops there and the others share the excess by weight. The threshold is the
    fraction of the rate measured in words: the coins are cut into `slots` equal ranges, and
    the ranges' words are added up until they reach what the source still needs, so that a
    few long documents cannot carry a source far from its target.
    """
    slot_sizes = sized.groupBy("source", F.floor(F.col("coin") * slots).alias("slot")).agg(F.sum("size").alias("words"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room"), F.col("place"))
    everything = Window.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sources = (
        slot_sizes.groupBy("source")
        .agg(F.sum("words").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1))
        .withColumn("most", F.col("source_size") * max_rate)
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("left", F.sum("source_size").over(everything) * share - F.sum("most").over(by_room) + F.col("most"))
        .withColumn("weights_left", F.sum("weight").over(everything) - F.sum("weight").over(by_room) + F.col("weight"))
        .withColumn("unit", F.col("left") / F.col("weights_left"))
        .withColumn("open", F.when(F.col("room") > F.col("unit"), F.struct("room", "place", "unit")))
        .withColumn("unit", F.min("open").over(everything)["unit"])
        .withColumn("target", F.least(F.col("most"), F.coalesce(F.col("unit") * F.col("weight"), F.col("most"))))
        .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
        .withColumn("copies", F.floor("rate"))
        .withColumn("needed", F.col("target") - F.col("copies") * F.col("source_size"))
        .select("source", "source_size", "target", "copies", "needed")
    )
    so_far = Window.partitionBy("source").orderBy("slot")
    thresholds = (
        slot_sizes.join(sources.select(F.col("source").alias("s"), "needed"), F.col("source").eqNullSafe(F.col("s")))
        .withColumn("open", F.col("needed") - F.sum("words").over(so_far) + F.col("words"))
        .where((F.col("open") > 0) & (F.col("words") > 0))
        .groupBy("s")
        .agg(F.max((F.col("slot") + F.least(F.lit(1.0), F.col("open") / F.col("words"))) / slots).alias("threshold"))
    )
    return sources.join(thresholds, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0.0)).alias("threshold")
    )


def mix_plan(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    share: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 20,
    slots: int = 4096,
    name: str = "mix",
) -> DataFrame:
    """`docs` with a struct column `mix` (or `name`): size, source_size, target, copies.

    Sources in code point order, a missing source last, take the weights in turn. Sizes are
    words of the whole text; a null or empty text has none. Rows that share a doc_id share
    its coin, and the same input gives the same mix at every run. A column
    of that name in `docs` is replaced.
    """
    size = word_count(F.col("text"))
    targets = source_targets(docs.select("source", size.alias("size"), _coin(seed).alias("coin")), weights, share, max_rate, slots)
    of_source, plan = free_name(docs, "of_source"), free_name(docs, "plan")
    targets = targets.select(F.col("source").alias(of_source), F.struct("source_size", "target", "copies", "threshold").alias(plan))
    if docs.select("source").distinct().count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    copies = F.col(plan)["copies"] + (_coin(seed) < F.col(plan)["threshold"]).cast("long")
    mixed = docs.join(targets, F.col("source").eqNullSafe(F.col(of_source)))
    mix = F.struct(size.alias("size"), F.col(plan)["source_size"].alias("source_size"), F.col(plan)["target"].alias("target"), copies.alias("copies"))
    return mixed.withColumn(name, mix).drop(of_source, plan)


def mix_report(docs: DataFrame) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words taken."""
    return mix_plan(docs.select("doc_id", "source", "text")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"), "mix.copies"
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as the plan says, with its number in `copy`.

    Where `docs` has such a column, it stays, and the number is in `copy_`.
    """
    mix, copy = free_name(docs, "mix"), free_name(docs, "copy")
    plan = mix_plan(docs, name=mix)
    return plan.where(F.col(mix)["copies"] > 0).withColumn(copy, F.explode(F.sequence(F.lit(1), F.col(mix)["copies"].cast("int")))).drop(mix)
