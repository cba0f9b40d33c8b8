"""Congestion episodes reported while readings arrive.

Each street keeps its episodes of a month as state: unbroken runs of five-minute slots with
their readings and peak. A reading, early or late, starts, lengthens or joins runs, and the
month's runs are reported anew. State and reports so grow with the time span of a street,
not with its readings, and a street's months are spread over tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import build_fact, epoch_seconds
from roadstats.streaming.jobs import maintain_summary

SLOT_SECONDS = 300
_RUNS = ["first_slot", "last_slot", "readings", "peak_exponent"]
_REPORT = "block_id string, month string, first_slot long, last_slot long, readings long, peak_exponent double"
_STATE = "first_slot array<long>, last_slot array<long>, readings array<long>, peak_exponent array<double>"


def joined_runs(runs: pd.DataFrame) -> pd.DataFrame:
    """Runs of slots with those that touch or overlap made one."""
    runs = runs.sort_values(["first_slot", "last_slot"], ignore_index=True)
    reached = runs["last_slot"].cummax().shift(fill_value=runs["first_slot"].min() - 2)
    number = (runs["first_slot"] > reached + 1).cumsum()
    return runs.groupby(number).agg({"first_slot": "min", "last_slot": "max", "readings": "sum", "peak_exponent": "max"})


def _heavy_slots(raw: DataFrame, cfg: TrafficConfig) -> DataFrame:
    """Heavily congested readings as runs of one slot, added up within a task's batches."""
    slot = F.floor(epoch_seconds(F.col("event_time")) / SLOT_SECONDS).cast("long")
    heavy = build_fact(raw, cfg).where((F.col("exponent") > cfg.heavy_exponent) & F.col("event_time").isNotNull())
    rows = heavy.select("block_id", F.substring("dt", 1, 7).alias("month"), slot.alias("slot"), "exponent")

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = batch.groupby(["block_id", "month", "slot"], as_index=False).agg(readings=("exponent", "size"), peak_exponent=("exponent", "max"))
            yield slots.assign(first_slot=slots["slot"], last_slot=slots["slot"])[["block_id", "month", *_RUNS]]

    return rows.mapInPandas(add_up, _REPORT)


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """All runs of a street and month after the batch's readings."""
    runs = [pd.DataFrame(dict(zip(_RUNS, state.get, strict=True)))] if state.exists else []
    for batch in batches:
        runs = [joined_runs(pd.concat([*runs, batch[_RUNS]]))]
    state.update(tuple(runs[0][c].tolist() for c in _RUNS))
    yield runs[0].assign(block_id=key[0], month=key[1])[["block_id", "month", *_RUNS]]


def report_episodes(raw: DataFrame, out_path: str, checkpoint_dir: str, cfg: TrafficConfig = DEFAULT, once: bool = True) -> StreamingQuery:
    """Keep the episodes below `out_path` up to date with a stream of raw readings.

    Every micro-batch reports the months it has changed, ongoing episodes included.
    """
    runs = (
        _heavy_slots(raw, cfg)
        .groupBy("block_id", "month")
        .applyInPandasWithState(_update, _REPORT, _STATE, "update", GroupStateTimeout.NoTimeout)
    )
    return maintain_summary(runs, out_path, checkpoint_dir, once)


def current_episodes(spark: SparkSession, out_path: str) -> DataFrame:
    """The episodes as reported last: block_id, start_time, end_time, slots, readings,
    peak_exponent. A month's latest report replaces earlier ones, and runs that meet at the
    turn of a month are one episode."""
    latest = F.max("batch_id").over(Window.partitionBy("block_id", "month"))
    runs = spark.read.schema(f"{_REPORT}, batch_id long").parquet(out_path).withColumn("latest", latest).where("batch_id = latest")
    in_order = Window.partitionBy("block_id").orderBy("first_slot")
    starts = F.coalesce(F.col("first_slot") > F.lag("last_slot").over(in_order) + 1, F.lit(True))
    numbered = runs.withColumn("starts", starts.cast("int")).withColumn("episode", F.sum("starts").over(in_order))

    def time(slot: Column) -> Column:
        return F.timestamp_add("SECOND", slot * SLOT_SECONDS, F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))

    first, last = F.min("first_slot"), F.max("last_slot")
    return numbered.groupBy("block_id", "episode").agg(
        time(first).alias("start_time"),
        time(last + 1).alias("end_time"),
        (last - first + 1).cast("int").alias("slots"),
        F.sum("readings").alias("readings"),
        F.max("peak_exponent").alias("peak_exponent"),
    ).drop("episode")
