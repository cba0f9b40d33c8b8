"""Streaming jobs: incremental raw loads and continuously maintained summaries.

Each job is a Structured Streaming query with its progress (and aggregation state) in a
checkpoint folder, so a stopped job restarts where it left off:

* appends write each micro-batch to a partition (`load`) of its own, so a replayed batch
  overwrites what it wrote before, and batch jobs can append to the same table under other
  `load` values;
* running summaries keep per-key state (counts, sums, extremes) in the state store and
  emit the rows of keys that changed; each batch's rows are written to a folder named after
  the batch id, so a replayed batch overwrites its own output instead of adding to it, and
  the current summary is the latest row per key.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import build_fact
from roadstats.functions.measures import rounded_mean
from roadstats.sources.api_pages import ingest_api_pages
from roadstats.sources.landed_csv import csv_rejects, parse_landed_lines
from roadstats.sources.warehouse import reload_fact_days


def _run(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if once:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _append(rows: DataFrame, path: str, checkpoint: str, once: bool, partitions: tuple[str, ...] = ()) -> StreamingQuery:
    """Append each micro-batch to the Parquet table at `path`, partitioned by `partitions` and
    then `load`. The load is named after the checkpoint folder and the batch, so only the same
    batch writes to it again."""
    stream = hashlib.sha256(checkpoint.encode()).hexdigest()[:8]

    def write(batch: DataFrame, batch_id: int) -> None:
        if partitions:
            batch = batch.hint("rebalance", *partitions)
        (
            batch.withColumn("load", F.lit(f"stream-{stream}-{batch_id}"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partitions, "load")
            .parquet(path)
        )

    return _run(rows.writeStream.foreachBatch(write), checkpoint, once)


def incremental_csv_load(
    lines: DataFrame, raw_path: str, quarantine_path: str, checkpoint_dir: str, once: bool = True
) -> list[StreamingQuery]:
    """Append typed raw rows of newly landed CSV lines to `raw_path` and their rejected
    lines to `quarantine_path`.

    `lines` is a stream of (file_name, line[, line_no]) rows. Two queries share the source,
    each with its own checkpoint; a batch that is replayed replaces its own rows, so a restart
    neither skips nor reloads a file. Both tables have the partition column `load`.
    """
    raw = _append(parse_landed_lines(lines), raw_path, os.path.join(checkpoint_dir, "raw"), once)
    rejects = _append(csv_rejects(lines), quarantine_path, os.path.join(checkpoint_dir, "rejects"), once)
    return [raw, rejects]


def ingest_pages_stream(
    pages: DataFrame, fact_path: str, checkpoint_dir: str, cfg: TrafficConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Append fact rows of newly landed API pages to the fact table at `fact_path`, which is
    partitioned by day and load."""
    return _append(build_fact(ingest_api_pages(pages), cfg), fact_path, checkpoint_dir, once, ("dt",))


def _batch_writer(out_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(out_path, f"batch_id={batch_id}"))

    return write


def maintain_summary(
    summary: DataFrame, out_path: str, checkpoint_dir: str, once: bool = True
) -> StreamingQuery:
    """Run a streaming aggregation in update mode, writing each batch's changed rows."""
    writer = summary.writeStream.outputMode("update").foreachBatch(_batch_writer(out_path))
    return _run(writer, checkpoint_dir, once)


def latest_summary(spark: SparkSession, out_path: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The current summary: for each key, its row from the latest batch that changed it."""
    changes = spark.read.parquet(out_path)
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), "batch_id").alias("row"))
    return newest.select("row.*")


def hourly_volume_summary(raw: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Running per-hour counts and means over a stream of raw readings."""
    return build_fact(raw, cfg).groupBy("hour").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
    )


def daily_exponent_summary(raw: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Running per-day index mean and extremes; a late reading updates its own day.

    No watermark: the state is one row per local day (a few hundred per year), and a
    watermark would drop the late re-deliveries this summary must absorb.
    """
    return build_fact(raw, cfg).groupBy(F.col("dt").alias("stat_date")).agg(
        rounded_mean("exponent").alias("avg_exponent"),
        F.max("exponent").alias("max_exponent"),
        F.min("exponent").alias("min_exponent"),
    )


def block_summary(raw: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Running per-block counts and means over a stream of raw readings."""
    return build_fact(raw, cfg).groupBy("block_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
    )


def reload_days_stream(
    deliveries: DataFrame, fact_path: str, checkpoint_dir: str, cfg: TrafficConfig = DEFAULT, once: bool = True
) -> StreamingQuery:
    """Replace the fact table's days present in each re-delivered batch as it lands.

    `deliveries` is a stream of raw readings whose micro-batches are whole re-deliveries: all
    files of a delivery have landed before the trigger, and no limit on files per trigger
    splits them. Every micro-batch is cleaned and written with dynamic partition overwrite, so exactly the days it holds are
    replaced and all other days stay; a micro-batch replayed after a failure rewrites the same
    days with the same rows.
    """

    def reload(batch: DataFrame, batch_id: int) -> None:
        reload_fact_days(build_fact(batch, cfg), fact_path)

    return _run(deliveries.writeStream.foreachBatch(reload), checkpoint_dir, once)
