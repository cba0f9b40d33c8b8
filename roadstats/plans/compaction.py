"""Fewer and ordered files for the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.measures import running_sum
from roadstats.session import stored


def file_numbers(fact: DataFrame, rows_per_file: int) -> DataFrame:
    """For days with at least `rows_per_file` rows: the file of each block and hour.

    A day gets one file more than it has full `rows_per_file`. Hours of blocks are dealt in
    their order, so each file holds an unbroken stretch of the day.
    """
    sizes = stored(fact.groupBy("dt", "block_id", "hour").agg(F.count("*").alias("rows")))
    days = sizes.groupBy("dt").agg((F.floor(F.sum("rows") / rows_per_file) + 1).alias("files")).where("files > 1 and dt is not null")
    big = sizes.join(F.broadcast(days), "dt") if days.count() < 100_000 else sizes.join(days, "dt")
    placed = running_sum(big, F.col("rows"), "so_far", [F.col("block_id"), F.col("hour")], ["dt"], total_out="total")
    number = F.floor((F.col("so_far") - F.col("rows")) * F.col("files") / F.col("total"))
    return placed.select("dt", "block_id", "hour", number.cast("int").alias("file"))


def write_compacted(fact: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write `fact` to `path`, partitioned by day and `load`, one file per partition.

    A day's rows are in the order of block_id and event_time, within and across its files, so
    a street is read from one file or from neighbouring ones. Until the table is pointed at
    `path`, readers see the old files; a job that stops midway leaves them as they are.
    """
    files = stored(file_numbers(fact, rows_per_file))
    dealt = fact.join(files, ["dt", "block_id", "hour"], "left") if files.head(1) else fact.withColumn("file", F.lit(0))
    number = F.coalesce("file", F.lit(0))
    (
        dealt.withColumn("load", F.concat(F.lit("compacted-"), F.lpad(number.cast("string"), 6, "0")))
        .drop("file")
        .repartition("dt", "load")
        .sortWithinPartitions("dt", "load", "block_id", "event_time")
        .write.partitionBy("dt", "load")
        .parquet(path)
    )
