"""Hourly cells: each block's mean congestion index per day and hour, and what follows from
them: unusual hours and a forecast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.functions.clean import with_fact_rows
from roadstats.session import stored

#: Two cells whose means differ only by the order of a sum are equal.
_SAME = 1e-9


def hourly_cells(fact: DataFrame) -> DataFrame:
    """One row per (block_id, dt, hour) with an index: its readings and their mean index."""
    return fact.where(F.col("exponent").isNotNull()).groupBy("block_id", "dt", "hour").agg(
        F.count("exponent").alias("readings"), F.avg("exponent").alias("avg_exponent")
    )


def _on_weekend(dt: Column) -> Column:
    return F.dayofweek(F.to_date(dt)).isin(1, 7)


def unusual_congestion(fact: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Cells whose mean index lies more than `threshold` standard deviations above what the
    block usually has at that hour on working days or on weekends.

    A cell is compared with all cells of its block, hour and kind of day, itself included.
    That is one row per day at most, so no group grows with the number of readings.
    """
    peers = Window.partitionBy("block_id", "hour", "weekend")
    cells = hourly_cells(fact).withColumn("weekend", _on_weekend(F.col("dt")))
    compared = cells.select(
        "*",
        F.avg("avg_exponent").over(peers).alias("usual_exponent"),
        F.stddev_samp("avg_exponent").over(peers).alias("spread"),
    ).where(F.col("spread") > _SAME)
    deviation = (F.col("avg_exponent") - F.col("usual_exponent")) / F.col("spread")
    return compared.select(
        "block_id", "dt", "hour", "readings", "avg_exponent", "usual_exponent", deviation.alias("deviation")
    ).where(F.col("deviation") > threshold)


def congestion_forecast(
    fact: DataFrame, start: str = "2025-11-01", end: str = "2025-11-30", prior_cells: int = 5
) -> DataFrame:
    """Predicted and actual mean index of every cell from day `start` to day `end`.

    The forecast is the mean of the block's cells before `start` at that hour on the same kind
    of day, drawn towards the mean of all blocks at that hour as if `prior_cells` more cells
    had that value. An hour never seen before takes the mean of all earlier cells, and 0 when
    there are none. Values of readings from `start` on change no forecast.
    """
    cells = stored(hourly_cells(fact).withColumn("weekend", _on_weekend(F.col("dt"))))
    past = cells.where(F.col("dt") < start)
    slot = ["hour", "weekend"]
    of_block = past.groupBy("block_id", *slot).agg(F.sum("avg_exponent").alias("total"), F.count("*").alias("n"))
    of_all = past.groupBy(*slot).agg(F.avg("avg_exponent").alias("common"))
    overall = past.agg(F.avg("avg_exponent")).first()[0] or 0.0
    common = F.coalesce("common", F.lit(overall))
    seen, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0.0))
    predicted = (total + prior_cells * common) / (seen + prior_cells)
    return (
        cells.where(F.col("dt").between(start, end))
        .join(stored(of_block), ["block_id", *slot], "left")
        .join(stored(of_all), slot, "left")
        .select(
            "block_id",
            "dt",
            "hour",
            F.col("avg_exponent").alias("actual_exponent"),
            F.least(F.greatest(predicted, F.lit(0.0)), F.lit(10.0)).alias("predicted_exponent"),
        )
    )


# DuckDB SQL over a `readings` view giving the same unusual hours; tests compare against it.
UNUSUAL_CONGESTION_SQL = with_fact_rows("""SELECT * FROM (
WITH cells AS (
  SELECT block_id, dt, hour, is_weekend, count(exponent) AS readings, avg(exponent) AS avg_exponent
  FROM fact WHERE exponent IS NOT NULL GROUP BY ALL),
compared AS (
  SELECT *, avg(avg_exponent) OVER peers AS usual_exponent, stddev_samp(avg_exponent) OVER peers AS spread
  FROM cells WINDOW peers AS (PARTITION BY block_id, hour, is_weekend))
SELECT block_id, dt, hour, readings, avg_exponent, usual_exponent,
       (avg_exponent - usual_exponent) / spread AS deviation
FROM compared WHERE spread > 1e-9 AND (avg_exponent - usual_exponent) / spread > 3)
""")
