"""Speed percentiles over any range of days from stored daily summaries.

A summary counts a street's readings of a day in speed bands, each wider than the one before
by the same factor. Summaries of several days add up, and a percentile taken from the sum is
off by at most `ERROR` of its value.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ERROR = 0.005
_FACTOR = (1 + ERROR) / (1 - ERROR)
QUANTILES = {"p05_speed": 0.05, "p50_speed": 0.5, "p95_speed": 0.95}


def daily_speed_summaries(fact: DataFrame) -> DataFrame:
    """One row per block and day: `bands`, pairs of a speed band and its number of readings."""
    band = F.ceil(F.log("speed") / math.log(_FACTOR)).cast("int")
    counted = fact.where("dt is not null").groupBy("block_id", "dt", band.alias("band")).agg(F.count("*").alias("n"))
    return counted.groupBy("block_id", "dt").agg(F.collect_list(F.struct("band", "n")).alias("bands"))


def _speed(band):
    """The speed that is nearest to all of a band's, by share."""
    return 2 * _FACTOR**band / (_FACTOR + 1)


def speed_percentiles(summaries: DataFrame, first: str, last: str, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Per block the readings and speed percentiles over the days from `first` to `last`."""
    bands = summaries.where(F.col("dt").between(first, last)).select("block_id", F.inline("bands"))
    summed = bands.groupBy("block_id", "band").agg(F.sum("n").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy("block_id").orderBy("band"))
    all_rows = F.sum("n").over(Window.partitionBy("block_id"))
    ranked = summed.withColumn("up_to", up_to).withColumn("all_rows", all_rows)
    speed = 2 * F.pow(F.lit(_FACTOR), "band") / (_FACTOR + 1)
    picks = [F.min(F.when(F.col("up_to") >= F.col("all_rows") * q - 1e-6, speed)).alias(name) for name, q in quantiles.items()]
    return ranked.groupBy("block_id").agg(F.sum("n").alias("readings"), *picks)


def rolling_speed_percentiles(summaries: DataFrame, days: int = 28, quantiles: dict[str, float] = QUANTILES) -> DataFrame:
    """Per block and day the readings and speed percentiles of the `days` days up to it."""

    def work(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("dt", ignore_index=True)
        counts = pd.DataFrame([{b["band"]: b["n"] for b in bands} for bands in own["bands"]]).fillna(0).sort_index(axis=1)
        so_far = np.vstack([np.zeros(counts.shape[1]), counts.to_numpy().cumsum(axis=0)])
        day = np.array(own["dt"], "datetime64[D]").astype(np.int64)
        window = so_far[1:] - so_far[np.searchsorted(day, day - days + 1)]
        up_to = window.cumsum(axis=1)
        speeds = _speed(counts.columns.to_numpy(float))
        picks = {name: speeds[(up_to >= up_to[:, -1:] * q - 1e-6).argmax(axis=1)] for name, q in quantiles.items()}
        return pd.DataFrame({"block_id": own["block_id"], "dt": own["dt"], "readings": up_to[:, -1].astype(np.int64), **picks})

    columns = ", ".join(f"{name} double" for name in quantiles)
    return summaries.groupBy("block_id").applyInPandas(work, f"block_id string, dt string, readings long, {columns}")
