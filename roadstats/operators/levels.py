"""Lasting shifts in a street's congestion."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PERIODS = "block_id string, first_dt string, last_dt string, readings long, avg_exponent double, shift double"
#: Splits whose costs differ by less than this share count as equally good.
TOLERANCE = 1e-6


def best_split(n: np.ndarray, total: np.ndarray, squares: np.ndarray, penalty: float) -> list[int]:
    """First days of the periods that make the sum of squared differences from each period's
    mean, plus `penalty` per period, as small as possible; the fewest periods of equal splits.

    Days are given by their number of values, their sum and their sum of squares.
    """
    days = len(n)
    n, total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, total, squares))

    def costs(end: int) -> np.ndarray:
        """Cost of a period from each day up to `end`, which it leaves out."""
        return squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (n[end] - n[:end])

    best, start = np.zeros(days + 1), np.zeros(days + 1, int)
    for end in range(1, days + 1):
        options = best[:end] + costs(end) + penalty
        start[end] = np.argmin(options)
        best[end] = options[start[end]]
    most, at = 0, days
    while at:
        most, at = most + 1, start[at]

    # With each number of periods up to that of the best split: the least cost, and its cuts.
    least = np.concatenate([[0.0], np.full(days, np.inf)])
    cuts = []
    for count in range(1, most + 1):
        options = [least[:end] + costs(end) for end in range(1, days + 1)]
        cuts.append([0, *(int(np.argmin(o)) for o in options)])
        least = np.concatenate([[np.inf], [o.min() for o in options]])
        if least[days] + count * penalty <= best[days] * (1 + TOLERANCE) or count == most:
            break
    firsts, at = [], days
    for cut in reversed(cuts):
        at = cut[at]
        firsts.append(at)
    return firsts[::-1]


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    """Periods of one block from its daily sums."""
    days = days.sort_values("dt", ignore_index=True)
    of_weekday = days.groupby("weekday")[["n", "total"]].transform("sum")
    usual = of_weekday["total"] / of_weekday["n"]
    n = days["n"]
    total = days["total"] - n * usual
    squares = days["squares"] - 2 * usual * days["total"] + n * usual**2
    rows = n.sum()
    variance = squares.sum() / rows - (total.sum() / rows) ** 2
    firsts = [0]
    if variance >= 1e-6:
        firsts = best_split(n.to_numpy(float), total.to_numpy(), squares.to_numpy(), 2 * np.log(rows) * variance)
    period = np.searchsorted(firsts, np.arange(len(days)), side="right")
    grouped = days.assign(difference=total).groupby(period)
    out = grouped.agg(block_id=("block_id", "first"), first_dt=("dt", "first"), last_dt=("dt", "last"), readings=("n", "sum"), total=("total", "sum"), difference=("difference", "sum"))
    return out.assign(avg_exponent=out["total"] / out["readings"], shift=(out["difference"] / out["readings"]).diff())[[c.split()[0] for c in _PERIODS.split(", ")]]


def congestion_level_periods(fact: DataFrame) -> DataFrame:
    """Each block's days split into periods of steady congestion: block_id, first_dt, last_dt,
    readings, avg_exponent and shift, the change from the period before.

    Readings are compared with the block's mean for their weekday, so that weekends are no
    shift. A further period must lower the sum of squared differences by 2 ln(N) times their
    variance, for N readings. Readings without an index or a day don't count.

    Readings are added up per block and day before they are shuffled again, so a task holds
    days, not readings, of a block.
    """
    days = fact.where("exponent is not null and dt is not null").groupBy("block_id", "dt", "weekday").agg(
        F.count("*").alias("n"), F.sum("exponent").alias("total"), F.sum(F.col("exponent") * F.col("exponent")).alias("squares")
    )
    return days.groupBy("block_id").applyInPandas(_periods, _PERIODS)
