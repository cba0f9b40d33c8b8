"""How readings distribute over congestion levels, speed bins and index bins.

Rows are grouped on a small bin number; the share of the total comes from a window over the
handful of grouped rows, so the fact table is scanned once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.config import CONGESTION_EDGES
from roadstats.functions.clean import with_fact_rows
from roadstats.functions.measures import bin_index, rounded_mean, share_of_total
from roadstats.functions.sqltext import pct, r

# Nine 10 km/h speed bins, lower edge inclusive; 80 and above is the last bin.
SPEED_BIN_EDGES = (10.0, 20.0, 30.0, 40.0, 50.0, 60.0, 70.0, 80.0)
SPEED_BIN_LABELS = (
    "0-10 km/h", "10-20 km/h", "20-30 km/h", "30-40 km/h", "40-50 km/h",
    "50-60 km/h", "60-70 km/h", "70-80 km/h", ">80 km/h",
)

# Five published speed bands (km/h), lower edge inclusive.
SPEED_BAND_5_EDGES = (20.0, 35.0, 50.0, 70.0)
SPEED_BAND_5_LABELS = ("<20", "20-35", "35-50", "50-70", ">70")

# Index bins named after the congestion levels, upper edge inclusive; NULL goes last.
EXPONENT_BIN_LABELS = ("畅通(0-2)", "基本畅通(2-4)", "缓行(4-6)", "较拥堵(6-8)", "拥堵(8-10)")


def _label(bin_col: str, labels: Sequence[str]) -> F.Column:
    return F.element_at(F.array(*[F.lit(x) for x in labels]), F.col(bin_col) + 1)


def congestion_distribution(fact: DataFrame) -> DataFrame:
    """Per congestion level: rows, share of all rows, mean speed, index and travel time.

    Largest level first, ties by level.
    """
    return (
        fact.groupBy("congestion_level")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
            rounded_mean("go_time").alias("avg_go_time"),
        )
        .select(
            "congestion_level",
            "record_count",
            share_of_total("record_count").alias("percentage"),
            "avg_speed",
            "avg_exponent",
            "avg_go_time",
        )
        .orderBy(F.col("record_count").desc(), "congestion_level")
    )


CONGESTION_DISTRIBUTION_SQL = with_fact_rows(
    f"SELECT congestion_level, count(*) AS record_count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent, {r('avg(go_time)')} AS avg_go_time "
    "FROM fact GROUP BY 1"
)


def binned_counts(
    fact: DataFrame,
    value: str,
    edges: Sequence[float],
    labels: Sequence[str],
    label_col: str,
    closed: str = "left",
    with_speed: bool = False,
) -> DataFrame:
    """Rows and share per non-empty bin of `value`, in bin order."""
    aggs = [F.count(F.lit(1)).alias("count")]
    if with_speed:
        aggs.append(rounded_mean("speed").alias("avg_speed"))
    grouped = fact.groupBy(bin_index(F.col(value), edges, closed).alias("_bin")).agg(*aggs)
    cols = [_label("_bin", labels).alias(label_col), "count", share_of_total("count").alias("percentage")]
    if with_speed:
        cols.append("avg_speed")
    return grouped.select("_bin", *cols).orderBy("_bin").drop("_bin")


def speed_histogram(fact: DataFrame) -> DataFrame:
    """Rows and share in nine 10 km/h speed bins, from the slowest bin up."""
    return binned_counts(fact, "speed", SPEED_BIN_EDGES, SPEED_BIN_LABELS, "speed_range")


SPEED_HISTOGRAM_SQL = with_fact_rows(
    "SELECT CASE WHEN speed >= 80 THEN '>80 km/h' "
    "ELSE CAST(CAST(floor(speed / 10) * 10 AS INTEGER) AS VARCHAR) || '-' || "
    "CAST(CAST(floor(speed / 10) * 10 + 10 AS INTEGER) AS VARCHAR) || ' km/h' END AS speed_range, "
    f"count(*) AS count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage FROM fact GROUP BY 1"
)


def speed_bands_5(fact: DataFrame) -> DataFrame:
    """Rows and share in the five published speed bands."""
    return binned_counts(fact, "speed", SPEED_BAND_5_EDGES, SPEED_BAND_5_LABELS, "speed_range")


SPEED_BANDS_5_SQL = with_fact_rows(
    "SELECT CASE WHEN speed < 20 THEN '<20' WHEN speed < 35 THEN '20-35' WHEN speed < 50 THEN '35-50' "
    "WHEN speed < 70 THEN '50-70' ELSE '>70' END AS speed_range, count(*) AS count, "
    f"{pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage FROM fact GROUP BY 1"
)


def exponent_histogram(fact: DataFrame) -> DataFrame:
    """Rows, share and mean speed in five index bins (upper edge inclusive), NULL index last."""
    return binned_counts(
        fact, "exponent", CONGESTION_EDGES, EXPONENT_BIN_LABELS, "exponent_range", closed="right", with_speed=True
    )


EXPONENT_HISTOGRAM_SQL = with_fact_rows(
    "SELECT CASE WHEN exponent <= 2 THEN '畅通(0-2)' WHEN exponent <= 4 THEN '基本畅通(2-4)' "
    "WHEN exponent <= 6 THEN '缓行(4-6)' WHEN exponent <= 8 THEN '较拥堵(6-8)' ELSE '拥堵(8-10)' END AS exponent_range, "
    f"count(*) AS count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage, {r('avg(speed)')} AS avg_speed "
    "FROM fact GROUP BY 1"
)

