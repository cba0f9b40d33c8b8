"""The twelve dashboard chart data sets from one pass over the fact table.

All per-dimension figures come from a single aggregation with grouping sets: the fact table
is scanned once, each row is expanded into one copy per grouping set inside the scan's task,
and map-side partial aggregation shrinks the copies before the only shuffle. The grouped
result (one row per group, bounded by blocks + days x 24 + a few hundred) is stored and
sliced into the charts; only the correlations are an aggregate of their own. Output is long ("tidy") format: one row per chart point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.config import (
    DEFAULT,
    EVENING_PEAK,
    MORNING_PEAK,
    OFF_PEAK,
    WEEKDAY_NAMES,
    WEEKEND,
    WORKDAY,
    TrafficConfig,
)
from roadstats.functions.measures import bin_index, pearson, percent, round_half_up
from roadstats.operators.distributions import SPEED_BAND_5_EDGES, SPEED_BAND_5_LABELS
from roadstats.session import stored

# Chart order of the dashboard.
CHARTS = (
    "congestion_distribution",
    "speed_bands",
    "hourly_pattern",
    "slowest_hours",
    "busiest_hours",
    "weekday_pattern",
    "congested_blocks",
    "busy_blocks",
    "weekend_compare",
    "peak_period_profile",
    "correlations",
    "monthly_trend",
)

_DIMENSIONS = ("congestion_level", "speed_band", "hour", "weekday", "block_id", "is_weekend", "cell_slot",
               "cell_dt", "cell_hour", "month")

_SETS = (
    ["congestion_level"],
    ["speed_band"],
    ["hour"],
    ["weekday"],
    ["block_id"],
    ["is_weekend"],
    ["cell_slot", "cell_dt", "cell_hour"],
    ["month"],
    [],
)


def _grouped(fact: DataFrame, cfg: TrafficConfig) -> DataFrame:
    prepared = fact.select(
        "congestion_level",
        bin_index(F.col("speed"), SPEED_BAND_5_EDGES).alias("speed_band"),
        "hour",
        "weekday",
        "block_id",
        "is_weekend",
        F.col("time_slot").alias("cell_slot"),
        F.col("dt").alias("cell_dt"),
        F.col("hour").alias("cell_hour"),
        F.substring("dt", 1, 7).alias("month"),
        "speed",
        "exponent",
        "go_time",
        "golen",
    )
    return prepared.groupingSets([list(s) for s in _SETS], *_DIMENSIONS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("speed").alias("s_speed"),
        F.count("speed").alias("c_speed"),
        F.sum("exponent").alias("s_exp"),
        F.count("exponent").alias("c_exp"),
        F.sum("go_time").alias("s_go"),
        F.count("go_time").alias("c_go"),
        F.count_if(F.col("exponent") > cfg.heavy_exponent).alias("heavy"),
    )


def _gid(dims: list[str]) -> int:
    """grouping_id of a set: bit i (from the left) is 1 when dimension i is not grouped."""
    gid = 0
    for d in _DIMENSIONS:
        gid = (gid << 1) | (0 if d in dims else 1)
    return gid


def _mean(s: str, c: str) -> F.Column:
    return round_half_up(F.try_divide(F.col(s), F.col(c)), 2)


def _points(df: DataFrame, chart: str, position: F.Column, label: F.Column, series: dict[str, F.Column]) -> DataFrame:
    names = list(series)
    base = df.select(
        position.cast("int").alias("position"),
        label.cast("string").alias("label"),
        *[v.cast("double").alias(f"_v{i}") for i, v in enumerate(series.values())],
    )
    points = F.array(*[F.struct(F.lit(n).alias("series"), F.col(f"_v{i}").alias("value")) for i, n in enumerate(names)])
    return base.select(
        F.lit(chart).alias("chart"), "position", "label", F.inline(points)
    )


def dashboard_datasets(fact: DataFrame, cfg: TrafficConfig = DEFAULT, k_hours: int = 5, k_blocks: int = 10,
                       min_block_records: int = 10000) -> DataFrame:
    """All twelve chart data sets as (chart, position, label, series, value) rows."""
    g = stored(_grouped(fact, cfg))
    # Every fact row falls in exactly one group of a dimension, so a dimension's counts sum
    # to the total and shares need no join with the grand total.
    total = F.sum("n").over(Window.partitionBy())

    def part(dims: list[str]) -> DataFrame:
        return g.where(F.col("gid") == _gid(dims))

    def ranked(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
        # Row numbers over at most k rows, after the top-k cut.
        top = df.orderBy(*order).limit(k)
        return top.withColumn("_pos", F.row_number().over(Window.orderBy(*order)))

    levels = part(["congestion_level"])
    level_pos = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("congestion_level")))
    charts = [
        _points(
            levels, "congestion_distribution", level_pos, F.col("congestion_level"),
            {"record_count": F.col("n"), "percentage": percent(F.col("n"), total)},
        ),
        _points(
            part(["speed_band"]), "speed_bands", F.col("speed_band"),
            F.element_at(F.array(*[F.lit(x) for x in SPEED_BAND_5_LABELS]), F.col("speed_band") + 1),
            {"count": F.col("n"), "percentage": percent(F.col("n"), total)},
        ),
    ]
    hours = part(["hour"]).withColumn("avg_speed", _mean("s_speed", "c_speed"))
    charts.append(_points(hours, "hourly_pattern", F.col("hour"), F.col("hour"),
                          {"traffic_volume": F.col("n"), "avg_speed": F.col("avg_speed"),
                           "avg_exponent": _mean("s_exp", "c_exp")}))
    slow = ranked(hours, [F.col("avg_speed").asc_nulls_last(), F.col("hour")], k_hours)
    charts.append(_points(slow, "slowest_hours", F.col("_pos"), F.col("hour"), {"avg_speed": F.col("avg_speed")}))
    busy = ranked(hours, [F.col("n").desc(), F.col("hour")], k_hours)
    charts.append(_points(busy, "busiest_hours", F.col("_pos"), F.col("hour"), {"traffic_volume": F.col("n")}))
    charts.append(_points(part(["weekday"]), "weekday_pattern", F.col("weekday"),
                          F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_NAMES]), F.col("weekday")),
                          {"traffic_volume": F.col("n"), "avg_speed": _mean("s_speed", "c_speed"),
                           "heavy_congestion_rate": percent(F.col("heavy"), F.col("n"))}))
    block_rows = part(["block_id"]).withColumn("avg_exponent", _mean("s_exp", "c_exp"))
    congested = ranked(block_rows.where(F.col("n") > min_block_records),
                       [F.col("avg_exponent").desc_nulls_last(), F.col("block_id")], k_blocks)
    charts.append(_points(congested, "congested_blocks", F.col("_pos"), F.col("block_id"),
                          {"avg_exponent": F.col("avg_exponent"), "record_count": F.col("n")}))
    busiest_blocks = ranked(block_rows, [F.col("n").desc(), F.col("block_id")], k_blocks)
    charts.append(_points(busiest_blocks, "busy_blocks", F.col("_pos"), F.col("block_id"),
                          {"record_count": F.col("n"), "avg_speed": _mean("s_speed", "c_speed")}))
    charts.append(_points(part(["is_weekend"]), "weekend_compare", F.when(F.col("is_weekend"), 1).otherwise(0),
                          F.when(F.col("is_weekend"), F.lit(WEEKEND)).otherwise(F.lit(WORKDAY)),
                          {"total_records": F.col("n"), "avg_speed": _mean("s_speed", "c_speed"),
                           "avg_exponent": _mean("s_exp", "c_exp"),
                           "heavy_congestion_rate": percent(F.col("heavy"), F.col("n"))}))
    cells = part(["cell_slot", "cell_dt", "cell_hour"]).groupBy("cell_slot").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("cells"), F.sum("s_speed").alias("s_speed"),
        F.sum("c_speed").alias("c_speed"), F.sum("s_exp").alias("s_exp"), F.sum("c_exp").alias("c_exp"))
    slot_pos = (F.when(F.col("cell_slot") == MORNING_PEAK, 1).when(F.col("cell_slot") == EVENING_PEAK, 2)
                .when(F.col("cell_slot") == OFF_PEAK, 3).otherwise(4))
    charts.append(_points(cells, "peak_period_profile", slot_pos, F.col("cell_slot"),
                          {"volume_per_hour": round_half_up(F.try_divide(F.col("n"), F.col("cells")), 2),
                           "avg_speed": _mean("s_speed", "c_speed"), "avg_exponent": _mean("s_exp", "c_exp")}))
    # For the whole table only, so apart from the groups; without readings there is no chart.
    pairs = {"speed_exponent_corr": ("speed", "exponent"), "speed_gotime_corr": ("speed", "go_time"),
             "exponent_gotime_corr": ("exponent", "go_time"), "speed_golen_corr": ("speed", "golen")}
    whole = fact.agg(F.count(F.lit(1)).alias("n"), *[pearson(x, y).alias(name) for name, (x, y) in pairs.items()])
    charts.append(_points(whole.where("n > 0"), "correlations", F.lit(0), F.lit("all"), {name: F.col(name) for name in pairs}))
    month_pos = F.row_number().over(Window.orderBy("month"))
    charts.append(_points(part(["month"]), "monthly_trend", month_pos, F.col("month"),
                          {"total_records": F.col("n"), "avg_speed": _mean("s_speed", "c_speed"),
                           "avg_exponent": _mean("s_exp", "c_exp")}))
    out = charts[0]
    for c in charts[1:]:
        out = out.unionByName(c)
    return out
