"""The base reports of the exports from two scans of the fact table.

One aggregation with grouping sets (congestion level, hour, weekday, block, day type, time
slot, speed bin, and the whole table) yields every count, sum and extreme the base
reports need; a second, small pass builds the percentile sketches for each hour and for
the whole table (kept out of the grouping sets so that no sketch is ever built per block).
The correlations, needed for the whole table only, are an
aggregate of their own. Both grouped results have one row per group and are stored; every base report is then
a projection of them. The numbers equal those of the standalone reports in
`roadstats.operators` (the percentiles within the sketch's accuracy).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.measures import bin_index, merge_single_rows, percent, round_half_up
from roadstats.operators.distributions import SPEED_BIN_EDGES, SPEED_BIN_LABELS
from roadstats.operators.marts import day_type
from roadstats.operators.stats import BASIC_STATS_COLUMNS, SPEED_QUANTILES, correlations
from roadstats.operators.temporal import slot_order
from roadstats.session import stored

_DIMS = ("congestion_level", "hour", "weekday", "weekday_name", "block_id", "is_weekend", "time_slot", "speed_bin")
_SETS = (
    ("congestion_level",),
    ("hour",),
    ("weekday", "weekday_name"),
    ("block_id",),
    ("is_weekend",),
    ("time_slot",),
    ("speed_bin",),
    (),
)


def _gid(dims: tuple[str, ...]) -> int:
    gid = 0
    for d in _DIMS:
        gid = (gid << 1) | (0 if d in dims else 1)
    return gid


def _mean(s: str, c: str) -> F.Column:
    return round_half_up(F.try_divide(F.col(s), F.col(c)), 2)


def base_reports_from_profile(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> dict[str, DataFrame]:
    """The base reports of `roadstats.plans.exports.base_reports`, from two scans."""
    hour = F.col("hour")
    prepared = fact.select(
        *[c for c in _DIMS if c != "speed_bin"],
        bin_index(F.col("speed"), SPEED_BIN_EDGES).alias("speed_bin"),
        "speed",
        "exponent",
        "go_time",
        "golen",
        F.to_date("dt").alias("day"),
        F.when(hour.between(*cfg.morning_peak), F.col("speed")).alias("morning_speed"),
        F.when(hour.between(*cfg.evening_peak), F.col("speed")).alias("evening_speed"),
    )
    g = stored(
        prepared.groupingSets([list(s) for s in _SETS], *_DIMS).agg(
            F.grouping_id().alias("gid"),
            F.count(F.lit(1)).alias("n"),
            F.sum("speed").alias("s_speed"),
            F.count("speed").alias("c_speed"),
            F.sum("exponent").alias("s_exp"),
            F.count("exponent").alias("c_exp"),
            F.sum("go_time").alias("s_go"),
            F.count("go_time").alias("c_go"),
            F.sum("golen").alias("s_golen"),
            F.max("speed").alias("max_speed"),
            F.min("speed").alias("min_speed"),
            F.max("exponent").alias("max_exponent"),
            F.min("exponent").alias("min_exponent"),
            F.stddev_samp("speed").alias("sd_speed"),
            F.count_if(F.col("exponent") > cfg.heavy_exponent).alias("heavy"),
            F.sum("morning_speed").alias("s_morning"),
            F.count("morning_speed").alias("c_morning"),
            F.sum("evening_speed").alias("s_evening"),
            F.count("evening_speed").alias("c_evening"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    sketches = stored(
        fact.groupingSets([["hour"], []], "hour").agg(
            F.grouping_id().alias("gid"),
            F.percentile_approx("speed", list(SPEED_QUANTILES.values()), cfg.percentile_accuracy).alias("q"),
        )
    )

    def part(*dims: str) -> DataFrame:
        return g.where(F.col("gid") == _gid(dims))

    total = F.sum("n").over(Window.partitionBy())
    whole = part()
    overall = whole.select(
        F.col("n").alias("total_records"),
        F.col("first_day").alias("_start"),
        F.col("last_day").alias("_end"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        round_half_up("sd_speed", 2).alias("speed_stddev"),
        "min_speed",
        "max_speed",
        _mean("s_exp", "c_exp").alias("avg_exponent"),
        "min_exponent",
        "max_exponent",
        _mean("s_go", "c_go").alias("avg_go_time"),
        round_half_up(F.col("s_go") / 3600, 2).alias("total_go_time_hours"),
        round_half_up(F.col("s_golen") / 1000, 2).alias("total_distance_km"),
    )
    blocks_row = part("block_id").agg(F.count(F.lit(1)).alias("total_blocks"))
    quantiles = sketches.where(F.col("gid") == 1).select(
        *[F.col("q")[i].alias(name) for i, name in enumerate(SPEED_QUANTILES)]
    )
    basic = merge_single_rows(overall, blocks_row, quantiles).withColumns(
        {
            "total_records": F.coalesce("total_records", F.lit(0)).cast("bigint"),
            "total_blocks": F.coalesce("total_blocks", F.lit(0)).cast("bigint"),
            "start_date": F.col("_start").cast("string"),
            "end_date": F.col("_end").cast("string"),
            "date_range_days": F.datediff("_end", "_start"),
        }
    ).select(*BASIC_STATS_COLUMNS)

    levels = part("congestion_level").select(
        "congestion_level",
        F.col("n").alias("record_count"),
        percent(F.col("n"), total).alias("percentage"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        _mean("s_exp", "c_exp").alias("avg_exponent"),
        _mean("s_go", "c_go").alias("avg_go_time"),
    ).orderBy(F.col("record_count").desc(), "congestion_level")

    medians = sketches.where(F.col("gid") == 0).select("hour", round_half_up(F.col("q")[1], 2).alias("median_speed"))
    hourly = part("hour").join(medians, "hour", "left").select(
        "hour",
        F.col("n").alias("traffic_volume"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        _mean("s_exp", "c_exp").alias("avg_exponent"),
        _mean("s_go", "c_go").alias("avg_go_time"),
        "median_speed",
        "max_speed",
        "min_speed",
    ).orderBy("hour")

    weekdays = part("weekday", "weekday_name").select(
        "weekday",
        "weekday_name",
        F.col("n").alias("traffic_volume"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        _mean("s_exp", "c_exp").alias("avg_exponent"),
        _mean("s_go", "c_go").alias("avg_go_time"),
        percent(F.col("heavy"), F.col("n")).alias("heavy_congestion_rate"),
    ).orderBy("weekday")

    block_rows = part("block_id").select(
        "block_id",
        F.col("n").alias("record_count"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        _mean("s_exp", "c_exp").alias("avg_exponent"),
        _mean("s_go", "c_go").alias("avg_go_time"),
        percent(F.col("heavy"), F.col("n")).alias("severe_congestion_rate"),
    )
    congested = (
        block_rows.where(F.col("record_count") > 10000)
        .orderBy(F.col("avg_exponent").desc_nulls_last(), "block_id")
        .limit(10)
    )
    busy = block_rows.orderBy(F.col("record_count").desc(), "block_id").limit(10).select(
        "block_id", "record_count", "avg_speed", "avg_exponent"
    )

    compare = part("is_weekend").orderBy(F.col("is_weekend").desc()).select(
        day_type(F.col("is_weekend")).alias("day_type"),
        F.col("n").alias("total_records"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        _mean("s_exp", "c_exp").alias("avg_exponent"),
        _mean("s_go", "c_go").alias("avg_go_time"),
        _mean("s_morning", "c_morning").alias("morning_peak_speed"),
        _mean("s_evening", "c_evening").alias("evening_peak_speed"),
        percent(F.col("heavy"), F.col("n")).alias("heavy_congestion_rate"),
    )

    slots = part("time_slot").select(
        "time_slot",
        F.col("n").alias("record_count"),
        percent(F.col("n"), total).alias("percentage"),
        _mean("s_speed", "c_speed").alias("avg_speed"),
        _mean("s_exp", "c_exp").alias("avg_exponent"),
    ).orderBy(slot_order(F.col("time_slot")), "time_slot")

    bins = part("speed_bin").select(
        "speed_bin",
        F.element_at(F.array(*[F.lit(x) for x in SPEED_BIN_LABELS]), F.col("speed_bin") + 1).alias("speed_range"),
        F.col("n").alias("count"),
        percent(F.col("n"), total).alias("percentage"),
    ).orderBy("speed_bin").drop("speed_bin")

    return {
        "basic_stats": basic,
        "congestion_distribution": levels,
        "hourly_pattern": hourly,
        "weekday_pattern": weekdays,
        "congested_blocks": congested,
        "busy_blocks": busy,
        "weekend_compare": compare,
        "time_slot_distribution": slots,
        "speed_histogram": bins,
        "correlations": correlations(fact),
    }
