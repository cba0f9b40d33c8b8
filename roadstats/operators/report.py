"""The summary document and the flat headline row of the final report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, WEEKEND, WORKDAY, TrafficConfig
from roadstats.functions.measures import approx_quantiles, distinct_count_row, merge_single_rows, round_half_up, share_of_total
from roadstats.operators.marts import day_type
from roadstats.operators.temporal import busiest_of
from roadstats.session import stored


def _cells(fact: DataFrame) -> DataFrame:
    """Counts and sums per block, hour, congestion level and day type: a few hundred rows per
    block at most. Every figure of the reports but the percentiles comes from them, so the
    readings are scanned once for all."""
    return stored(
        fact.groupBy("block_id", "hour", "congestion_level", "is_weekend").agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("speed").alias("s_speed"),
            F.count("speed").alias("c_speed"),
            F.sum("exponent").alias("s_exponent"),
            F.count("exponent").alias("c_exponent"),
            F.min(F.to_date("dt")).alias("first_day"),
            F.max(F.to_date("dt")).alias("last_day"),
        )
    )


def _mean(measure: str) -> F.Column:
    return round_half_up(F.try_divide(F.sum(f"s_{measure}"), F.sum(f"c_{measure}")), 2)


def _basic(fact: DataFrame, cells: DataFrame, cfg: TrafficConfig) -> DataFrame:
    """The reports' part of the `basic_stats` row."""
    whole = cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("total_records"),
        F.min("first_day").alias("start_date"),
        F.max("last_day").alias("end_date"),
        _mean("speed").alias("avg_speed"),
        _mean("exponent").alias("avg_exponent"),
    )
    speeds = fact.agg(approx_quantiles("speed", (0.5, 0.95), cfg.percentile_accuracy).alias("q"))
    speeds = speeds.select(F.col("q")[0].alias("p50_speed"), F.col("q")[1].alias("p95_speed"))
    return merge_single_rows(whole, distinct_count_row(cells, "block_id", "total_blocks"), speeds)


def _figures(basic: DataFrame) -> DataFrame:
    return basic.select(
        "total_records",
        "total_blocks",
        F.to_date("start_date").alias("start_date"),
        F.to_date("end_date").alias("end_date"),
        "avg_speed",
        "avg_exponent",
        "p50_speed",
        "p95_speed",
    )


def summary_report(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """One nested row: size, date range, means, p50/p95 speed, level shares, busiest hours."""
    cells = _cells(fact)
    levels = cells.groupBy("congestion_level").agg(F.sum("n").alias("record_count"))
    levels = levels.withColumn("percentage", share_of_total("record_count"))
    hours = cells.groupBy("hour").agg(F.sum("n").alias("traffic_volume"))
    return summary_from(_basic(fact, cells, cfg), levels, hours)


def summary_from(basic: DataFrame, distribution: DataFrame, hourly: DataFrame, k_hours: int = 5) -> DataFrame:
    """The summary document from a `basic_stats` row, the congestion distribution and the
    hourly profile (computed or read back from stored results).

    The two lists come from already-aggregated results (five levels, five hours), so
    `collect_list` only ever sees a handful of rows; their order is made explicit by sorting
    on a struct whose first field is the ordering key. The one-row parts are merged without
    a join.
    """
    levels = distribution.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("record_count")).alias("k"),
                    F.col("congestion_level").alias("level"),
                    F.col("percentage").alias("percentage"),
                )
            )
        ).alias("_levels")
    ).select(
        F.transform("_levels", lambda x: F.struct(x["level"].alias("level"), x["percentage"].alias("percentage")))
        .alias("congestion_distribution")
    )
    hours = busiest_of(hourly, k_hours).agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    (-F.col("traffic_volume")).alias("k"),
                    F.col("hour").alias("hour"),
                    F.col("traffic_volume").alias("volume"),
                )
            )
        ).alias("_hours")
    ).select(
        F.transform("_hours", lambda x: F.struct(x["hour"].alias("hour"), x["volume"].alias("volume")))
        .alias("peak_hours")
    )
    return merge_single_rows(_figures(basic), levels, hours).select(
        "total_records",
        "total_blocks",
        F.struct(
            F.col("start_date").cast("string").alias("start"), F.col("end_date").cast("string").alias("end")
        ).alias("date_range"),
        "avg_speed",
        "avg_exponent",
        "p50_speed",
        "p95_speed",
        F.coalesce(
            "congestion_distribution", F.array().cast("array<struct<level:string,percentage:double>>")
        ).alias("congestion_distribution"),
        F.coalesce("peak_hours", F.array().cast("array<struct<hour:int,volume:bigint>>")).alias("peak_hours"),
    )


def report_headline(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """The final report's figures as one flat row, with weekend and working-day mean speed
    (0 when that day type has no readings)."""
    cells = _cells(fact)
    days = cells.groupBy(day_type(F.col("is_weekend")).alias("day_type")).agg(_mean("speed").alias("avg_speed"))
    return headline_from(_basic(fact, cells, cfg), days)


def headline_from(basic: DataFrame, compare: DataFrame) -> DataFrame:
    """The headline row from a `basic_stats` row and the weekend comparison."""
    days = compare.agg(
        F.max(F.when(F.col("day_type") == WEEKEND, F.col("avg_speed"))).alias("weekend_avg_speed"),
        F.max(F.when(F.col("day_type") == WORKDAY, F.col("avg_speed"))).alias("weekday_avg_speed"),
    )
    return merge_single_rows(_figures(basic), days).select(
        "total_records",
        "total_blocks",
        F.col("start_date").cast("string").alias("start_date"),
        F.col("end_date").cast("string").alias("end_date"),
        "avg_speed",
        "avg_exponent",
        "p50_speed",
        "p95_speed",
        F.coalesce("weekend_avg_speed", F.lit(0.0)).alias("weekend_avg_speed"),
        F.coalesce("weekday_avg_speed", F.lit(0.0)).alias("weekday_avg_speed"),
    )
