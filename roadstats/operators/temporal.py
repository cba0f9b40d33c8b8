"""Time-of-day, day-of-week and day-by-day profiles of the readings.

All profiles group on low-cardinality time keys (hour, weekday, slot, day), so a hot block
or hour only makes one partial aggregate per task bigger, never one task's input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, EVENING_PEAK, MORNING_PEAK, OFF_PEAK, TrafficConfig
from roadstats.functions.clean import with_fact_rows
from roadstats.functions.measures import (
    round_half_up,
    exact_quantiles,
    mean_where,
    percent,
    rate,
    rounded_mean,
    share_of_total,
)
from roadstats.functions.sqltext import pct, r

_HOURLY_COLUMNS = (
    "hour", "traffic_volume", "avg_speed", "avg_exponent", "avg_go_time", "median_speed", "max_speed", "min_speed",
)


def _hourly_base(fact: DataFrame, *extra: F.Column) -> DataFrame:
    return fact.groupBy("hour").agg(
        F.count(F.lit(1)).alias("traffic_volume"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        rounded_mean("go_time").alias("avg_go_time"),
        F.max("speed").alias("max_speed"),
        F.min("speed").alias("min_speed"),
        *extra,
    )


def hourly_pattern(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per hour of day: rows, mean speed/index/travel time, approximate median and extremes.

    The median comes from a mergeable percentile sketch built map-side, so an hour holding
    most rows still shuffles one sketch per task.
    """
    median = round_half_up(F.percentile_approx("speed", 0.5, cfg.percentile_accuracy), 2).alias("median_speed")
    return _hourly_base(fact, median).select(*_HOURLY_COLUMNS).orderBy("hour")


def hourly_pattern_exact(fact: DataFrame) -> DataFrame:
    """`hourly_pattern` with the exact lower nearest-rank median speed."""
    medians = exact_quantiles(fact, "speed", {"_median": 0.5}, ["hour"])
    return (
        _hourly_base(fact)
        .join(medians, "hour", "left")
        .withColumn("median_speed", round_half_up("_median", 2))
        .select(*_HOURLY_COLUMNS)
        .orderBy("hour")
    )


HOURLY_PATTERN_EXACT_SQL = with_fact_rows(
    "SELECT h.hour, traffic_volume, avg_speed, avg_exponent, avg_go_time, "
    f"{r('m.median')} AS median_speed, max_speed, min_speed FROM ("
    f"SELECT hour, count(*) AS traffic_volume, {r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent, "
    f"{r('avg(go_time)')} AS avg_go_time, max(speed) AS max_speed, min(speed) AS min_speed FROM fact GROUP BY hour) h "
    "JOIN (SELECT hour, min(speed) AS median FROM ("
    "SELECT hour, speed, sum(count(*)) OVER (PARTITION BY hour ORDER BY speed) AS cum, "
    "sum(count(*)) OVER (PARTITION BY hour) AS n FROM fact GROUP BY hour, speed) WHERE cum >= ceil(n * 0.5) "
    "GROUP BY hour) m ON h.hour = m.hour"
)


def peak_volume_hours(fact: DataFrame, k: int = 5, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """The k hours with the most readings, with their full hourly profile."""
    return busiest_of(hourly_pattern(fact, cfg), k)


def peak_congestion_hours(fact: DataFrame, k: int = 5, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """The k hours with the lowest rounded mean speed, with their full hourly profile."""
    return slowest_of(hourly_pattern(fact, cfg), k)


PEAK_CONGESTION_HOURS_SQL = f"SELECT * FROM ({HOURLY_PATTERN_EXACT_SQL}) ORDER BY avg_speed NULLS LAST, hour LIMIT 5"


def busiest_of(hourly: DataFrame, k: int = 5) -> DataFrame:
    """Top k rows of an hourly profile by volume, ties by hour."""
    return hourly.orderBy(F.col("traffic_volume").desc(), "hour").limit(k)


def slowest_of(hourly: DataFrame, k: int = 5) -> DataFrame:
    """Top k rows of an hourly profile by lowest mean speed, ties by hour."""
    return hourly.orderBy(F.col("avg_speed").asc_nulls_last(), "hour").limit(k)


def weekday_pattern(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per weekday (1 Sunday .. 7 Saturday): rows, means and heavy-congestion rate."""
    return (
        fact.groupBy("weekday", "weekday_name")
        .agg(
            F.count(F.lit(1)).alias("traffic_volume"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
            rounded_mean("go_time").alias("avg_go_time"),
            rate(F.col("exponent") > cfg.heavy_exponent).alias("heavy_congestion_rate"),
        )
        .orderBy("weekday")
    )


WEEKDAY_PATTERN_SQL = with_fact_rows(
    f"SELECT weekday, weekday_name, count(*) AS traffic_volume, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, {r('avg(go_time)')} AS avg_go_time, "
    f"{pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} AS heavy_congestion_rate "
    "FROM fact GROUP BY 1, 2"
)


def _peak_speeds(cfg: TrafficConfig) -> list[F.Column]:
    return [
        mean_where(F.col("hour").between(*cfg.morning_peak), "speed").alias("morning_peak_speed"),
        mean_where(F.col("hour").between(*cfg.evening_peak), "speed").alias("evening_peak_speed"),
    ]


def daily_trend(fact: DataFrame, days: int = 30, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per local day: rows, mean speed and index, peak-hour speeds; the earliest `days` days."""
    return (
        fact.groupBy("dt", "weekday_name")
        .agg(
            F.count(F.lit(1)).alias("daily_volume"),
            rounded_mean("speed").alias("daily_avg_speed"),
            rounded_mean("exponent").alias("daily_avg_exponent"),
            *_peak_speeds(cfg),
        )
        .orderBy("dt")
        .limit(days)
    )


DAILY_TREND_SQL = with_fact_rows(
    f"SELECT dt, weekday_name, count(*) AS daily_volume, {r('avg(speed)')} AS daily_avg_speed, "
    f"{r('avg(exponent)')} AS daily_avg_exponent, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 7 AND 9)')} AS morning_peak_speed, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 17 AND 19)')} AS evening_peak_speed "
    "FROM fact GROUP BY 1, 2 ORDER BY dt LIMIT 30"
)


def slot_order(slot: F.Column) -> F.Column:
    """Presentation order of the time slots: morning peak, evening peak, then off-peak."""
    return F.when(slot == MORNING_PEAK, 1).when(slot == EVENING_PEAK, 2).when(slot == OFF_PEAK, 9).otherwise(5)


def time_slot_distribution(fact: DataFrame) -> DataFrame:
    """Per time slot: rows, share, mean speed and index; morning, evening, then off-peak."""
    return (
        fact.groupBy("time_slot")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
        )
        .select(
            "time_slot",
            "record_count",
            share_of_total("record_count").alias("percentage"),
            "avg_speed",
            "avg_exponent",
        )
        .orderBy(slot_order(F.col("time_slot")), "time_slot")
    )


TIME_SLOT_DISTRIBUTION_SQL = with_fact_rows(
    f"SELECT time_slot, count(*) AS record_count, {pct('count(*)', 'sum(count(*)) OVER ()')} AS percentage, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent FROM fact GROUP BY 1"
)


def time_slot_distribution_custom(fact: DataFrame, slots: DataFrame) -> DataFrame:
    """Per slot of a slot table (slot_name, first_hour, last_hour, sort_order).

    A reading belongs to every slot whose inclusive hour range holds its hour, and to a NULL
    slot when none does. The fact rows are first reduced to one partial aggregate per hour
    (at most 24 rows); only that tiny table meets the slot table, so the range match never
    touches the fact rows and nothing fact-sized is joined or broadcast.
    """
    hourly = fact.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("speed").alias("s_speed"),
        F.count("speed").alias("c_speed"),
        F.sum("exponent").alias("s_exp"),
        F.count("exponent").alias("c_exp"),
    )
    lo = F.greatest(F.col("first_hour"), F.lit(0))
    hi = F.least(F.col("last_hour"), F.lit(23))
    slot_hours = slots.select(
        "slot_name",
        "sort_order",
        F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>"))).alias("hour"),
    )
    hourly = hourly.withColumn("_all", F.sum("n").over(Window.partitionBy()))
    by_slot = hourly.join(slot_hours, "hour", "left").groupBy("slot_name", "sort_order").agg(
        F.sum("n").alias("record_count"),
        F.max("_all").alias("_all"),
        round_half_up(F.try_divide(F.sum("s_speed"), F.sum("c_speed")), 2).alias("avg_speed"),
        round_half_up(F.try_divide(F.sum("s_exp"), F.sum("c_exp")), 2).alias("avg_exponent"),
    )
    return by_slot.select(
        "slot_name",
        F.col("sort_order").cast("int").alias("sort_order"),
        "record_count",
        percent(F.col("record_count"), F.col("_all")).alias("percentage"),
        "avg_speed",
        "avg_exponent",
    ).orderBy(F.col("sort_order").asc_nulls_last(), "slot_name")


TIME_SLOT_DISTRIBUTION_CUSTOM_SQL = with_fact_rows(
    "SELECT s.slot_name, s.sort_order, count(*) AS record_count, "
    f"{pct('count(*)', '(SELECT count(*) FROM fact)')} AS percentage, "
    f"{r('avg(f.speed)')} AS avg_speed, {r('avg(f.exponent)')} AS avg_exponent "
    "FROM fact f LEFT JOIN time_slots s ON f.hour BETWEEN s.first_hour AND s.last_hour "
    "GROUP BY 1, 2"
)


def quarter_hour_profile(fact: DataFrame, limit: int = 48) -> DataFrame:
    """Per (hour, quarter hour) pooled over days: rows, mean speed and index; first `limit`."""
    time_point = F.concat(
        F.col("hour").cast("string"), F.lit(":"), F.lpad((F.col("quarter_hour") * 15).cast("string"), 2, "0")
    )
    return (
        fact.groupBy("hour", "quarter_hour")
        .agg(
            F.count(F.lit(1)).alias("traffic_volume"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
        )
        .select("hour", "quarter_hour", time_point.alias("time_point"), "traffic_volume", "avg_speed", "avg_exponent")
        .orderBy("hour", "quarter_hour")
        .limit(limit)
    )


QUARTER_HOUR_PROFILE_SQL = with_fact_rows(
    "SELECT hour, quarter_hour, CAST(hour AS VARCHAR) || ':' || lpad(CAST(quarter_hour * 15 AS VARCHAR), 2, '0') "
    f"AS time_point, count(*) AS traffic_volume, {r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent "
    "FROM fact GROUP BY 1, 2 ORDER BY 1, 2 LIMIT 48"
)


def volume_volatility(fact: DataFrame) -> DataFrame:
    """Day-to-day variability of each hour's reading count.

    Counts per (hour, day) present (absent cells are not zeros), then per hour the mean and
    sample deviation of those counts and their ratio (coefficient of variation).
    """
    cells = fact.groupBy("hour", "dt").agg(F.count(F.lit(1)).alias("n"))
    return (
        cells.groupBy("hour")
        .agg(F.avg("n").alias("_mean"), F.stddev_samp("n").alias("_sd"))
        .select(
            "hour",
            round_half_up(F.try_divide(F.col("_sd"), F.col("_mean")), 4).alias("cv_coefficient"),
            round_half_up("_mean", 0).alias("avg_volume"),
            round_half_up("_sd", 0).alias("stddev_volume"),
        )
        .orderBy("hour")
    )


VOLUME_VOLATILITY_SQL = with_fact_rows(
    f"SELECT hour, {r('stddev_samp(n) / avg(n)', 4)} AS cv_coefficient, {r('avg(n)', 0)} AS avg_volume, "
    f"{r('stddev_samp(n)', 0)} AS stddev_volume FROM (SELECT hour, dt, count(*) AS n FROM fact GROUP BY 1, 2) "
    "GROUP BY hour"
)


def peak_period_profile(fact: DataFrame) -> DataFrame:
    """Per time slot: readings per active (day, hour) cell, mean speed and index.

    Two stacked aggregations (per slot and cell, then per slot) instead of a distinct count,
    so the cells are counted from partial aggregates.
    """
    cells = fact.groupBy("time_slot", "dt", "hour").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("speed").alias("s_speed"),
        F.count("speed").alias("c_speed"),
        F.sum("exponent").alias("s_exp"),
        F.count("exponent").alias("c_exp"),
    )
    return (
        cells.groupBy("time_slot")
        .agg(
            round_half_up(F.try_divide(F.sum("n"), F.count(F.lit(1))), 2).alias("volume_per_hour"),
            round_half_up(F.try_divide(F.sum("s_speed"), F.sum("c_speed")), 2).alias("avg_speed"),
            round_half_up(F.try_divide(F.sum("s_exp"), F.sum("c_exp")), 2).alias("avg_exponent"),
        )
        .orderBy(slot_order(F.col("time_slot")), "time_slot")
    )


PEAK_PERIOD_PROFILE_SQL = with_fact_rows(
    f"SELECT time_slot, {r('count(*) / count(DISTINCT (dt, hour))')} AS volume_per_hour, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent FROM fact GROUP BY 1"
)


def weekday_hour_matrix(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Weekday x hour grid: rows, mean speed and index, heavy-congestion rate."""
    return fact.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).alias("traffic_volume"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        rate(F.col("exponent") > cfg.heavy_exponent).alias("heavy_congestion_rate"),
    ).orderBy("weekday", "hour")


WEEKDAY_HOUR_MATRIX_SQL = with_fact_rows(
    f"SELECT weekday, hour, count(*) AS traffic_volume, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, "
    f"{pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} AS heavy_congestion_rate FROM fact GROUP BY 1, 2"
)


def congestion_level_by_hour(fact: DataFrame) -> DataFrame:
    """Share of each congestion level within each hour of day, with its mean speed."""
    grouped = fact.groupBy("hour", "congestion_level").agg(
        F.count(F.lit(1)).alias("record_count"), rounded_mean("speed").alias("avg_speed")
    )
    hour_total = F.sum("record_count").over(Window.partitionBy("hour"))
    return grouped.select(
        "hour",
        "congestion_level",
        "record_count",
        percent(F.col("record_count"), hour_total).alias("percentage"),
        "avg_speed",
    ).orderBy("hour", "congestion_level")


CONGESTION_LEVEL_BY_HOUR_SQL = with_fact_rows(
    "SELECT hour, congestion_level, count(*) AS record_count, "
    f"{pct('count(*)', 'sum(count(*)) OVER (PARTITION BY hour)')} AS percentage, {r('avg(speed)')} AS avg_speed "
    "FROM fact GROUP BY 1, 2"
)


def period_slot_profile(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per five-minute slot of the day (`period` 1..288): readings, mean speed and index.

    The time-of-day profile for feeds whose timestamps carry only the day, where the slot
    number is the only time of day. `slot_start` is the slot's local start as 'HH:mm'; rows
    whose period is missing or out of range are left out.
    """
    minutes = (F.col("period") - 1) * 5
    start = F.format_string("%02d:%02d", (minutes / 60).cast("int"), (minutes % 60).cast("int"))
    return (
        fact.where(F.col("period").between(1, cfg.periods_per_day))
        .groupBy("period")
        .agg(
            F.count(F.lit(1)).alias("traffic_volume"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
        )
        .select("period", start.alias("slot_start"), "traffic_volume", "avg_speed", "avg_exponent")
        .orderBy("period")
    )


PERIOD_SLOT_PROFILE_SQL = with_fact_rows(
    "SELECT period, lpad(CAST((period - 1) * 5 // 60 AS VARCHAR), 2, '0') || ':' || "
    "lpad(CAST((period - 1) * 5 % 60 AS VARCHAR), 2, '0') AS slot_start, count(*) AS traffic_volume, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent "
    "FROM fact WHERE period BETWEEN 1 AND 288 GROUP BY period"
)


def hourly_speed_quantiles(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per hour of day: readings and approximate 5th, 50th and 95th percentile speed
    (observed values), from one mergeable sketch per hour and task."""
    q = F.percentile_approx("speed", [0.05, 0.5, 0.95], cfg.percentile_accuracy)
    return (
        fact.groupBy("hour")
        .agg(F.count(F.lit(1)).alias("traffic_volume"), q.alias("_q"))
        .select(
            "hour",
            "traffic_volume",
            F.col("_q")[0].alias("p05_speed"),
            F.col("_q")[1].alias("p50_speed"),
            F.col("_q")[2].alias("p95_speed"),
        )
        .orderBy("hour")
    )
