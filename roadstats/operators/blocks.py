"""Per-block (street segment) rankings and profiles.

The block key is skewed (one block may hold a large share of all rows). Every report here
aggregates per block with map-side partial aggregation first, so the hot block contributes
one partial row per task to the shuffle, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, EVENING_PEAK, MORNING_PEAK, OFF_PEAK, TrafficConfig
from roadstats.functions.clean import FACT_ROWS_SQL, epoch_seconds, with_fact_rows
from roadstats.functions.measures import (
    dense_row_number,
    exact_quantiles,
    mean_where,
    percent,
    rate,
    round_half_up,
    rounded_mean,
)
from roadstats.functions.sqltext import pct, r
from roadstats.operators.marts import day_type
from roadstats.session import stored


def congested_blocks(
    fact: DataFrame, k: int = 10, min_records: int = 10000, cfg: TrafficConfig = DEFAULT
) -> DataFrame:
    """The k blocks with the highest rounded mean index among blocks with > min_records rows."""
    return (
        fact.groupBy("block_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
            rounded_mean("go_time").alias("avg_go_time"),
            rate(F.col("exponent") > cfg.heavy_exponent).alias("severe_congestion_rate"),
        )
        .where(F.col("record_count") > min_records)
        .orderBy(F.col("avg_exponent").desc_nulls_last(), "block_id")
        .limit(k)
    )


CONGESTED_BLOCKS_SQL = with_fact_rows(
    f"SELECT block_id, count(*) AS record_count, {r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent, "
    f"{r('avg(go_time)')} AS avg_go_time, {pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} "
    "AS severe_congestion_rate FROM fact GROUP BY 1 HAVING count(*) > 10000 ORDER BY 4 DESC NULLS LAST, 1 LIMIT 10"
)


def busy_blocks(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k blocks with the most readings, with mean speed and index."""
    return (
        fact.groupBy("block_id")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
        )
        .orderBy(F.col("record_count").desc(), "block_id")
        .limit(k)
    )


BUSY_BLOCKS_SQL = with_fact_rows(
    f"SELECT block_id, count(*) AS record_count, {r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent "
    "FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def ultra_slow_blocks(fact: DataFrame, k: int = 5, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """The k blocks with the most readings below the ultra-slow speed (10 km/h)."""
    return (
        fact.where(F.col("speed") < cfg.ultra_slow_speed)
        .groupBy("block_id")
        .agg(
            F.count(F.lit(1)).alias("slow_count"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
        )
        .orderBy(F.col("slow_count").desc(), "block_id")
        .limit(k)
    )


ULTRA_SLOW_BLOCKS_SQL = with_fact_rows(
    f"SELECT block_id, count(*) AS slow_count, {r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent "
    "FROM fact WHERE speed < 10 GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5"
)


def block_peak_congestion(fact: DataFrame) -> DataFrame:
    """Per block: rows, mean index and mean speed in the morning peak, evening peak, off-peak.

    One pass with conditional aggregates (a pivot without a second shuffle).
    """
    aggs = []
    for prefix, slot in (("morning", MORNING_PEAK), ("evening", EVENING_PEAK), ("off", OFF_PEAK)):
        in_slot = F.col("time_slot") == slot
        aggs += [
            F.count_if(in_slot).alias(f"{prefix}_records"),
            mean_where(in_slot, "exponent").alias(f"{prefix}_exponent"),
            mean_where(in_slot, "speed").alias(f"{prefix}_speed"),
        ]
    return fact.groupBy("block_id").agg(*aggs)


BLOCK_PEAK_CONGESTION_SQL = with_fact_rows(
    "SELECT block_id, "
    + ", ".join(
        f"count(*) FILTER (WHERE time_slot = '{slot}') AS {p}_records, "
        f"{r(f'avg(exponent) FILTER (WHERE time_slot = {chr(39)}{slot}{chr(39)})')} AS {p}_exponent, "
        f"{r(f'avg(speed) FILTER (WHERE time_slot = {chr(39)}{slot}{chr(39)})')} AS {p}_speed"
        for p, slot in (("morning", "早高峰"), ("evening", "晚高峰"), ("off", "平峰"))
    )
    + " FROM fact GROUP BY 1"
)


def block_daily_trend(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per (block, day): rows, mean speed and index, heavy-congestion rate."""
    return fact.groupBy("block_id", "dt").agg(
        F.count(F.lit(1)).alias("daily_volume"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        rate(F.col("exponent") > cfg.heavy_exponent).alias("heavy_congestion_rate"),
    )


BLOCK_DAILY_TREND_SQL = with_fact_rows(
    f"SELECT block_id, dt, count(*) AS daily_volume, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, "
    f"{pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} AS heavy_congestion_rate FROM fact GROUP BY 1, 2"
)


def monthly_block_ranking(fact: DataFrame) -> DataFrame:
    """Blocks ranked by unrounded mean index within each month (highest first, NULL last)."""
    grouped = fact.groupBy(F.substring("dt", 1, 7).alias("month"), "block_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        F.avg("exponent").alias("_mean_exponent"),
    )
    ranked = dense_row_number(
        grouped,
        "rank_in_month",
        [F.col("_mean_exponent").desc_nulls_last(), F.col("block_id").asc()],
        partition=["month"],
    )
    return ranked.select("month", "block_id", "total_records", "avg_speed", "avg_exponent", "rank_in_month")


MONTHLY_BLOCK_RANKING_SQL = with_fact_rows(
    f"SELECT substr(dt, 1, 7) AS month, block_id, count(*) AS total_records, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, CAST(row_number() OVER (PARTITION BY substr(dt, 1, 7) "
    "ORDER BY avg(exponent) DESC NULLS LAST, block_id) AS INTEGER) AS rank_in_month FROM fact GROUP BY 1, 2"
)


def block_anomaly_rates(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per block: counts and rates (4 dp) of ultra-slow, ultra-fast, extremely congested rows."""
    counted = fact.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("speed") < cfg.ultra_slow_speed).alias("ultra_slow_count"),
        F.count_if(F.col("speed") > cfg.ultra_fast_speed).alias("ultra_fast_count"),
        F.count_if(F.col("exponent") > cfg.extreme_exponent).alias("extreme_congestion_count"),
    )
    n = F.col("total_records")
    return counted.select(
        "block_id",
        "total_records",
        "ultra_slow_count",
        percent(F.col("ultra_slow_count"), n, 4).alias("ultra_slow_rate"),
        "ultra_fast_count",
        percent(F.col("ultra_fast_count"), n, 4).alias("ultra_fast_rate"),
        "extreme_congestion_count",
        percent(F.col("extreme_congestion_count"), n, 4).alias("extreme_congestion_rate"),
    )


BLOCK_ANOMALY_RATES_SQL = with_fact_rows(
    "SELECT block_id, count(*) AS total_records, "
    f"count(*) FILTER (WHERE speed < 10) AS ultra_slow_count, {pct('count(*) FILTER (WHERE speed < 10)', 'count(*)', 4)} AS ultra_slow_rate, "
    f"count(*) FILTER (WHERE speed > 90) AS ultra_fast_count, {pct('count(*) FILTER (WHERE speed > 90)', 'count(*)', 4)} AS ultra_fast_rate, "
    f"count(*) FILTER (WHERE exponent > 9) AS extreme_congestion_count, "
    f"{pct('count(*) FILTER (WHERE exponent > 9)', 'count(*)', 4)} AS extreme_congestion_rate FROM fact GROUP BY 1"
)


def weekend_compare_by_block(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per (block, day type): rows, means, peak-hour speeds and heavy-congestion rate."""
    return fact.groupBy("block_id", "is_weekend").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        rounded_mean("go_time").alias("avg_go_time"),
        mean_where(F.col("hour").between(*cfg.morning_peak), "speed").alias("morning_peak_speed"),
        mean_where(F.col("hour").between(*cfg.evening_peak), "speed").alias("evening_peak_speed"),
        rate(F.col("exponent") > cfg.heavy_exponent).alias("heavy_congestion_rate"),
    ).select(
        "block_id",
        day_type(F.col("is_weekend")).alias("day_type"),
        "total_records",
        "avg_speed",
        "avg_exponent",
        "avg_go_time",
        "morning_peak_speed",
        "evening_peak_speed",
        "heavy_congestion_rate",
    )


WEEKEND_COMPARE_BY_BLOCK_SQL = with_fact_rows(
    "SELECT block_id, CASE WHEN is_weekend THEN '周末' ELSE '工作日' END AS day_type, count(*) AS total_records, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent, {r('avg(go_time)')} AS avg_go_time, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 7 AND 9)')} AS morning_peak_speed, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 17 AND 19)')} AS evening_peak_speed, "
    f"{pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} AS heavy_congestion_rate "
    "FROM fact GROUP BY block_id, is_weekend"
)


def block_speed_quantiles(fact: DataFrame) -> DataFrame:
    """Per block: rows and 5th, 50th and 95th percentile speed (observed values).

    Speeds are first counted per block and value, so a block with very many readings is
    spread over many tasks; the quantiles are exact.
    """
    volumes = fact.groupBy("block_id").agg(F.count(F.lit(1)).alias("total_records"))
    quantiles = exact_quantiles(fact, "speed", {"p05_speed": 0.05, "p50_speed": 0.5, "p95_speed": 0.95}, ["block_id"])
    return volumes.join(quantiles, "block_id", "left").select("block_id", "total_records", "p05_speed", "p50_speed", "p95_speed")


def block_hour_profile(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per (block, hour of day) pooled over days: rows, mean speed and index, heavy rate.

    Shows each street's worst hours; one grouped aggregation with map-side combining.
    """
    return fact.groupBy("block_id", "hour").agg(
        F.count(F.lit(1)).alias("traffic_volume"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        rate(F.col("exponent") > cfg.heavy_exponent).alias("heavy_congestion_rate"),
    )


BLOCK_HOUR_PROFILE_SQL = with_fact_rows(
    f"SELECT block_id, hour, count(*) AS traffic_volume, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, "
    f"{pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} AS heavy_congestion_rate FROM fact GROUP BY 1, 2"
)


def day_over_day_change(fact: DataFrame) -> DataFrame:
    """Per (block, day): mean speed and index and their change from the block's previous day
    with readings (NULL on its first day).

    Rows are first reduced to one per (block, day), so the window over a block's days holds
    at most one row per day however many readings the block has.
    """
    daily = fact.groupBy("block_id", "dt").agg(
        F.count(F.lit(1)).alias("daily_volume"),
        F.avg("speed").alias("_speed"),
        F.avg("exponent").alias("_exp"),
    )
    prev = Window.partitionBy("block_id").orderBy("dt")
    return daily.select(
        "block_id",
        "dt",
        "daily_volume",
        round_half_up("_speed", 2).alias("avg_speed"),
        round_half_up("_exp", 2).alias("avg_exponent"),
        round_half_up(F.col("_speed") - F.lag("_speed").over(prev), 2).alias("speed_change"),
        round_half_up(F.col("_exp") - F.lag("_exp").over(prev), 2).alias("exponent_change"),
    )


DAY_OVER_DAY_CHANGE_SQL = with_fact_rows(
    f"SELECT block_id, dt, n AS daily_volume, {r('s')} AS avg_speed, {r('e')} AS avg_exponent, "
    f"{r('s - lag(s) OVER (PARTITION BY block_id ORDER BY dt)')} AS speed_change, "
    f"{r('e - lag(e) OVER (PARTITION BY block_id ORDER BY dt)')} AS exponent_change "
    "FROM (SELECT block_id, dt, count(*) AS n, avg(speed) AS s, avg(exponent) AS e FROM fact GROUP BY 1, 2)"
)


def congestion_episodes(fact: DataFrame, slot_minutes: int = 5, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Per block, each run of consecutive time slots (five minutes by default) in which the
    block has at least one heavily congested reading (index above 8).

    Output: block_id, start_time (inclusive), end_time (exclusive), slots, readings (heavy
    readings in the run) and max_exponent. Rows are first reduced to distinct (block, slot)
    pairs, so the window that numbers a block's slots holds at most one row per slot of the
    time span, however many readings the block has. Runs are found by the gaps-and-islands
    rule: within a run, slot number minus its rank is constant.
    """
    seconds = epoch_seconds(F.col("event_time"))
    slot_len = slot_minutes * 60
    heavy = (
        fact.where(F.col("exponent") > cfg.heavy_exponent)
        .groupBy("block_id", F.floor(seconds / slot_len).alias("slot"))
        .agg(F.count(F.lit(1)).alias("n"), F.max("exponent").alias("peak"))
    )
    order = Window.partitionBy("block_id").orderBy("slot")
    islands = heavy.withColumn("_run", F.col("slot") - F.row_number().over(order))
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return islands.groupBy("block_id", "_run").agg(
        F.min("slot").alias("_first"),
        F.max("slot").alias("_last"),
        F.sum("n").alias("readings"),
        F.max("peak").alias("max_exponent"),
    ).select(
        "block_id",
        F.timestamp_add("SECOND", F.col("_first") * slot_len, epoch).alias("start_time"),
        F.timestamp_add("SECOND", (F.col("_last") + 1) * slot_len, epoch).alias("end_time"),
        (F.col("_last") - F.col("_first") + 1).cast("int").alias("slots"),
        "readings",
        "max_exponent",
    )


CONGESTION_EPISODES_SQL = with_fact_rows(
    "SELECT block_id, to_timestamp(min(slot) * 300)::TIMESTAMP AS start_time, "
    "to_timestamp((max(slot) + 1) * 300)::TIMESTAMP AS end_time, CAST(max(slot) - min(slot) + 1 AS INTEGER) AS slots, "
    "sum(n) AS readings, max(peak) AS max_exponent FROM ("
    "SELECT block_id, slot, n, peak, slot - row_number() OVER (PARTITION BY block_id ORDER BY slot) AS run FROM ("
    "SELECT block_id, CAST(floor(epoch(event_time) / 300) AS BIGINT) AS slot, count(*) AS n, max(exponent) AS peak "
    "FROM fact WHERE exponent > 8 GROUP BY 1, 2)) GROUP BY block_id, run"
)


def block_travel_time_reliability(fact: DataFrame) -> DataFrame:
    """Per block: mean, median and 95th percentile travel time and the buffer index.

    The buffer index, (p95 - mean) / mean of the travel time, is the extra time a driver must
    allow to arrive on time 19 times out of 20 (4 dp; NULL when the mean is 0). Percentiles
    are exact observed values; filled zero travel times count as values, as in the other
    travel-time figures.
    """
    means = fact.groupBy("block_id").agg(F.count(F.lit(1)).alias("total_records"), F.avg("go_time").alias("_mean"))
    quantiles = exact_quantiles(fact, "go_time", {"p50_go_time": 0.5, "p95_go_time": 0.95}, ["block_id"])
    return means.join(quantiles, "block_id", "left").select(
        "block_id",
        "total_records",
        round_half_up("_mean", 2).alias("avg_go_time"),
        "p50_go_time",
        "p95_go_time",
        round_half_up(F.try_divide(F.col("p95_go_time") - F.col("_mean"), F.col("_mean")), 4).alias("buffer_index"),
    )


def reload_audit(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """Per re-delivered day and block: readings and means before and after a day reload.

    `loaded` is the fact table before the reload, `batch` the re-delivered fact rows. Both
    sides are reduced to one row per (day, block) before they meet, the loaded side only for
    the batch's days (a semi join on the day), so the full outer join pairs small aggregates,
    never fact rows. A block missing on one side has 0 readings and NULL means there.
    """

    def per_block_day(df: DataFrame, tag: str) -> DataFrame:
        return df.groupBy("dt", "block_id").agg(
            F.count(F.lit(1)).alias(f"readings_{tag}"),
            F.avg("speed").alias(f"_speed_{tag}"),
            F.avg("exponent").alias(f"_exp_{tag}"),
        )

    after = per_block_day(batch, "after")
    # Stored, so that Spark knows their size: few days are broadcast, and no reading is moved.
    days = stored(after.select("dt").distinct())
    before = per_block_day(loaded.join(days, "dt", "left_semi"), "before")
    both = before.join(after, ["dt", "block_id"], "full")
    return both.select(
        "dt",
        "block_id",
        F.coalesce("readings_before", F.lit(0)).alias("readings_before"),
        F.coalesce("readings_after", F.lit(0)).alias("readings_after"),
        round_half_up("_speed_before", 2).alias("avg_speed_before"),
        round_half_up("_speed_after", 2).alias("avg_speed_after"),
        round_half_up(F.col("_speed_after") - F.col("_speed_before"), 2).alias("speed_change"),
        round_half_up("_exp_before", 2).alias("avg_exponent_before"),
        round_half_up("_exp_after", 2).alias("avg_exponent_after"),
        round_half_up(F.col("_exp_after") - F.col("_exp_before"), 2).alias("exponent_change"),
    )


RELOAD_AUDIT_SQL = with_fact_rows(
    "SELECT coalesce(b.dt, a.dt) AS dt, coalesce(b.block_id, a.block_id) AS block_id, "
    "coalesce(b.n, 0) AS readings_before, coalesce(a.n, 0) AS readings_after, "
    f"{r('b.s')} AS avg_speed_before, {r('a.s')} AS avg_speed_after, {r('a.s - b.s')} AS speed_change, "
    f"{r('b.e')} AS avg_exponent_before, {r('a.e')} AS avg_exponent_after, {r('a.e - b.e')} AS exponent_change "
    "FROM (SELECT dt, block_id, count(*) AS n, avg(speed) AS s, avg(exponent) AS e FROM fact "
    "WHERE dt IN (SELECT dt FROM batch_fact) GROUP BY 1, 2) b "
    "FULL JOIN (SELECT dt, block_id, count(*) AS n, avg(speed) AS s, avg(exponent) AS e FROM batch_fact "
    "GROUP BY 1, 2) a ON a.dt = b.dt AND a.block_id = b.block_id"
).replace(
    "WITH fact AS (",
    "WITH batch_fact AS (" + FACT_ROWS_SQL.replace("FROM readings", "FROM redelivered_readings") + "), fact AS (",
    1,
)


def block_slow_share(fact: DataFrame, factor: float = 1.5) -> DataFrame:
    """Per block: share of readings whose travel time exceeds `factor` times the block's
    median travel time (an observed value).

    Readings are first counted per block and travel time, so the medians are joined with
    those counts and a block with very many readings does not land in one task.
    """
    medians = exact_quantiles(fact, "go_time", {"median_go_time": 0.5}, ["block_id"])
    times = fact.groupBy("block_id", "go_time").agg(F.count(F.lit(1)).alias("n"))
    slow = F.when(F.col("go_time") > F.col("median_go_time") * factor, F.col("n")).otherwise(0)
    counted = times.join(medians, "block_id").groupBy("block_id", "median_go_time").agg(
        F.sum("n").alias("total_records"), F.sum(slow).alias("slow_count")
    )
    return counted.select(
        "block_id",
        "total_records",
        "median_go_time",
        "slow_count",
        percent(F.col("slow_count"), F.col("total_records")).alias("slow_share"),
    )
