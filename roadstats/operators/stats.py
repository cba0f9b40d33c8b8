"""One-row statistics over the fact table: overview, correlations, anomalies, day types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, WEEKEND, WORKDAY, TrafficConfig
from roadstats.functions.clean import with_fact_rows
from roadstats.functions.measures import (
    distinct_count_row,
    merge_single_rows,
    round_half_up,
    approx_quantiles,
    exact_quantiles,
    mean_where,
    pearson,
    percent,
    rate,
    rounded_mean,
)
from roadstats.functions.sqltext import corr, pct, r
from roadstats.operators.marts import day_type

# Speed quantiles of the overview, by output column.
SPEED_QUANTILES = {
    "p25_speed": 0.25,
    "p50_speed": 0.5,
    "p75_speed": 0.75,
    "p90_speed": 0.9,
    "p95_speed": 0.95,
    "p99_speed": 0.99,
}

BASIC_STATS_COLUMNS = (
    "total_records", "total_blocks", "start_date", "end_date", "date_range_days", "avg_speed", "speed_stddev",
    "min_speed", "max_speed", *SPEED_QUANTILES, "avg_exponent", "min_exponent", "max_exponent", "avg_go_time",
    "total_go_time_hours", "total_distance_km",
)


def _overview_aggs() -> list[F.Column]:
    return [
        F.count(F.lit(1)).alias("total_records"),
        # Dates are aggregated as dates (hash aggregation), not as strings.
        F.min(F.to_date("dt")).alias("_start"),
        F.max(F.to_date("dt")).alias("_end"),
        rounded_mean("speed").alias("avg_speed"),
        round_half_up(F.stddev_samp("speed"), 2).alias("speed_stddev"),
        F.min("speed").alias("min_speed"),
        F.max("speed").alias("max_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        F.min("exponent").alias("min_exponent"),
        F.max("exponent").alias("max_exponent"),
        rounded_mean("go_time").alias("avg_go_time"),
        round_half_up(F.sum("go_time") / 3600, 2).alias("total_go_time_hours"),
        round_half_up(F.sum("golen") / 1000, 2).alias("total_distance_km"),
    ]


def _finish_overview(*rows: DataFrame) -> DataFrame:
    merged = merge_single_rows(*rows)
    return merged.withColumns(
        {
            "start_date": F.col("_start").cast("string"),
            "end_date": F.col("_end").cast("string"),
            "date_range_days": F.datediff("_end", "_start"),
            "total_blocks": F.coalesce("total_blocks", F.lit(0)),
        }
    ).select(*BASIC_STATS_COLUMNS)


def basic_stats(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """One row: volume, blocks, date range, speed spread with approximate percentiles, index
    range, mean travel time and travel totals.

    The six percentiles share one mergeable sketch built map-side; the exact block count
    is a separate small aggregate merged into the row.
    """
    q = approx_quantiles("speed", tuple(SPEED_QUANTILES.values()), cfg.percentile_accuracy)
    agg = fact.agg(*_overview_aggs(), q.alias("_q"))
    agg = agg.select(
        *[c for c in agg.columns if c != "_q"],
        *[F.col("_q")[i].alias(name) for i, name in enumerate(SPEED_QUANTILES)],
    )
    return _finish_overview(agg, distinct_count_row(fact, "block_id", "total_blocks"))


def basic_stats_exact(fact: DataFrame) -> DataFrame:
    """`basic_stats` with exact lower nearest-rank speed percentiles."""
    return _finish_overview(
        fact.agg(*_overview_aggs()),
        exact_quantiles(fact, "speed", SPEED_QUANTILES),
        distinct_count_row(fact, "block_id", "total_blocks"),
    )


_QUANTILE_SQL = ", ".join(
    f"min(speed) FILTER (WHERE cum >= ceil(n * {q})) AS {name}" for name, q in SPEED_QUANTILES.items()
)

BASIC_STATS_EXACT_SQL = with_fact_rows(
    "SELECT total_records, total_blocks, start_date, end_date, date_range_days, avg_speed, speed_stddev, min_speed, "
    "max_speed, p25_speed, p50_speed, p75_speed, p90_speed, p95_speed, p99_speed, avg_exponent, min_exponent, "
    "max_exponent, avg_go_time, total_go_time_hours, total_distance_km FROM ("
    "SELECT count(*) AS total_records, count(DISTINCT block_id) AS total_blocks, min(dt) AS start_date, "
    "max(dt) AS end_date, CAST(date_diff('day', CAST(min(dt) AS DATE), CAST(max(dt) AS DATE)) AS INTEGER) "
    f"AS date_range_days, {r('avg(speed)')} AS avg_speed, {r('stddev_samp(speed)')} AS speed_stddev, "
    f"min(speed) AS min_speed, max(speed) AS max_speed, {r('avg(exponent)')} AS avg_exponent, "
    f"min(exponent) AS min_exponent, max(exponent) AS max_exponent, {r('avg(go_time)')} AS avg_go_time, "
    f"{r('sum(go_time) / 3600')} AS total_go_time_hours, {r('sum(golen) / 1000')} AS total_distance_km FROM fact) a, "
    f"(SELECT {_QUANTILE_SQL} FROM (SELECT speed, sum(count(*)) OVER (ORDER BY speed) AS cum, "
    "sum(count(*)) OVER () AS n FROM fact GROUP BY speed)) q"
)


def basic_stats_long(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Eight headline statistics as (metric, value) rows, values as doubles."""
    return long_form(basic_stats(fact, cfg))


def long_form(basic: DataFrame) -> DataFrame:
    """The eight headline metrics of a `basic_stats` row as (metric, value) rows."""
    wide = basic.select(
        *[
            F.col(src).cast("double").alias(dst)
            for src, dst in (
                ("total_records", "total_records"),
                ("total_blocks", "total_blocks"),
                ("avg_speed", "avg_speed"),
                ("avg_exponent", "avg_exponent"),
                ("max_speed", "max_speed"),
                ("min_speed", "min_speed"),
                ("p50_speed", "median_speed"),
                ("p95_speed", "p95_speed"),
            )
        ]
    )
    return wide.unpivot([], wide.columns, "metric", "value")


def correlations(fact: DataFrame) -> DataFrame:
    """Pearson correlations (4 dp) of speed, index, travel time and distance pairs."""
    return fact.agg(
        pearson("speed", "exponent").alias("speed_exponent_corr"),
        pearson("speed", "go_time").alias("speed_gotime_corr"),
        pearson("exponent", "go_time").alias("exponent_gotime_corr"),
        pearson("speed", "golen").alias("speed_golen_corr"),
    )


CORRELATIONS_SQL = with_fact_rows(
    f"SELECT {corr('speed', 'exponent')} AS speed_exponent_corr, {corr('speed', 'go_time')} AS speed_gotime_corr, "
    f"{corr('exponent', 'go_time')} AS exponent_gotime_corr, {corr('speed', 'golen')} AS speed_golen_corr FROM fact"
)


def anomaly_rates(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Counts and rates (percent of all rows, 4 dp) of ultra-slow, ultra-fast and extremely
    congested readings."""
    counted = fact.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("speed") < cfg.ultra_slow_speed).alias("ultra_slow_count"),
        F.count_if(F.col("speed") > cfg.ultra_fast_speed).alias("ultra_fast_count"),
        F.count_if(F.col("exponent") > cfg.extreme_exponent).alias("extreme_congestion_count"),
    )
    n = F.col("_n")
    return counted.select(
        "ultra_slow_count",
        percent(F.col("ultra_slow_count"), n, 4).alias("ultra_slow_rate"),
        "ultra_fast_count",
        percent(F.col("ultra_fast_count"), n, 4).alias("ultra_fast_rate"),
        "extreme_congestion_count",
        percent(F.col("extreme_congestion_count"), n, 4).alias("extreme_congestion_rate"),
    )


ANOMALY_RATES_SQL = with_fact_rows(
    f"SELECT count(*) FILTER (WHERE speed < 10) AS ultra_slow_count, "
    f"{pct('count(*) FILTER (WHERE speed < 10)', 'count(*)', 4)} AS ultra_slow_rate, "
    f"count(*) FILTER (WHERE speed > 90) AS ultra_fast_count, "
    f"{pct('count(*) FILTER (WHERE speed > 90)', 'count(*)', 4)} AS ultra_fast_rate, "
    f"count(*) FILTER (WHERE exponent > 9) AS extreme_congestion_count, "
    f"{pct('count(*) FILTER (WHERE exponent > 9)', 'count(*)', 4)} AS extreme_congestion_rate FROM fact"
)


def weekend_compare(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Weekend against working days: rows, means, peak-hour speeds, heavy-congestion rate."""
    return (
        fact.groupBy("is_weekend")
        .agg(
            F.count(F.lit(1)).alias("total_records"),
            rounded_mean("speed").alias("avg_speed"),
            rounded_mean("exponent").alias("avg_exponent"),
            rounded_mean("go_time").alias("avg_go_time"),
            mean_where(F.col("hour").between(*cfg.morning_peak), "speed").alias("morning_peak_speed"),
            mean_where(F.col("hour").between(*cfg.evening_peak), "speed").alias("evening_peak_speed"),
            rate(F.col("exponent") > cfg.heavy_exponent).alias("heavy_congestion_rate"),
        )
        .orderBy(F.col("is_weekend").desc())
        .select(
            day_type(F.col("is_weekend")).alias("day_type"),
            "total_records",
            "avg_speed",
            "avg_exponent",
            "avg_go_time",
            "morning_peak_speed",
            "evening_peak_speed",
            "heavy_congestion_rate",
        )
    )


WEEKEND_COMPARE_SQL = with_fact_rows(
    "SELECT CASE WHEN is_weekend THEN '周末' ELSE '工作日' END AS day_type, count(*) AS total_records, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent, {r('avg(go_time)')} AS avg_go_time, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 7 AND 9)')} AS morning_peak_speed, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 17 AND 19)')} AS evening_peak_speed, "
    f"{pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} AS heavy_congestion_rate FROM fact GROUP BY is_weekend"
)


def weekend_delta(compare: DataFrame) -> DataFrame:
    """One row comparing the weekend (W) and working-day (K) rows of `weekend_compare`.

    volume_diff = |W - K| rows; volume_ratio_pct = W/K x 100; speed_diff_pct = (W - K)/K x 100
    of mean speed; congestion_rate_diff = W - K heavy-congestion rate, in points. Computed in
    exact decimals from the rounded values and rounded half up to 1 dp. No row when either day
    type is missing. Weekend totals cover two days of the week against five.
    """

    def side(label: str, col: str) -> F.Column:
        return F.max(F.when(F.col("day_type") == label, F.col(col)))

    wide = compare.agg(
        side(WEEKEND, "total_records").alias("w_n"),
        side(WORKDAY, "total_records").alias("k_n"),
        # Rounded means and rates as narrow decimals, so the quotient keeps 15 decimals.
        side(WEEKEND, "avg_speed").cast("decimal(12,2)").alias("w_s"),
        side(WORKDAY, "avg_speed").cast("decimal(12,2)").alias("k_s"),
        side(WEEKEND, "heavy_congestion_rate").cast("decimal(12,2)").alias("w_r"),
        side(WORKDAY, "heavy_congestion_rate").cast("decimal(12,2)").alias("k_r"),
        F.count_if(F.col("day_type") == WEEKEND).alias("w_rows"),
        F.count_if(F.col("day_type") == WORKDAY).alias("k_rows"),
    )
    return wide.where((F.col("w_rows") > 0) & (F.col("k_rows") > 0)).select(
        F.abs(F.col("w_n") - F.col("k_n")).alias("volume_diff"),
        percent(F.col("w_n"), F.col("k_n"), 1).alias("volume_ratio_pct"),
        round_half_up(
            F.try_divide((F.col("w_s") - F.col("k_s")) * F.lit(100).cast("decimal(3,0)"), F.col("k_s")), 1
        ).cast("double").alias("speed_diff_pct"),
        F.round(F.col("w_r") - F.col("k_r"), 1).cast("double").alias("congestion_rate_diff"),
    )


_DAY_TYPE_ROWS_SQL = (
    "SELECT CASE WHEN is_weekend THEN '周末' ELSE '工作日' END AS day_type, count(*) AS total_records, "
    f"{r('avg(speed)')} AS avg_speed, {pct('count(*) FILTER (WHERE exponent > 8)', 'count(*)')} "
    "AS heavy_congestion_rate FROM fact GROUP BY is_weekend"
)

WEEKEND_DELTA_SQL = with_fact_rows(
    "SELECT abs(w.total_records - k.total_records) AS volume_diff, "
    f"{pct('w.total_records', 'k.total_records', 1)} AS volume_ratio_pct, "
    "round((w.avg_speed::DECIMAL(20,2) - k.avg_speed::DECIMAL(20,2)) * 100 "
    "/ NULLIF(k.avg_speed::DECIMAL(20,2), 0), 1)::DOUBLE AS speed_diff_pct, "
    "round(w.heavy_congestion_rate::DECIMAL(20,2) - k.heavy_congestion_rate::DECIMAL(20,2), 1)::DOUBLE "
    f"AS congestion_rate_diff FROM ({_DAY_TYPE_ROWS_SQL}) w, ({_DAY_TYPE_ROWS_SQL}) k "
    "WHERE w.day_type = '周末' AND k.day_type = '工作日'"
)


def kpi_cards(fact: DataFrame) -> DataFrame:
    """One row of dashboard headline figures."""
    figures = fact.agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        F.max("speed").alias("max_speed"),
        pearson("speed", "exponent").alias("speed_exponent_corr"),
    )
    return merge_single_rows(figures, distinct_count_row(fact, "block_id", "total_blocks")).select(
        "total_records",
        F.coalesce("total_blocks", F.lit(0)).alias("total_blocks"),
        "avg_speed",
        "avg_exponent",
        "max_speed",
        "speed_exponent_corr",
    )


KPI_CARDS_SQL = with_fact_rows(
    f"SELECT count(*) AS total_records, count(DISTINCT block_id) AS total_blocks, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, max(speed) AS max_speed, {corr('speed', 'exponent')} AS speed_exponent_corr "
    "FROM fact"
)
