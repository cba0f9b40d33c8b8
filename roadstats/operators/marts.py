"""The six summary marts published over the fact table.

Each mart is one grouped aggregation with map-side partial aggregation, so only one row per
group and task crosses the network however skewed the blocks are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, MORNING_PEAK, WEEKEND, WORKDAY, TrafficConfig
from roadstats.functions.clean import with_fact_rows
from roadstats.functions.measures import dense_row_number, round_half_up, rounded_mean
from roadstats.session import stored
from roadstats.functions.sqltext import r


def day_type(is_weekend) -> F.Column:
    return F.when(is_weekend, F.lit(WEEKEND)).otherwise(F.lit(WORKDAY))


def mart_exponent_daily(fact: DataFrame) -> DataFrame:
    """Per local day: mean (2 dp), largest and smallest congestion index."""
    return fact.groupBy("dt").agg(
        rounded_mean("exponent").alias("avg_exponent"),
        F.max("exponent").alias("max_exponent"),
        F.min("exponent").alias("min_exponent"),
    ).select(F.col("dt").alias("stat_date"), "avg_exponent", "max_exponent", "min_exponent")


MART_EXPONENT_DAILY_SQL = with_fact_rows(
    f"SELECT dt AS stat_date, {r('avg(exponent)')} AS avg_exponent, max(exponent) AS max_exponent, "
    "min(exponent) AS min_exponent FROM fact GROUP BY dt"
)


def block_profile(fact: DataFrame) -> DataFrame:
    """Per block: rows, rounded means and the unrounded mean index used for ranking."""
    return fact.groupBy("block_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
        F.avg("exponent").alias("_mean_exponent"),
    )


def mart_block_comprehensive(fact: DataFrame) -> DataFrame:
    """Per block: rows, mean speed and index, and a congestion rank.

    The rank orders by the unrounded mean index, highest first, NULL means last, ties by
    block id; ranks are distinct and gapless. Ranking is distributed (`dense_row_number`),
    so the number of blocks is not limited by one task.
    """
    ranked = dense_row_number(
        block_profile(fact),
        "rank_by_congestion",
        [F.col("_mean_exponent").desc_nulls_last(), F.col("block_id").asc()],
    )
    return ranked.select("block_id", "total_records", "avg_speed", "avg_exponent", "rank_by_congestion")


MART_BLOCK_COMPREHENSIVE_SQL = with_fact_rows(
    f"SELECT block_id, count(*) AS total_records, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent, "
    "CAST(row_number() OVER (ORDER BY avg(exponent) DESC NULLS LAST, block_id) AS INTEGER) AS rank_by_congestion "
    "FROM fact GROUP BY block_id"
)


def mart_hourly_detailed(fact: DataFrame) -> DataFrame:
    """Per local hour of day (pooled over days): rows, mean speed, mean index."""
    return fact.groupBy("hour").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
    )


MART_HOURLY_DETAILED_SQL = with_fact_rows(
    f"SELECT hour, count(*) AS total_records, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent FROM fact GROUP BY hour"
)


def mart_weekday_weekend_compare(fact: DataFrame) -> DataFrame:
    """Weekend (Saturday, Sunday) against working days: rows, mean speed, mean index."""
    return fact.groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
    ).select(day_type(F.col("is_weekend")).alias("day_type"), "total_records", "avg_speed", "avg_exponent")


MART_WEEKDAY_WEEKEND_COMPARE_SQL = with_fact_rows(
    "SELECT CASE WHEN is_weekend THEN '周末' ELSE '工作日' END AS day_type, count(*) AS total_records, "
    f"{r('avg(speed)')} AS avg_speed, {r('avg(exponent)')} AS avg_exponent FROM fact GROUP BY is_weekend"
)


def mart_peak_hour_analysis(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """One row: mean speed and index over the morning peak hours (07:00-09:59).

    A global aggregate, so the row exists even when no reading falls in the peak.
    """
    lo, hi = cfg.morning_peak
    in_peak = F.col("hour").between(lo, hi)
    return fact.agg(
        round_half_up(F.avg(F.when(in_peak, F.col("speed"))), 2).alias("avg_speed"),
        round_half_up(F.avg(F.when(in_peak, F.col("exponent"))), 2).alias("avg_exponent"),
    ).select(
        F.lit(MORNING_PEAK).alias("peak_type"),
        F.lit(f"{lo}:00-{hi}:00").alias("hour_range"),
        "avg_speed",
        "avg_exponent",
    )


MART_PEAK_HOUR_ANALYSIS_SQL = with_fact_rows(
    "SELECT '早高峰' AS peak_type, '7:00-9:00' AS hour_range, "
    f"{r('avg(speed) FILTER (WHERE hour BETWEEN 7 AND 9)')} AS avg_speed, "
    f"{r('avg(exponent) FILTER (WHERE hour BETWEEN 7 AND 9)')} AS avg_exponent FROM fact"
)


def mart_monthly_trend(fact: DataFrame) -> DataFrame:
    """Per calendar month ('yyyy-MM'): rows, mean speed, mean index."""
    return fact.groupBy(F.substring("dt", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("total_records"),
        rounded_mean("speed").alias("avg_speed"),
        rounded_mean("exponent").alias("avg_exponent"),
    )


MART_MONTHLY_TREND_SQL = with_fact_rows(
    f"SELECT substr(dt, 1, 7) AS month, count(*) AS total_records, {r('avg(speed)')} AS avg_speed, "
    f"{r('avg(exponent)')} AS avg_exponent FROM fact GROUP BY 1"
)

# Catalog table name of each mart, in publication order.
MARTS = (
    ("ads_exponent_daily", mart_exponent_daily),
    ("ads_block_comprehensive", mart_block_comprehensive),
    ("ads_hourly_detailed", mart_hourly_detailed),
    ("ads_weekday_weekend_compare", mart_weekday_weekend_compare),
    ("ads_peak_hour_analysis", mart_peak_hour_analysis),
    ("ads_monthly_trend", mart_monthly_trend),
)


def marts_in_one_pass(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> dict[str, DataFrame]:
    """All six marts from a single scan of the fact table, by catalog table name.

    One aggregation with grouping sets (day, block, hour, day type, month, and the whole
    table) computes every sum, count and extreme the marts need; each row is expanded once
    per set inside its scan task and combined map-side before the only shuffle. The grouped
    result (one row per group) is stored and each mart is a cheap projection of it, so
    publishing all marts reads the fact table once instead of six times.
    """
    return marts_of_groups(mart_groups(reading_sums(fact)), cfg)


#: Sums, counts and extremes from which every mart follows, and how groups of them are merged.
MEASURES = {
    "n": F.sum,
    "s_speed": F.sum,
    "c_speed": F.sum,
    "s_exp": F.sum,
    "c_exp": F.sum,
    "max_exponent": F.max,
    "min_exponent": F.min,
}
_DIMENSIONS = ["dt", "block_id", "hour", "is_weekend", "month"]


def reading_sums(fact: DataFrame) -> DataFrame:
    """Each fact row as a group of its own, with the columns of `day_cells`."""
    return fact.select(
        "dt",
        "block_id",
        "hour",
        "is_weekend",
        F.lit(1).cast("long").alias("n"),
        F.col("speed").alias("s_speed"),
        F.col("speed").isNotNull().cast("long").alias("c_speed"),
        F.col("exponent").alias("s_exp"),
        F.col("exponent").isNotNull().cast("long").alias("c_exp"),
        F.col("exponent").alias("max_exponent"),
        F.col("exponent").alias("min_exponent"),
    )


def day_cells(fact: DataFrame) -> DataFrame:
    """Sums per day, block and hour: all that the marts need of a day, in a few rows."""
    return reading_sums(fact).groupBy("dt", "block_id", "hour", "is_weekend").agg(*[merge(c).alias(c) for c, merge in MEASURES.items()])


def mart_groups(sums: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """The groups of all six marts, stored, from fact rows or cells (`reading_sums`, `day_cells`).

    `gid` tells which of the columns dt, block_id, hour, is_weekend and month is the group's.
    """
    in_peak = F.col("hour").between(*cfg.morning_peak)
    peaks = {f"{c[:2]}peak_{c[2:]}": F.when(in_peak, F.col(c)) for c in ("s_speed", "c_speed", "s_exp", "c_exp")}
    prepared = sums.withColumns({"month": F.substring("dt", 1, 7), **peaks})
    sets = [[d] for d in _DIMENSIONS] + [[]]
    merged = [merge(c).alias(c) for c, merge in MEASURES.items()] + [F.sum(c).alias(c) for c in peaks]
    return stored(prepared.groupingSets(sets, *_DIMENSIONS).agg(F.grouping_id().alias("gid"), *merged))


def group_id(dim: str | None) -> int:
    """The `gid` of groups by one dimension, or of the whole table."""
    return sum(1 << i for i, d in enumerate(reversed(_DIMENSIONS)) if d != dim)


def marts_of_groups(grouped: DataFrame, cfg: TrafficConfig = DEFAULT) -> dict[str, DataFrame]:
    """The six marts by catalog table name, each a projection of `mart_groups`."""
    lo, hi = cfg.morning_peak

    def part(dim: str | None) -> DataFrame:
        return grouped.where(F.col("gid") == group_id(dim))

    def mean(s: str, c: str, scale: int = 2) -> F.Column:
        return round_half_up(F.try_divide(F.col(s), F.col(c)), scale)

    def counts_and_means(df: DataFrame) -> list[F.Column]:
        return [
            F.col("n").alias("total_records"),
            mean("s_speed", "c_speed").alias("avg_speed"),
            mean("s_exp", "c_exp").alias("avg_exponent"),
        ]

    by_block = part("block_id").withColumn("_mean_exponent", F.try_divide(F.col("s_exp"), F.col("c_exp")))
    ranked = dense_row_number(
        by_block, "rank_by_congestion", [F.col("_mean_exponent").desc_nulls_last(), F.col("block_id").asc()]
    )
    whole = part(None)
    return {
        "ads_exponent_daily": part("dt").select(
            F.col("dt").alias("stat_date"),
            mean("s_exp", "c_exp").alias("avg_exponent"),
            "max_exponent",
            "min_exponent",
        ),
        "ads_block_comprehensive": ranked.select("block_id", *counts_and_means(ranked), "rank_by_congestion"),
        "ads_hourly_detailed": part("hour").select("hour", *counts_and_means(grouped)),
        "ads_weekday_weekend_compare": part("is_weekend").select(
            day_type(F.col("is_weekend")).alias("day_type"), *counts_and_means(grouped)
        ),
        "ads_peak_hour_analysis": whole.select(
            F.lit(MORNING_PEAK).alias("peak_type"),
            F.lit(f"{lo}:00-{hi}:00").alias("hour_range"),
            mean("s_peak_speed", "c_peak_speed").alias("avg_speed"),
            mean("s_peak_exp", "c_peak_exp").alias("avg_exponent"),
        ),
        "ads_monthly_trend": part("month").select("month", *counts_and_means(grouped)),
    }


def mart_rows(grouped: DataFrame, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """All marts' rows in one table, means unrounded: mart_name, item, total_records,
    avg_speed, avg_exponent, max_exponent, min_exponent. Columns a mart lacks are null."""
    kinds = {
        "ads_exponent_daily": ("dt", F.col("dt")),
        "ads_block_comprehensive": ("block_id", F.col("block_id")),
        "ads_hourly_detailed": ("hour", F.col("hour").cast("string")),
        "ads_weekday_weekend_compare": ("is_weekend", day_type(F.col("is_weekend"))),
        "ads_peak_hour_analysis": (None, F.lit(MORNING_PEAK)),
        "ads_monthly_trend": ("month", F.col("month")),
    }

    def of(*names: str) -> F.Column:
        return F.col("gid").isin([group_id(kinds[name][0]) for name in names])

    daily, peak = of("ads_exponent_daily"), of("ads_peak_hour_analysis")
    mean = lambda s, c: F.try_divide(F.col(s), F.col(c))
    return grouped.select(
        F.coalesce(*[F.when(of(name), F.lit(name)) for name in kinds]).alias("mart_name"),
        F.coalesce(*[F.when(of(name), item) for name, (_, item) in kinds.items()]).alias("item"),
        F.when(~daily & ~peak, F.col("n")).alias("total_records"),
        F.when(peak, mean("s_peak_speed", "c_peak_speed")).when(~daily, mean("s_speed", "c_speed")).alias("avg_speed"),
        F.when(peak, mean("s_peak_exp", "c_peak_exp")).otherwise(mean("s_exp", "c_exp")).alias("avg_exponent"),
        F.when(daily, F.col("max_exponent")).alias("max_exponent"),
        F.when(daily, F.col("min_exponent")).alias("min_exponent"),
    )
