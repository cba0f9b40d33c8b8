"""Raw-to-fact cleaning as column expressions.

`build_fact` turns raw readings into fact rows with one filter and one projection: no
shuffle, no Python, so it runs inside a single whole-stage-codegen span right after the scan
and Catalyst pushes the two not-null checks into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.config import (
    CONGESTION_EDGES,
    CONGESTION_LEVELS,
    DEFAULT,
    EVENING_PEAK,
    MORNING_PEAK,
    OFF_PEAK,
    WEEKDAY_NAMES,
    TrafficConfig,
)
from roadstats.schema import FACT_COLUMNS

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def missing_to_null(text: Column) -> Column:
    """Trim a text id; empty text and the Hive null marker `\\N` become NULL."""
    trimmed = F.trim(text)
    return F.when((trimmed == "") | (trimmed == "\\N"), F.lit(None)).otherwise(trimmed)


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL, since Spark orders NaN above every number."""
    return F.nanvl(value, F.lit(None).cast("double"))


def impute_speed(speed: Column, default: float = DEFAULT.default_speed) -> Column:
    """A missing, zero or negative speed becomes `default`; there is no upper bound."""
    return F.when(speed > 0, speed).otherwise(F.lit(float(default)))


def fill_zero(value: Column) -> Column:
    """A missing travel distance or time becomes 0; negatives pass through."""
    return F.coalesce(value, F.lit(0.0))


def clamp_exponent(exponent: Column, lo: float = 0.0, hi: float = 10.0) -> Column:
    """Clamp the index into [lo, hi]; NULL stays NULL (unlike least/greatest)."""
    return (
        F.when(exponent < lo, F.lit(float(lo)))
        .when(exponent > hi, F.lit(float(hi)))
        .otherwise(exponent)
    )


#: Epoch milliseconds from the year 1 to the year 9999, a day short at each end.
_TIME_RANGE = (-62_135_510_400_000, 253_402_214_400_000)


def event_time(time_stamp: Column, tz: str = DEFAULT.tz) -> Column:
    """Local wall-clock time of epoch milliseconds, truncated to whole seconds.

    `from_utc_timestamp` shifts the instant by the zone's offset at that instant, and its raw
    microseconds are placed on a zone-less epoch, so the result does not depend on the session
    time zone. This is about three times cheaper per row than `convert_timezone` on a
    zone-less value, and gives the same wall-clock time (daylight-saving zones included).

    An instant outside the years 1 to 9999, such as one in nanoseconds, has no local time: the
    reading stays, with NULL in the columns that derive from it.
    """
    seconds = F.when(time_stamp.between(*_TIME_RANGE), F.floor(time_stamp / F.lit(1000)))
    shifted = F.from_utc_timestamp(F.timestamp_seconds(seconds), tz)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), F.expr(_EPOCH_NTZ))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from one zone-less time to another.

    `timestamp_diff` would read both in the session's zone, where a time that daylight saving
    skips becomes another one.
    """
    return (end - start).cast("interval second").cast("bigint")


def epoch_seconds(time: Column) -> Column:
    """Seconds of a zone-less time since 1970-01-01 00:00:00."""
    return seconds_between(F.expr(_EPOCH_NTZ), time)


def event_time_from_period(
    local_time: Column, period: Column, minutes: int, periods_per_day: int = 288
) -> Column:
    """Local midnight of `local_time` plus (period - 1) slots; other periods keep `local_time`."""
    midnight = F.to_date(local_time).cast("timestamp_ntz")
    slotted = F.timestamp_add("MINUTE", (period - 1) * F.lit(minutes), midnight)
    return F.when(period.between(1, periods_per_day), slotted).otherwise(local_time)


def weekday_name(weekday: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), weekday)


def time_slot(hour: Column, cfg: TrafficConfig = DEFAULT) -> Column:
    return (
        F.when(hour.between(*cfg.morning_peak), F.lit(MORNING_PEAK))
        .when(hour.between(*cfg.evening_peak), F.lit(EVENING_PEAK))
        .otherwise(F.lit(OFF_PEAK))
    )


def congestion_level(exponent: Column) -> Column:
    """Five upper-inclusive bands of the unclamped index; NULL falls into the last band."""
    expr = None
    for edge, label in zip(CONGESTION_EDGES, CONGESTION_LEVELS):
        expr = (F.when if expr is None else expr.when)(exponent <= edge, F.lit(label))
    return expr.otherwise(F.lit(CONGESTION_LEVELS[-1]))


def normalize_raw(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw readings with ids trimmed and NaN as NULL; missing ids become NULL. Columns named in
    `keep` follow as they are."""
    return raw.select(
        missing_to_null(F.col("block_id")).alias("block_id"),
        nan_to_null(F.col("speed").cast("double")).alias("speed"),
        nan_to_null(F.col("golen").cast("double")).alias("golen"),
        F.col("time_stamp").cast("bigint").alias("time_stamp"),
        F.col("period").cast("int").alias("period"),
        nan_to_null(F.col("exponent").cast("double")).alias("exponent"),
        nan_to_null(F.col("go_time").cast("double")).alias("go_time"),
        *keep,
    )


def build_fact(raw: DataFrame, cfg: TrafficConfig = DEFAULT, keep: Sequence[str] = ()) -> DataFrame:
    """Clean raw readings into fact rows.

    Rows without a block id or timestamp are dropped; every other raw row gives exactly one
    fact row (repeats stay). See `roadstats.schema.FACT_SCHEMA` for the columns.
    Columns of `raw` named in `keep` follow them unchanged.
    """
    r = normalize_raw(raw, keep).where(F.col("block_id").isNotNull() & F.col("time_stamp").isNotNull())
    local = event_time(F.col("time_stamp"), cfg.tz)
    if cfg.period_minutes:
        local = event_time_from_period(local, F.col("period"), cfg.period_minutes, cfg.periods_per_day)
    staged = r.select(
        "block_id",
        impute_speed(F.col("speed"), cfg.default_speed).alias("speed"),
        fill_zero(F.col("golen")).alias("golen"),
        "period",
        clamp_exponent(F.col("exponent"), cfg.exponent_min, cfg.exponent_max).alias("exponent"),
        fill_zero(F.col("go_time")).alias("go_time"),
        local.alias("event_time"),
        congestion_level(F.col("exponent")).alias("congestion_level"),
        *keep,
    )
    et = F.col("event_time")
    weekday = F.dayofweek(et)
    hour = F.hour(et)
    return staged.select(
        "block_id",
        "speed",
        "golen",
        "period",
        "exponent",
        "go_time",
        "event_time",
        hour.alias("hour"),
        weekday.alias("weekday"),
        weekday_name(weekday).alias("weekday_name"),
        weekday.isin(1, 7).alias("is_weekend"),
        time_slot(hour, cfg).alias("time_slot"),
        "congestion_level",
        F.floor(F.minute(et) / 15).cast("int").alias("quarter_hour"),
        F.to_date(et).cast("string").alias("dt"),
        *keep,
    ).select(*FACT_COLUMNS, *keep)


# DuckDB SQL over a `readings` view giving the same fact rows; tests compare against it.
FACT_ROWS_SQL = r"""
SELECT block_id,
       CASE WHEN speed > 0 THEN speed ELSE 30.0 END AS speed,
       coalesce(golen, 0.0) AS golen,
       period,
       CASE WHEN exponent < 0 THEN 0.0 WHEN exponent > 10 THEN 10.0 ELSE exponent END AS exponent,
       coalesce(go_time, 0.0) AS go_time,
       event_time,
       CAST(hour(event_time) AS INTEGER) AS hour,
       CAST(dayofweek(event_time) + 1 AS INTEGER) AS weekday,
       ['周日', '周一', '周二', '周三', '周四', '周五', '周六'][dayofweek(event_time) + 1] AS weekday_name,
       dayofweek(event_time) IN (0, 6) AS is_weekend,
       CASE WHEN hour(event_time) BETWEEN 7 AND 9 THEN '早高峰'
            WHEN hour(event_time) BETWEEN 17 AND 19 THEN '晚高峰'
            ELSE '平峰' END AS time_slot,
       CASE WHEN exponent <= 2 THEN '畅通' WHEN exponent <= 4 THEN '基本畅通'
            WHEN exponent <= 6 THEN '缓行' WHEN exponent <= 8 THEN '较拥堵'
            ELSE '拥堵' END AS congestion_level,
       CAST(minute(event_time) // 15 AS INTEGER) AS quarter_hour,
       strftime(event_time, '%Y-%m-%d') AS dt
FROM (
  SELECT NULLIF(NULLIF(trim(block_id), ''), '\N') AS block_id,
         CASE WHEN isnan(speed) THEN NULL ELSE speed END AS speed,
         CASE WHEN isnan(golen) THEN NULL ELSE golen END AS golen,
         time_stamp, period,
         CASE WHEN isnan(exponent) THEN NULL ELSE exponent END AS exponent,
         CASE WHEN isnan(go_time) THEN NULL ELSE go_time END AS go_time,
         timezone('Asia/Shanghai', to_timestamp(floor(time_stamp / 1000))) AS event_time
  FROM readings
) r
WHERE block_id IS NOT NULL AND time_stamp IS NOT NULL
"""


def with_fact_rows(sql: str, fact_sql: str = FACT_ROWS_SQL) -> str:
    """Prefix a DuckDB query over `fact` with the fact-row derivation."""
    return f"WITH fact AS ({fact_sql}) {sql}"
