"""Ad-hoc questions over the fact table: counts, rankings and a correlation.

Top-k answers sort after aggregation, which Spark plans as a per-task top-k followed by a
single merge of k rows per task (TakeOrderedAndProject); no full sort of the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.functions.clean import with_fact_rows
from roadstats.functions.measures import bin_index, pearson, rounded_mean
from roadstats.functions.sqltext import corr, r
from roadstats.operators.marts import day_type

# Four published speed bands (km/h), lower edge inclusive; 50 itself is '>50'.
SPEED_BAND_4_EDGES = (20.0, 35.0, 50.0)
SPEED_BAND_4_LABELS = ("<20", "20-35", "35-50", ">50")


def overview(fact: DataFrame) -> DataFrame:
    """One row: number of readings and their mean speed."""
    return fact.agg(F.count(F.lit(1)).alias("total_records"), rounded_mean("speed").alias("avg_speed"))


OVERVIEW_SQL = with_fact_rows(f"SELECT count(*) AS total_records, {r('avg(speed)')} AS avg_speed FROM fact")


def level_counts(fact: DataFrame) -> DataFrame:
    """Readings per congestion level."""
    return fact.groupBy("congestion_level").agg(F.count(F.lit(1)).alias("cnt"))


LEVEL_COUNTS_SQL = with_fact_rows("SELECT congestion_level, count(*) AS cnt FROM fact GROUP BY 1")


def hourly_volume(fact: DataFrame) -> DataFrame:
    """Readings per local hour of day, pooled over days."""
    return fact.groupBy("hour").agg(F.count(F.lit(1)).alias("vol"))


HOURLY_VOLUME_SQL = with_fact_rows("SELECT hour, count(*) AS vol FROM fact GROUP BY 1")


def slowest_hours(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k hours with the lowest rounded mean speed, ties by hour."""
    return (
        fact.groupBy("hour")
        .agg(rounded_mean("speed").alias("avg_speed"))
        .orderBy(F.col("avg_speed").asc_nulls_last(), "hour")
        .limit(k)
    )


SLOWEST_HOURS_SQL = with_fact_rows(
    f"SELECT hour, {r('avg(speed)')} AS avg_speed FROM fact GROUP BY 1 ORDER BY 2 NULLS LAST, 1 LIMIT 5"
)


def busiest_hours(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k hours with the most readings, ties by hour."""
    return hourly_volume(fact).orderBy(F.col("vol").desc(), "hour").limit(k)


BUSIEST_HOURS_SQL = with_fact_rows("SELECT hour, count(*) AS vol FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5")


def weekday_volume(fact: DataFrame) -> DataFrame:
    """Readings per weekday name."""
    return fact.groupBy("weekday_name").agg(F.count(F.lit(1)).alias("vol"))


WEEKDAY_VOLUME_SQL = with_fact_rows("SELECT weekday_name, count(*) AS vol FROM fact GROUP BY 1")


def blocks_by_exponent(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k blocks with the highest rounded mean index (no minimum count), NULL means last."""
    return (
        fact.groupBy("block_id")
        .agg(rounded_mean("exponent").alias("avg_exp"))
        .orderBy(F.col("avg_exp").desc_nulls_last(), "block_id")
        .limit(k)
    )


BLOCKS_BY_EXPONENT_SQL = with_fact_rows(
    f"SELECT block_id, {r('avg(exponent)')} AS avg_exp FROM fact GROUP BY 1 "
    "ORDER BY 2 DESC NULLS LAST, 1 LIMIT 10"
)


def blocks_by_volume(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k blocks with the most readings, ties by block id."""
    return (
        fact.groupBy("block_id")
        .agg(F.count(F.lit(1)).alias("vol"))
        .orderBy(F.col("vol").desc(), "block_id")
        .limit(k)
    )


BLOCKS_BY_VOLUME_SQL = with_fact_rows(
    "SELECT block_id, count(*) AS vol FROM fact GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10"
)


def day_type_speed(fact: DataFrame) -> DataFrame:
    """Mean speed on weekend days against working days."""
    return fact.groupBy("is_weekend").agg(rounded_mean("speed").alias("avg_speed")).select(
        day_type(F.col("is_weekend")).alias("type"), "avg_speed"
    )


DAY_TYPE_SPEED_SQL = with_fact_rows(
    "SELECT CASE WHEN is_weekend THEN '周末' ELSE '工作日' END AS type, "
    f"{r('avg(speed)')} AS avg_speed FROM fact GROUP BY is_weekend"
)


def time_slot_volume(fact: DataFrame) -> DataFrame:
    """Readings per time-of-day slot."""
    return fact.groupBy("time_slot").agg(F.count(F.lit(1)).alias("vol"))


TIME_SLOT_VOLUME_SQL = with_fact_rows("SELECT time_slot, count(*) AS vol FROM fact GROUP BY 1")


def speed_bands_4(fact: DataFrame) -> DataFrame:
    """Readings in the four speed bands '<20', '20-35', '35-50', '>50'."""
    speed = F.col("speed")
    return (
        fact.groupBy(bin_index(speed, SPEED_BAND_4_EDGES).alias("_bin"))
        .agg(F.count(F.lit(1)).alias("cnt"))
        .select(
            F.element_at(F.array(*[F.lit(x) for x in SPEED_BAND_4_LABELS]), F.col("_bin") + 1).alias("range"),
            "cnt",
        )
    )


SPEED_BANDS_4_SQL = with_fact_rows(
    "SELECT CASE WHEN speed < 20 THEN '<20' WHEN speed < 35 THEN '20-35' WHEN speed < 50 THEN '35-50' "
    "ELSE '>50' END AS range, count(*) AS cnt FROM fact GROUP BY 1"
)


def speed_exponent_corr(fact: DataFrame) -> DataFrame:
    """Pearson correlation of speed and congestion index (4 dp)."""
    return fact.agg(pearson("speed", "exponent").alias("corr"))


SPEED_EXPONENT_CORR_SQL = with_fact_rows(f"SELECT {corr('speed', 'exponent')} AS corr FROM fact")

