"""The numbered result tables, exported as tab-separated files with headers.

Every published table is a projection of one of a few base reports (overview, congestion
distribution, hourly, weekday and weekend profiles, block rankings, slots, speed bins,
correlations). The base reports come from two scans of the fact table
(`roadstats.plans.profile`), and the rest (top-k hours, long-form statistics, labels) is
derived from those small results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, WEEKEND, TrafficConfig
from roadstats.operators import blocks, distributions, stats, temporal
from roadstats.operators.report import summary_from
from roadstats.plans.profile import base_reports_from_profile
from roadstats.sources.exports import export_csv, export_json, export_parquet, export_tsv


def base_reports(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> dict[str, DataFrame]:
    """The reports every export derives from, by name, from two scans of `fact`."""
    return base_reports_from_profile(fact, cfg)


def separate_base_reports(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> dict[str, DataFrame]:
    """The same base reports, each from its own report function (one scan each)."""
    return {
        "basic_stats": stats.basic_stats(fact, cfg),
        "congestion_distribution": distributions.congestion_distribution(fact),
        "hourly_pattern": temporal.hourly_pattern(fact, cfg),
        "weekday_pattern": temporal.weekday_pattern(fact, cfg),
        "congested_blocks": blocks.congested_blocks(fact, cfg=cfg),
        "busy_blocks": blocks.busy_blocks(fact),
        "weekend_compare": stats.weekend_compare(fact, cfg),
        "time_slot_distribution": temporal.time_slot_distribution(fact),
        "speed_histogram": distributions.speed_histogram(fact),
        "correlations": stats.correlations(fact),
    }


def result_pack(fact: DataFrame, cfg: TrafficConfig = DEFAULT) -> dict[str, DataFrame]:
    """Published result tables by file name, with the published columns and labels."""
    return result_pack_from(base_reports(fact, cfg))


def result_pack_from(base: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Published result tables from base reports (computed or read back from storage)."""
    hourly = base["hourly_pattern"]
    return {
        "01_basic_stats": stats.long_form(base["basic_stats"]),
        "02_congestion_dist": base["congestion_distribution"]
        .orderBy(F.col("record_count").desc(), "congestion_level")
        .select("congestion_level", "record_count", "percentage", "avg_speed", "avg_exponent"),
        "03_hourly_pattern": hourly.orderBy("hour").select(
            "hour", "traffic_volume", "avg_speed", "avg_exponent", "avg_go_time"
        ),
        "04_top_congested_hours": temporal.slowest_of(hourly).select(
            "hour", "traffic_volume", "avg_speed", "avg_exponent"
        ),
        "05_top_busy_hours": temporal.busiest_of(hourly).select("hour", "traffic_volume", "avg_speed"),
        "06_weekday_pattern": base["weekday_pattern"].orderBy("weekday").select(
            "weekday_name",
            "traffic_volume",
            "avg_speed",
            "avg_exponent",
            F.col("heavy_congestion_rate").alias("severe_congestion_rate"),
        ),
        "07_top_congested_blocks": base["congested_blocks"]
        .orderBy(F.col("avg_exponent").desc_nulls_last(), "block_id")
        .select("block_id", "record_count", "avg_speed", "avg_exponent", "avg_go_time"),
        "08_top_busy_blocks": base["busy_blocks"].orderBy(F.col("record_count").desc(), "block_id"),
        "09_weekend_compare": base["weekend_compare"].select(
            F.when(F.col("day_type") == WEEKEND, F.lit("Weekend")).otherwise(F.lit("Weekday")).alias("day_type"),
            F.col("total_records").alias("traffic_volume"),
            "avg_speed",
            "avg_exponent",
            "avg_go_time",
            F.col("heavy_congestion_rate").alias("severe_congestion_rate"),
        ),
        "10_time_slot_stats": base["time_slot_distribution"].select(
            "time_slot",
            F.col("record_count").alias("traffic_volume"),
            "percentage",
            "avg_speed",
            "avg_exponent",
        ),
        "11_speed_distribution": base["speed_histogram"].select(
            F.regexp_replace("speed_range", " km/h$", "").alias("speed_range"), "count", "percentage"
        ),
        "12_correlation": base["correlations"].select(
            "speed_exponent_corr", "speed_gotime_corr", "exponent_gotime_corr"
        ),
    }


def result_pack_export(
    spark: SparkSession,
    fact: DataFrame | None,
    out_dir: str,
    cfg: TrafficConfig = DEFAULT,
    base: dict[str, DataFrame] | None = None,
) -> DataFrame:
    """Write each result table to `out_dir/<file_name>` (tab-separated, one header line),
    replacing earlier exports, and list (file_name, row_count) counted from the written files.

    Pass `base` (for example base reports read back from storage) to derive the tables from
    them instead of computing them from `fact`.
    """
    tables = result_pack_from(base) if base is not None else result_pack(fact, cfg)
    counts = []
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        export_tsv(df, path)
        # Counted at once: a later export may replace the file.
        counts.append((name, spark.read.option("sep", "\t").option("header", True).csv(path).count()))
    return spark.createDataFrame(counts, "file_name string, row_count bigint")


#: Names of the Parquet exports, with the report each one holds.
PARQUET_EXPORTS = {
    "spark_hourly_pattern": "hourly_pattern",
    "spark_congestion_dist": "congestion_distribution",
    "spark_weekday_pattern": "weekday_pattern",
    "spark_congested_blocks": "congested_blocks",
    "spark_busy_blocks": "busy_blocks",
    "spark_time_slot_dist": "time_slot_distribution",
    "spark_speed_dist": "speed_histogram",
}
CSV_EXPORTS = ("hourly_pattern", "congestion_distribution", "congested_blocks", "weekend_compare")


def analysis_exports(spark: SparkSession, fact: DataFrame, out_dir: str, cfg: TrafficConfig = DEFAULT) -> DataFrame:
    """Write the analyses for use outside Spark: seven Parquet results, the summary document
    as JSON and four CSV files, each in `out_dir/<format>/<name>`, replacing earlier exports.

    Lists (format, export_name, row_count). A report without rows is exported as well; its CSV
    file is the header line alone.
    """
    base = base_reports(fact, cfg)
    summary = summary_from(base["basic_stats"], base["congestion_distribution"], base["hourly_pattern"])
    written = [("parquet", name, base[report], export_parquet) for name, report in PARQUET_EXPORTS.items()]
    written += [("json", "summary_report", summary, export_json)]
    written += [("csv", name, base[name], export_csv) for name in CSV_EXPORTS]
    counts = []
    for kind, name, df, export in written:
        export(df, os.path.join(out_dir, kind, name))
        counts.append((kind, name, df.count()))
    return spark.createDataFrame(counts, "format string, export_name string, row_count bigint")
