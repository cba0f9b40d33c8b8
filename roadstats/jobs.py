"""Named jobs over a folder of input tables (`<tables_dir>/<table>.parquet`).

Each job takes (spark, tables_dir) and returns a DataFrame. Reports clean the raw readings
on the fly (`build_fact`) and aggregate them; storage jobs write under the session's
warehouse folder (`spark.sql.warehouse.dir`) and streaming jobs keep their progress under
the shared checkpoint folder (`spark.checkpoint.dir`).
"""

from __future__ import annotations

import dataclasses
import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import build_fact
from roadstats.operators import adhoc, blocks, cells, distributions, leaders, levels, marts, missing_hours, outages, profile_groups, quality, report, speed_summaries, stats, temporal
from roadstats.plans import compaction, dashboard, deliveries, exports, feeds, warehouse
from roadstats.schema import API_PAGE_SCHEMA, FACT_SCHEMA, RAW_SCHEMA
from roadstats.session import checkpoint_root, warehouse_root
from roadstats.sources import api_pages, landed_csv, page_files, warehouse as store
from roadstats.sources.api_pages import ingest_api_pages as flatten_pages
from roadstats.sources.api_pages import ingest_audit as audit_pages
from roadstats.sources.exports import write_raw_csv
from roadstats.sources.tables import fact_rows, read_raw, read_table, table_path
from roadstats.streaming import episodes, jobs as streams
from roadstats.streaming.sources import table_stream

LANDED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def _fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fact_rows(spark, tables_dir)


def _out(spark: SparkSession, *parts: str) -> str:
    return os.path.join(warehouse_root(spark), *parts)


def _own(spark: SparkSession, name: str) -> str:
    """A folder for what one run writes besides tables, so that runs don't disturb each other."""
    return _out(spark, name, uuid.uuid4().hex)


def _deployment(spark: SparkSession, name: str, tables_dir: str) -> tuple[str, str]:
    """Output and progress folders of a streaming job over one input folder.

    They are the same at every call, so a job that is called again resumes: it reads only the
    files that are new. Both lie below one folder and can only be lost together.
    """
    source = hashlib.sha256(os.path.normpath(tables_dir).encode()).hexdigest()[:16]
    root = os.path.join(checkpoint_root(spark), "streams", f"{name}-{source}")
    return os.path.join(root, "output"), os.path.join(root, "progress")


# Marts.
def mart_exponent_daily(spark, tables_dir):
    return marts.mart_exponent_daily(_fact(spark, tables_dir))


def mart_block_comprehensive(spark, tables_dir):
    return marts.mart_block_comprehensive(_fact(spark, tables_dir))


def mart_hourly_detailed(spark, tables_dir):
    return marts.mart_hourly_detailed(_fact(spark, tables_dir))


def mart_weekday_weekend_compare(spark, tables_dir):
    return marts.mart_weekday_weekend_compare(_fact(spark, tables_dir))


def mart_peak_hour_analysis(spark, tables_dir):
    return marts.mart_peak_hour_analysis(_fact(spark, tables_dir))


def mart_monthly_trend(spark, tables_dir):
    return marts.mart_monthly_trend(_fact(spark, tables_dir))


# Ad-hoc questions.
def overview(spark, tables_dir):
    return adhoc.overview(_fact(spark, tables_dir))


def level_counts(spark, tables_dir):
    return adhoc.level_counts(_fact(spark, tables_dir))


def hourly_volume(spark, tables_dir):
    return adhoc.hourly_volume(_fact(spark, tables_dir))


def slowest_hours(spark, tables_dir):
    return adhoc.slowest_hours(_fact(spark, tables_dir))


def busiest_hours(spark, tables_dir):
    return adhoc.busiest_hours(_fact(spark, tables_dir))


def weekday_volume(spark, tables_dir):
    return adhoc.weekday_volume(_fact(spark, tables_dir))


def blocks_by_exponent(spark, tables_dir):
    return adhoc.blocks_by_exponent(_fact(spark, tables_dir))


def blocks_by_volume(spark, tables_dir):
    return adhoc.blocks_by_volume(_fact(spark, tables_dir))


def day_type_speed(spark, tables_dir):
    return adhoc.day_type_speed(_fact(spark, tables_dir))


def time_slot_volume(spark, tables_dir):
    return adhoc.time_slot_volume(_fact(spark, tables_dir))


def speed_bands_4(spark, tables_dir):
    return adhoc.speed_bands_4(_fact(spark, tables_dir))


def speed_exponent_corr(spark, tables_dir):
    return adhoc.speed_exponent_corr(_fact(spark, tables_dir))


# Distributions.
def congestion_distribution(spark, tables_dir):
    return distributions.congestion_distribution(_fact(spark, tables_dir))


def speed_histogram(spark, tables_dir):
    return distributions.speed_histogram(_fact(spark, tables_dir))


def speed_bands_5(spark, tables_dir):
    return distributions.speed_bands_5(_fact(spark, tables_dir))


def exponent_histogram(spark, tables_dir):
    return distributions.exponent_histogram(_fact(spark, tables_dir))


# Time profiles.
def hourly_pattern(spark, tables_dir):
    return temporal.hourly_pattern(_fact(spark, tables_dir))


def hourly_pattern_exact(spark, tables_dir):
    return temporal.hourly_pattern_exact(_fact(spark, tables_dir))


def peak_volume_hours(spark, tables_dir):
    return temporal.peak_volume_hours(_fact(spark, tables_dir))


def peak_congestion_hours(spark, tables_dir):
    return temporal.peak_congestion_hours(_fact(spark, tables_dir))


def weekday_pattern(spark, tables_dir):
    return temporal.weekday_pattern(_fact(spark, tables_dir))


def daily_trend(spark, tables_dir):
    return temporal.daily_trend(_fact(spark, tables_dir))


def time_slot_distribution(spark, tables_dir):
    return temporal.time_slot_distribution(_fact(spark, tables_dir))


def time_slot_distribution_custom(spark, tables_dir):
    return temporal.time_slot_distribution_custom(_fact(spark, tables_dir), read_table(spark, tables_dir, "time_slots"))


def period_slot_profile(spark, tables_dir):
    return temporal.period_slot_profile(_fact(spark, tables_dir))


def hourly_speed_quantiles(spark, tables_dir):
    return temporal.hourly_speed_quantiles(_fact(spark, tables_dir))


def quarter_hour_profile(spark, tables_dir):
    return temporal.quarter_hour_profile(_fact(spark, tables_dir))


def volume_volatility(spark, tables_dir):
    return temporal.volume_volatility(_fact(spark, tables_dir))


def peak_period_profile(spark, tables_dir):
    return temporal.peak_period_profile(_fact(spark, tables_dir))


def weekday_hour_matrix(spark, tables_dir):
    return temporal.weekday_hour_matrix(_fact(spark, tables_dir))


def congestion_level_by_hour(spark, tables_dir):
    return temporal.congestion_level_by_hour(_fact(spark, tables_dir))


# Blocks.
def congested_blocks(spark, tables_dir):
    return blocks.congested_blocks(_fact(spark, tables_dir))


def busy_blocks(spark, tables_dir):
    return blocks.busy_blocks(_fact(spark, tables_dir))


def ultra_slow_blocks(spark, tables_dir):
    return blocks.ultra_slow_blocks(_fact(spark, tables_dir))


def block_peak_congestion(spark, tables_dir):
    return blocks.block_peak_congestion(_fact(spark, tables_dir))


def block_daily_trend(spark, tables_dir):
    return blocks.block_daily_trend(_fact(spark, tables_dir))


def monthly_block_ranking(spark, tables_dir):
    return blocks.monthly_block_ranking(_fact(spark, tables_dir))


def block_anomaly_rates(spark, tables_dir):
    return blocks.block_anomaly_rates(_fact(spark, tables_dir))


def weekend_compare_by_block(spark, tables_dir):
    return blocks.weekend_compare_by_block(_fact(spark, tables_dir))


def block_hour_profile(spark, tables_dir):
    return blocks.block_hour_profile(_fact(spark, tables_dir))


def day_over_day_change(spark, tables_dir):
    return blocks.day_over_day_change(_fact(spark, tables_dir))


def congestion_episodes(spark, tables_dir):
    return blocks.congestion_episodes(_fact(spark, tables_dir))


def block_travel_time_reliability(spark, tables_dir):
    return blocks.block_travel_time_reliability(_fact(spark, tables_dir))


def block_slow_share(spark, tables_dir):
    return blocks.block_slow_share(_fact(spark, tables_dir))


def block_speed_quantiles(spark, tables_dir):
    return blocks.block_speed_quantiles(_fact(spark, tables_dir))


def unusual_congestion(spark, tables_dir):
    return cells.unusual_congestion(_fact(spark, tables_dir))


def congestion_forecast(spark, tables_dir):
    return cells.congestion_forecast(_fact(spark, tables_dir))


def jam_leaders(spark, tables_dir):
    return leaders.jam_leaders(_fact(spark, tables_dir))


def congestion_level_periods(spark, tables_dir):
    return levels.congestion_level_periods(_fact(spark, tables_dir))


def sensor_outages(spark, tables_dir):
    return outages.sensor_outages(_fact(spark, tables_dir))


def street_profile_groups(spark, tables_dir):
    return profile_groups.street_profile_groups(_fact(spark, tables_dir))


def fill_missing_hours(spark, tables_dir):
    return missing_hours.fill_missing_hours(_fact(spark, tables_dir), fact_rows(spark, tables_dir, "redeliveries"))


def rolling_speed_percentiles(spark, tables_dir):
    """Store a speed summary per block and day, then answer every four weeks from them."""
    summaries = speed_summaries.daily_speed_summaries(_fact(spark, tables_dir))
    path = store.store_raw_table(spark, summaries, warehouse_root(spark), table="speed_summaries")
    return speed_summaries.rolling_speed_percentiles(spark.read.schema(summaries.schema).parquet(path))


# One-row statistics and reports.
def basic_stats(spark, tables_dir):
    return stats.basic_stats(_fact(spark, tables_dir))


def basic_stats_exact(spark, tables_dir):
    return stats.basic_stats_exact(_fact(spark, tables_dir))


def basic_stats_long(spark, tables_dir):
    return stats.basic_stats_long(_fact(spark, tables_dir))


def correlations(spark, tables_dir):
    return stats.correlations(_fact(spark, tables_dir))


def anomaly_rates(spark, tables_dir):
    return stats.anomaly_rates(_fact(spark, tables_dir))


def weekend_compare(spark, tables_dir):
    return stats.weekend_compare(_fact(spark, tables_dir))


def weekend_delta(spark, tables_dir):
    return stats.weekend_delta(stats.weekend_compare(_fact(spark, tables_dir)))


def kpi_cards(spark, tables_dir):
    return stats.kpi_cards(_fact(spark, tables_dir))


def summary_report(spark, tables_dir):
    return report.summary_report(_fact(spark, tables_dir))


def report_headline(spark, tables_dir):
    return report.report_headline(_fact(spark, tables_dir))


def raw_quality_report(spark, tables_dir):
    return quality.raw_quality_report(read_raw(spark, tables_dir))


# Sources and storage.
def load_raw_csv(spark, tables_dir):
    """Parse landed lines into traffic.ods_traffic, quarantining rejected lines."""
    lines = read_table(spark, tables_dir, "landed_lines")
    return warehouse.load_raw_csv(spark, lines, warehouse_root(spark), _own(spark, "roadstats_quarantine"))


def csv_rejects(spark, tables_dir):
    return landed_csv.csv_rejects(read_table(spark, tables_dir, "landed_lines"))


def ingest_api_pages(spark, tables_dir):
    """Flatten landed API pages, land them as a raw CSV folder, return the typed rows."""
    raw = flatten_pages(read_table(spark, tables_dir, "api_pages"))
    write_raw_csv(raw, _out(spark, "roadstats_landing", "api_pages"))
    return raw


def ingest_audit(spark, tables_dir):
    return audit_pages(read_table(spark, tables_dir, "api_pages"))


def consolidate_download_runs(spark, tables_dir):
    """One raw copy of each source's overlapping runs; lists the pages to fetch again."""
    pages = read_table(spark, tables_dir, "api_pages")
    api_pages.pages_to_fetch_again(pages).write.parquet(_own(spark, "roadstats_refetch"))
    return api_pages.consolidated_runs(pages)


def land_page_files(spark, tables_dir):
    """Append new page files to the raw CSV folder; returns the readings of all of them."""
    files = read_table(spark, tables_dir, "page_files")
    out, record = _deployment(spark, "land_page_files", tables_dir)
    page_files.land_page_files(files, os.path.join(out, "raw"), os.path.join(out, "quarantine"), record)
    return page_files.page_file_rows(files)


def merged_fact_build(spark, tables_dir):
    """Rebuild a fact table from all landed feeds, each reading once."""
    feed = {
        "readings": read_raw(spark, tables_dir),
        "landed_lines": landed_csv.parse_landed_lines(read_table(spark, tables_dir, "landed_lines")),
        "api_pages": flatten_pages(read_table(spark, tables_dir, "api_pages")),
        "page_files": page_files.page_file_rows(read_table(spark, tables_dir, "page_files")),
    }
    fact = feeds.merged_fact(feed)
    path = store.store_fact_table(spark, fact, warehouse_root(spark), table="dwd_traffic_merged")
    return spark.read.schema(fact.schema).parquet(path).select(*fact.columns)


def fact_history(spark, tables_dir):
    """Store every version of every fact day across the re-deliveries."""
    versions = feeds.fact_versions(_fact(spark, tables_dir), read_table(spark, tables_dir, "redeliveries"))
    path = store.store_fact_table(spark, versions, warehouse_root(spark), table="dwd_traffic_history")
    return spark.read.schema(versions.schema).parquet(path).select(*versions.columns)


def build_fact_table(spark, tables_dir):
    """Rebuild traffic.dwd_traffic (Parquet, partitioned by day) from readings."""
    return store.read_fact(spark, store.store_fact_table(spark, _fact(spark, tables_dir), warehouse_root(spark)))


def build_fact_period_time(spark, tables_dir, cfg: TrafficConfig = DEFAULT):
    """Rebuild a fact table whose time of day comes from the five-minute period slot."""
    period_cfg = dataclasses.replace(cfg, period_minutes=5)
    fact = build_fact(read_raw(spark, tables_dir), period_cfg)
    path = store.store_fact_table(spark, fact, warehouse_root(spark), table="dwd_traffic_period")
    return store.read_fact(spark, path)


def reload_fact_days(spark, tables_dir):
    """Load readings, then replace the days present in the re-delivered batch."""
    root = warehouse_root(spark)
    path = store.store_fact_table(spark, _fact(spark, tables_dir), root, table="dwd_traffic_reloaded")
    store.reload_fact_days(fact_rows(spark, tables_dir, "redelivered_readings"), path)
    store.register_table(spark, "traffic.dwd_traffic_reloaded", path, FACT_SCHEMA, partitioned_by="dt")
    return store.read_fact(spark, path)


def reload_audit(spark, tables_dir):
    """Readings and means per re-delivered day and block, before and after the reload."""
    return blocks.reload_audit(_fact(spark, tables_dir), fact_rows(spark, tables_dir, "redelivered_readings"))


def marts_by_delivery(spark, tables_dir):
    """Every mart row before any re-delivery and after each one."""
    return deliveries.marts_by_delivery(spark, _fact(spark, tables_dir), read_table(spark, tables_dir, "redeliveries"), warehouse_root(spark))


def guarded_reload(spark, tables_dir):
    """Load the re-deliveries into a fact table of their own, holding back thin days."""
    path = store.store_fact_table(spark, _fact(spark, tables_dir), warehouse_root(spark), table="dwd_traffic_guarded")
    report = deliveries.guarded_reload(spark, read_table(spark, tables_dir, "redeliveries"), path, _own(spark, "roadstats_quarantine"))
    store.register_table(spark, "traffic.dwd_traffic_guarded", path, FACT_SCHEMA, partitioned_by="dt")
    return report


def redelivery_continuity(spark, tables_dir):
    """Each re-delivered reading beside its block's last loaded one before it."""
    delivered = build_fact(read_table(spark, tables_dir, "redeliveries"), keep=("delivery_id",))
    delivered = delivered.select("delivery_id", "block_id", "event_time", "dt", "speed", "exponent")
    return deliveries.last_loaded_before(_fact(spark, tables_dir), delivered).drop("dt")


def fact_day_slice(spark, tables_dir, start: str = "2025-06-01", end: str = "2025-06-30"):
    """Store the fact table, then read only the day partitions of June 2025."""
    path = store.store_fact_table(spark, _fact(spark, tables_dir), warehouse_root(spark), table="dwd_traffic_slice")
    return store.read_fact(spark, path, start, end)


def publish_marts(spark, tables_dir):
    return store.publish_marts(spark, _fact(spark, tables_dir), warehouse_root(spark))


def preview_mart(spark, tables_dir):
    """Store the block mart, then show its first 20 blocks."""
    built = {"ads_block_comprehensive": marts.mart_block_comprehensive(_fact(spark, tables_dir))}
    marts_at = store.replace_marts(spark, built, warehouse_root(spark))
    return store.preview_mart(spark, marts_at["ads_block_comprehensive"])


def warehouse_build(spark, tables_dir):
    lines = read_table(spark, tables_dir, "landed_lines")
    return warehouse.warehouse_build(spark, lines, warehouse_root(spark), _own(spark, "roadstats_quarantine"))


def end_to_end_refresh(spark, tables_dir):
    lines = read_table(spark, tables_dir, "landed_lines")
    return warehouse.end_to_end_refresh(spark, lines, warehouse_root(spark), _own(spark, "roadstats_exports"))


def result_pack_export(spark, tables_dir):
    return exports.result_pack_export(spark, _fact(spark, tables_dir), _out(spark, "roadstats_exports", "result_pack"))


def analysis_exports(spark, tables_dir):
    return exports.analysis_exports(spark, _fact(spark, tables_dir), _out(spark, "roadstats_analyses"))


def dashboard_datasets(spark, tables_dir):
    return dashboard.dashboard_datasets(_fact(spark, tables_dir))


# Streams.
def incremental_csv_load(spark, tables_dir):
    """Stream landed lines into traffic.ods_traffic_loads (exactly once per file); returns the
    table's rows."""
    out, ck = _deployment(spark, "csv_loads", tables_dir)
    lines = table_stream(spark, table_path(tables_dir, "landed_lines"), LANDED_LINES_SCHEMA)
    for q in streams.incremental_csv_load(lines, os.path.join(out, "raw"), os.path.join(out, "quarantine"), ck):
        q.awaitTermination()
    store.register_loads(spark, "ods_traffic_loads", os.path.join(out, "raw"), RAW_SCHEMA)
    return spark.read.schema(RAW_SCHEMA).parquet(os.path.join(out, "raw")).select(*RAW_SCHEMA.names)


def _readings_stream(spark, tables_dir, name="readings"):
    return table_stream(spark, table_path(tables_dir, name), RAW_SCHEMA)


def stream_hourly_volume(spark, tables_dir):
    out, ck = _deployment(spark, "stream_hourly_volume", tables_dir)
    summary = streams.hourly_volume_summary(_readings_stream(spark, tables_dir))
    streams.maintain_summary(summary, out, ck).awaitTermination()
    return streams.latest_summary(spark, out, ["hour"], ["hour", "total_records", "avg_speed", "avg_exponent"])


def stream_daily_exponent(spark, tables_dir):
    out, ck = _deployment(spark, "stream_daily_exponent", tables_dir)
    raw = _readings_stream(spark, tables_dir).unionByName(_readings_stream(spark, tables_dir, "redelivered_readings"))
    streams.maintain_summary(streams.daily_exponent_summary(raw), out, ck).awaitTermination()
    return streams.latest_summary(
        spark, out, ["stat_date"], ["stat_date", "avg_exponent", "max_exponent", "min_exponent"]
    )


def stream_block_summary(spark, tables_dir):
    out, ck = _deployment(spark, "stream_block_summary", tables_dir)
    streams.maintain_summary(streams.block_summary(_readings_stream(spark, tables_dir)), out, ck).awaitTermination()
    return streams.latest_summary(
        spark, out, ["block_id"], ["block_id", "total_records", "avg_speed", "avg_exponent"]
    )


def stream_congestion_episodes(spark, tables_dir):
    """Report congestion episodes over arriving readings; returns all that are known by then."""
    out, ck = _deployment(spark, "stream_congestion_episodes", tables_dir)
    episodes.report_episodes(_readings_stream(spark, tables_dir), out, ck).awaitTermination()
    return episodes.current_episodes(spark, out)


def stream_fact_reload(spark, tables_dir):
    """Load readings into a fact table, then stream the re-delivered batch into it, replacing
    exactly the days it holds; returns the whole fact table afterwards."""
    out = _own(spark, "roadstats_reloads")
    store.write_fact(_fact(spark, tables_dir), out)
    deliveries = _readings_stream(spark, tables_dir, "redelivered_readings")
    progress = os.path.join(checkpoint_root(spark), "streams", os.path.basename(out))
    streams.reload_days_stream(deliveries, out, progress).awaitTermination()
    return store.read_fact(spark, out)


def stream_ingest_pages(spark, tables_dir):
    """Stream landed API pages into the day-partitioned traffic.dwd_traffic_loads; returns the
    table's rows."""
    out, ck = _deployment(spark, "page_loads", tables_dir)
    pages = table_stream(spark, table_path(tables_dir, "api_pages"), API_PAGE_SCHEMA)
    streams.ingest_pages_stream(pages, out, ck).awaitTermination()
    store.register_loads(spark, "dwd_traffic_loads", out, FACT_SCHEMA, by_day=True)
    return store.read_fact(spark, out)



def compact_fact_table(spark, tables_dir):
    """Stream landed API pages into the fact table, then merge the files that this leaves;
    returns the rows with the name of their new file."""
    stream_ingest_pages(spark, tables_dir)
    landed, _ = _deployment(spark, "page_loads", tables_dir)
    path = store.new_version(warehouse_root(spark), "dwd_traffic_loads")
    compaction.write_compacted(store.read_fact(spark, landed), path)
    store.register_loads(spark, "dwd_traffic_loads", path, FACT_SCHEMA, by_day=True)
    return store.read_fact(spark, path, with_file=True)
