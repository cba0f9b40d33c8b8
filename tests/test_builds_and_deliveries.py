"""Storage builds side by side, and streams over tables stored as several files."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.functions.clean import build_fact
from roadstats.operators.blocks import congested_blocks
from roadstats.operators.report import report_headline, summary_report
from roadstats.schema import RAW_SCHEMA
from roadstats.sources.tables import fact_rows


@pytest.fixture(scope="module")
def folder_tables(spark, small_tables_dir, tmp_path_factory):
    """The small tables again, each stored as a folder of three files."""
    out = str(tmp_path_factory.mktemp("folder-tables"))
    for name in ("readings", "redelivered_readings", "landed_lines", "api_pages"):
        spark.read.parquet(os.path.join(small_tables_dir, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(out, f"{name}.parquet"))
    return out


def test_builds_side_by_side_lose_nothing(spark, small_tables_dir):
    earlier = jobs.build_fact_table(spark, small_tables_dir)
    rows = earlier.count()
    with ThreadPoolExecutor(3) as pool:
        builds = [pool.submit(f, spark, small_tables_dir) for f in (jobs.warehouse_build, jobs.end_to_end_refresh, jobs.build_fact_table)]
        listing, refresh, fact = (b.result() for b in builds)
    assert fact.count() == rows == earlier.count()
    counts = {r.table_name: r.row_count for r in listing.collect()}
    assert counts["dwd_traffic"] > 0 and counts["ods_traffic"] >= counts["dwd_traffic"]
    assert {r.output: r.row_count for r in refresh.collect()}["dwd_traffic"] == counts["dwd_traffic"]


@pytest.mark.parametrize("name", ["incremental_csv_load", "stream_hourly_volume", "stream_daily_exponent", "stream_block_summary", "stream_ingest_pages", "stream_fact_reload"])
def test_streams_read_tables_of_several_files(spark, small_tables_dir, folder_tables, name):
    job = getattr(jobs, name)
    one, several = (sorted(map(repr, job(spark, d).collect())) for d in (small_tables_dir, folder_tables))
    assert one and one == several
    assert sorted(map(repr, job(spark, folder_tables).collect())) == several


def test_out_of_range_timestamp_keeps_its_reading(spark):
    # Made up for the test: one reading in milliseconds, one in nanoseconds.
    rows = [("1", 30.0, 1.0, 1748736000000, 1, 2.0, 3.0), ("1", 30.0, 1.0, 1748736000000000000, 1, 2.0, 3.0)]
    got = build_fact(spark.createDataFrame(rows, RAW_SCHEMA)).select("dt").collect()
    assert sorted(str(r.dt) for r in got) == ["2025-06-01", "None"]


def test_congested_blocks_with_a_low_minimum(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    want = fact.groupBy("block_id").agg(F.count("*").alias("n"), F.avg("exponent").alias("e")).where("n >= 20").orderBy(F.desc("e")).first()
    got = congested_blocks(fact, min_records=19).collect()
    assert got and got[0].block_id == want.block_id


def test_batch_rows_join_the_streamed_fact_table(spark, small_tables_dir, tmp_path):
    pages = spark.read.parquet(os.path.join(small_tables_dir, "api_pages.parquet"))
    pages.write.parquet(str(tmp_path / "in" / "api_pages.parquet"))
    streamed = jobs.stream_ingest_pages(spark, str(tmp_path / "in")).count()
    folder = spark.sql("DESCRIBE FORMATTED traffic.dwd_traffic_loads").where("col_name = 'Location'").first().data_type
    batch = fact_rows(spark, small_tables_dir).limit(50)
    batch.withColumn("load", F.lit("by-hand")).write.mode("append").partitionBy("dt", "load").parquet(folder)
    # A second run finds no new page and keeps all rows.
    assert jobs.stream_ingest_pages(spark, str(tmp_path / "in")).count() == streamed + 50
    assert spark.table("traffic.dwd_traffic_loads").where("load = 'by-hand'").count() == 50


def test_reports_scan_the_readings_twice(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    for make in (summary_report, report_headline):
        plan = make(fact)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("readings.parquet") == 1  # the other scan fed the stored cells
