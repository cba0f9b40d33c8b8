"""Stored tables: rebuild, one-day reloads, day slices, marts and exports."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from roadstats.plans.exports import result_pack_export
from roadstats.schema import FACT_COLUMNS
from roadstats.session import checkpoint_root, stored, stored_alone
from roadstats.sources import warehouse as store
from roadstats.sources.tables import fact_rows
from tests.conftest import assert_rows_match
from tests.oracle import run


def _rows(df):
    return [tuple(r) for r in df.select(*FACT_COLUMNS).collect()]


def test_rebuild_then_reload_days(spark, scratch, small_tables_dir):
    wh = os.path.join(scratch, "wh-reload")
    fact = fact_rows(spark, small_tables_dir)
    path = store.store_fact_table(spark, fact, wh, table="dwd_reload_test")
    assert_rows_match(_rows(spark.table("traffic.dwd_reload_test")), _rows(fact))

    # A rebuild from a smaller load leaves no day of the earlier load behind.
    first_day = fact.agg(F.min("dt")).first()[0]
    store.write_fact(fact.where(F.col("dt") == first_day), path)
    assert {r.dt for r in store.read_fact(spark, path).select("dt").distinct().collect()} == {first_day}

    store.write_fact(fact, path)
    batch = fact_rows(spark, small_tables_dir, "redelivered_readings")
    days = {r.dt for r in batch.select("dt").distinct().collect()}
    expected = _rows(fact.where(~F.col("dt").isin(*days))) + _rows(batch)
    for _ in range(2):  # reloading the same batch again changes nothing
        store.reload_fact_days(batch, path)
        assert_rows_match(_rows(store.read_fact(spark, path)), expected)


def test_day_slice_reads_only_its_partitions(spark, scratch, small_tables_dir):
    wh = os.path.join(scratch, "wh-slice")
    fact = fact_rows(spark, small_tables_dir)
    path = store.store_fact_table(spark, fact, wh, table="dwd_slice_test")
    sliced = store.read_fact(spark, path, "2025-06-01", "2025-06-30")
    plan = sliced._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(dt" in plan and "2025-06-01" in plan
    assert_rows_match(_rows(sliced), _rows(fact.where(F.col("dt").between("2025-06-01", "2025-06-30"))))


def test_publish_marts_replaces_tables(spark, scratch, small_tables_dir):
    wh = os.path.join(scratch, "wh-marts")
    fact = fact_rows(spark, small_tables_dir)
    for _ in range(2):
        paths = store.store_marts(spark, fact, wh)
    counts = {r.mart_name: r.row_count for r in store.table_counts(spark, paths, "mart_name").collect()}
    assert counts["ads_peak_hour_analysis"] == 1
    assert counts["ads_hourly_detailed"] == fact.select("hour").distinct().count()
    preview = store.preview_mart(spark, paths["ads_block_comprehensive"]).collect()
    assert [r.rank_by_congestion for r in preview] == list(range(1, min(20, counts["ads_block_comprehensive"]) + 1))


def test_result_pack_files(spark, scratch, small_tables_dir):
    out = os.path.join(scratch, "pack")
    fact = fact_rows(spark, small_tables_dir)
    counts = {r.file_name: r.row_count for r in result_pack_export(spark, fact, out).collect()}
    assert len(counts) == 12 and counts["01_basic_stats"] == 8 and counts["12_correlation"] == 1
    header = spark.read.text(os.path.join(out, "06_weekday_pattern")).first()[0]
    assert header.split("\t") == ["weekday_name", "traffic_volume", "avg_speed", "avg_exponent", "severe_congestion_rate"]
    days = {r[0] for r in spark.read.option("sep", "\t").option("header", True).csv(os.path.join(out, "09_weekend_compare")).collect()}
    assert days <= {"Weekend", "Weekday"}


def test_only_the_result_stays_stored(spark):
    inner = []

    def make():
        inner.append(stored(spark.range(10)))
        return inner[0].selectExpr("sum(id) as total")

    result = stored_alone(spark, make)
    assert result.collect()[0].total == 45
    folder = os.path.dirname(inner[0].inputFiles()[0]).removeprefix("file://")
    assert not os.path.exists(folder)
    with pytest.raises(ZeroDivisionError):
        stored_alone(spark, lambda: 1 / 0)


def test_clusters_must_name_their_shared_folder():
    cluster = SimpleNamespace(conf=SimpleNamespace(get=lambda *_: None), sparkContext=SimpleNamespace(master="spark://host:7077"))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(cluster)
