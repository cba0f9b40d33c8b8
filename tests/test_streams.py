"""Streaming jobs: results equal the batch reports, across batches and restarts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from roadstats.operators.marts import mart_exponent_daily, mart_hourly_detailed
from roadstats.schema import RAW_SCHEMA
from roadstats.sources.tables import fact_rows, read_raw
from roadstats.sources.warehouse import read_fact
from roadstats.streaming import jobs as streams
from roadstats.streaming.sources import file_stream
from tests.conftest import assert_rows_match


def _split_into_files(df, folder, parts, fmt="parquet"):
    """Write `df` as `parts` separate landed folders, landing one after another."""
    pieces = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for i in range(parts):
        piece = pieces.where(F.col("_part") == i).drop("_part")
        piece.write.mode("overwrite").format(fmt).save(os.path.join(folder, f"part-{i}"))


def _run_dir(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_hourly_summary_survives_restart(spark, scratch, small_tables_dir):
    base = _run_dir(scratch, "hourly")
    land, out, ck = (os.path.join(base, x) for x in ("land", "out", "ck"))
    raw = read_raw(spark, small_tables_dir)
    _split_into_files(raw, land, 3)
    # First run sees part of the landing folder; the rest lands before the restart.
    stream = file_stream(spark, os.path.join(land, "part-0"), RAW_SCHEMA)
    streams.maintain_summary(streams.hourly_volume_summary(stream), out, ck).awaitTermination()
    for i in (1, 2):
        for f in os.listdir(os.path.join(land, f"part-{i}")):
            if f.endswith(".parquet"):
                os.link(os.path.join(land, f"part-{i}", f), os.path.join(land, "part-0", f"{i}-{f}"))
        stream = file_stream(spark, os.path.join(land, "part-0"), RAW_SCHEMA, max_files_per_trigger=1)
        streams.maintain_summary(streams.hourly_volume_summary(stream), out, ck).awaitTermination()
    got = streams.latest_summary(spark, out, ["hour"], ["hour", "total_records", "avg_speed", "avg_exponent"])
    assert_rows_match(got.collect(), mart_hourly_detailed(fact_rows(spark, small_tables_dir)).collect())


def test_daily_summary_absorbs_late_days(spark, scratch, small_tables_dir):
    base = _run_dir(scratch, "daily")
    out, ck = os.path.join(base, "out"), os.path.join(base, "ck")
    on_time = file_stream(spark, small_tables_dir, RAW_SCHEMA, glob="readings.parquet")
    late = file_stream(spark, small_tables_dir, RAW_SCHEMA, glob="redelivered_readings.parquet")
    streams.maintain_summary(streams.daily_exponent_summary(on_time.unionByName(late)), out, ck).awaitTermination()
    got = streams.latest_summary(spark, out, ["stat_date"], ["stat_date", "avg_exponent", "max_exponent", "min_exponent"])
    both = fact_rows(spark, small_tables_dir).unionByName(fact_rows(spark, small_tables_dir, "redelivered_readings"))
    assert_rows_match(got.collect(), mart_exponent_daily(both).collect())


def _land(src_folder, landing):
    """Move the Parquet files of one landed folder into the landing folder (hard links)."""
    os.makedirs(landing, exist_ok=True)
    for f in os.listdir(src_folder):
        if f.endswith(".parquet"):
            os.link(os.path.join(src_folder, f), os.path.join(landing, f"{os.path.basename(src_folder)}-{f}"))


def test_day_reload_stream_equals_batch_reload(spark, scratch, small_tables_dir):
    from roadstats.functions.clean import event_time
    from roadstats.sources import warehouse as store

    base = _run_dir(scratch, "reload")
    fact_path, land, ck = (os.path.join(base, x) for x in ("fact", "land", "ck"))
    fact = fact_rows(spark, small_tables_dir)
    store.write_fact(fact, fact_path)
    batch = read_raw(spark, small_tables_dir, "redelivered_readings")
    # Two deliveries: the re-delivered days split in two files, landing one after the other.
    days = sorted({r.dt for r in fact_rows(spark, small_tables_dir, "redelivered_readings").select("dt").distinct().collect()})
    first, second = set(days[: len(days) // 2]), set(days[len(days) // 2:])
    staged = os.path.join(base, "staged")
    batch_fact_dt = F.to_date(event_time(F.col("time_stamp"))).cast("string")
    for name, part in (("a", first), ("b", second)):
        batch.where(batch_fact_dt.isin(*part)).coalesce(1).write.parquet(os.path.join(staged, name))
    for name in ("a", "b"):
        _land(os.path.join(staged, name), land)
        stream = file_stream(spark, land, RAW_SCHEMA, max_files_per_trigger=1)
        streams.reload_days_stream(stream, fact_path, ck).awaitTermination()
    redelivered = fact_rows(spark, small_tables_dir, "redelivered_readings")
    expected = fact.where(~F.col("dt").isin(*days)).unionByName(redelivered.where(F.col("dt").isin(*days)))
    got = store.read_fact(spark, fact_path)
    assert_rows_match(got.collect(), expected.collect())
