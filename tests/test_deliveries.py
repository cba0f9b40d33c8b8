"""Re-deliveries: current marts, guarded days, and the last loaded reading before each one."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.operators import marts
from roadstats.plans.deliveries import CurrentMarts, deliveries_in_order, guarded_reload, last_loaded_before
from roadstats.schema import FACT_SCHEMA
from roadstats.sources.tables import fact_rows, read_table
from roadstats.sources.warehouse import read_fact, write_fact
from tests.conftest import assert_rows_match


def _fact(spark, rows):
    """Fact rows from (block_id, dt, second of the day, speed, exponent)."""
    given = spark.createDataFrame(rows, "block_id string, dt string, second int, speed double, exponent double")
    time = F.timestamp_add("SECOND", "second", F.col("dt").cast("timestamp_ntz"))
    other = [F.lit(None).cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields if f.name not in ("block_id", "dt", "speed", "exponent", "event_time")]
    return given.select("block_id", "dt", "speed", "exponent", time.alias("event_time"), *other).select(*FACT_SCHEMA.names)


def test_a_group_without_rows_goes_and_a_second_load_changes_nothing(spark, scratch):
    loaded = _fact(spark, [("a", "2025-06-01", 1, 10.0, 1.0), ("b", "2025-06-01", 1, 20.0, None), ("a", "2025-06-02", 1, 30.0, 3.0)])
    where = os.path.join(scratch, "mart-cells"), os.path.join(scratch, "current-marts")
    CurrentMarts(spark, *where).build(loaded)
    for _ in range(2):
        groups = CurrentMarts(spark, *where).apply(_fact(spark, [("a", "2025-06-01", 5, 50.0, 9.0)]))
        rows = {(r.mart_name, r.item): r for r in marts.mart_rows(groups).collect()}
        assert ("ads_block_comprehensive", "b") not in rows
        whole = rows["ads_block_comprehensive", "a"]
        assert (whole.total_records, whole.avg_speed, whole.avg_exponent) == (2, 40.0, 6.0)


def test_thin_days_are_held_back(spark, small_tables_dir, scratch):
    redeliveries = read_table(spark, small_tables_dir, "redeliveries")
    # Made up for the test: a last delivery with a single reading of a busy day.
    busy = fact_rows(spark, small_tables_dir).groupBy("dt").count().orderBy(F.desc("count")).first().dt
    stray = redeliveries.limit(1).withColumns(
        {"delivery_id": F.lit("stray"), "arrived_at": F.lit("2030-01-01").cast("timestamp_ntz"), "block_id": F.lit("1"), "time_stamp": F.lit(f"{busy} 12:00:00+08:00").cast("timestamp").cast("long") * 1000}
    )
    redeliveries = redeliveries.unionByName(stray)
    path, quarantine = os.path.join(scratch, "guarded"), os.path.join(scratch, "held-back")
    write_fact(fact_rows(spark, small_tables_dir), path)
    table = defaultdict(list)
    for r in fact_rows(spark, small_tables_dir).collect():
        table[r.dt].append(r)
    want, held = set(), 0
    for name, delivered in deliveries_in_order(redeliveries):
        days = defaultdict(list)
        for r in delivered.collect():
            days[r.dt].append(r)
        for dt, rows in days.items():
            lost = {r.block_id for r in table[dt]} - {r.block_id for r in rows}
            loads = 2 * len(rows) >= len(table[dt])
            want.add((name, dt, len(rows), len(table[dt]), len(lost), loads))
            held += 0 if loads else len(rows)
            table[dt] = rows if loads else table[dt]
    got = guarded_reload(spark, redeliveries, path, quarantine)
    assert {tuple(r) for r in got.collect()} == want and held
    assert_rows_match(read_fact(spark, path).collect(), [r for rows in table.values() for r in rows])
    assert spark.read.parquet(quarantine).count() == held


@pytest.mark.parametrize("folder", ["small_tables_dir", "odd_tables_dir"])
def test_last_loaded_reading(spark, request, folder):
    tables = request.getfixturevalue(folder)
    loaded = defaultdict(lambda: defaultdict(list))
    for r in fact_rows(spark, tables).where("event_time is not null").collect():
        loaded[r.block_id][r.event_time].append(r)
    mean = lambda values: sum(values) / len(values) if values else None
    rows, times = jobs.redelivery_continuity(spark, tables).collect(), {b: sorted(t) for b, t in loaded.items()}
    assert len(rows) == fact_rows(spark, tables, "redeliveries").count()
    from bisect import bisect_left

    want = []
    for r in rows:
        before = times.get(r.block_id, [])
        at = bisect_left(before, r.event_time) if r.event_time else 0
        found = loaded[r.block_id][before[at - 1]] if at else []
        want.append((*r[:5], before[at - 1] if at else None, mean([x.speed for x in found]), mean([x.exponent for x in found if x.exponent is not None])))
    assert_rows_match(rows, want, ordered=True)


def test_equal_times_and_unknown_blocks(spark):
    loaded = _fact(spark, [("a", "2025-06-01", 9, 10.0, 1.0), ("a", "2025-06-01", 9, 20.0, None), ("a", "2025-06-03", 9, 30.0, 3.0)])
    asked = [("a", "2025-06-01", 9, 1.0, 1.0), ("a", "2025-06-02", 0, 1.0, 1.0), ("a", "2025-06-02", 0, 1.0, 1.0), ("a", "2025-06-03", 9, 1.0, 1.0), ("c", "2025-06-03", 9, 1.0, 1.0)]
    got = last_loaded_before(loaded, _fact(spark, asked)).collect()
    assert sorted((r.block_id, r.dt, r.previous_speed or 0, r.previous_exponent or 0) for r in got) == [
        ("a", "2025-06-01", 0, 0), ("a", "2025-06-02", 15.0, 1.0), ("a", "2025-06-02", 15.0, 1.0), ("a", "2025-06-03", 15.0, 1.0), ("c", "2025-06-03", 0, 0),
    ]


def test_a_second_export_replaces_the_first(spark, small_tables_dir):
    root = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    for job, folder in ((jobs.ingest_api_pages, "roadstats_landing/api_pages"), (jobs.result_pack_export, "roadstats_exports/result_pack")):
        seen = []
        for _ in range(2):
            job(spark, small_tables_dir)
            files = [os.path.join(at, f) for at, _, names in os.walk(os.path.join(root, folder)) for f in names if f.endswith(".csv")]
            seen.append(files)
        assert len(seen[0]) == len(seen[1]) and not set(seen[0]) & set(seen[1])
