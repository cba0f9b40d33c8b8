"""Reports on streets over time, against exhaustive versions."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.operators import leaders, levels
from roadstats.operators.leaders import jam_leaders
from roadstats.operators.levels import best_split, congestion_level_periods
from roadstats.operators.profile_groups import daily_profiles, street_profile_groups
from roadstats.operators.speed_summaries import daily_speed_summaries, speed_percentiles
from roadstats.plans.compaction import write_compacted
from roadstats.sources.tables import fact_rows
from roadstats.sources.warehouse import read_fact
from tests.conftest import assert_rows_match


def test_leaders_do_not_depend_on_tiles(spark, tables_dir, monkeypatch):
    fact = fact_rows(spark, tables_dir)
    whole = jam_leaders(fact).collect()
    monkeypatch.setattr(leaders, "TILE", 10)
    assert whole
    assert_rows_match(jam_leaders(fact).collect(), whole)
    assert jam_leaders(fact.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_split_against_all_splits(seed):
    random = np.random.default_rng(seed)
    days = 9
    counts = random.integers(1, 5, days)
    level = np.repeat(random.integers(0, 3, 3), 3)
    values = [list(level[d] + random.normal(0, 0.5, counts[d])) for d in range(days)]
    penalty = random.choice([0.1, 1.0, 5.0])

    def cost(firsts):
        ends = [*firsts[1:], days]
        parts = [np.concatenate(values[a:b]) for a, b in zip(firsts, ends, strict=True)]
        return sum(((p - p.mean()) ** 2).sum() + penalty for p in parts)

    every = [[0, *cut] for k in range(days) for cut in combinations(range(1, days), k)]
    got = best_split(counts, np.array([sum(v) for v in values]), np.array([sum(x * x for x in v) for v in values]), penalty)
    assert cost(got) == pytest.approx(min(map(cost, every)))


def test_equal_splits_have_the_fewest_periods():
    ones = np.ones(6)
    assert best_split(ones, np.array([0.0, 0, 0, 2, 2, 2]), np.array([0.0, 0, 0, 4, 4, 4]), 6.0) == [0]
    assert best_split(ones, np.array([0.0, 0, 0, 2, 2, 2]), np.array([0.0, 0, 0, 4, 4, 4]), 5.9) == [0, 3]


def test_planted_shift_is_found(spark):
    random, rows = Random(1), []
    # Made up for the test: one street with roadworks from day 60 to 99, one without.
    for i in range(150):
        day = date(2025, 3, 1) + timedelta(i)
        for _ in range(4):
            weekend = 2.0 * (day.weekday() > 4)
            rows.append(("works", str(day), day.isoweekday() % 7 + 1, 5.0 - weekend + 3.0 * (60 <= i < 100) + random.gauss(0, 0.5)))
            rows.append(("steady", str(day), day.isoweekday() % 7 + 1, 4.0 - weekend))
    fact = spark.createDataFrame([*rows, ("steady", None, None, 9.0), ("steady", "2025-03-01", 7, None)], "block_id string, dt string, weekday int, exponent double")
    got = sorted(congestion_level_periods(fact).collect())
    assert [(r.block_id, r.first_dt, r.readings) for r in got] == [("steady", "2025-03-01", 600), ("works", "2025-03-01", 240), ("works", "2025-04-30", 160), ("works", "2025-06-09", 200)]
    assert got[0].shift is None and got[1].shift is None and got[2].shift == pytest.approx(3, abs=0.2) and got[3].shift == pytest.approx(-3, abs=0.2)
    assert levels.congestion_level_periods(fact.limit(0)).count() == 0


def test_percentiles_from_summaries(spark, small_tables_dir):
    speeds = defaultdict(lambda: defaultdict(list))
    fact = fact_rows(spark, small_tables_dir).where("dt is not null")
    for r in fact.select("block_id", "dt", "speed").collect():
        speeds[r.block_id][date.fromisoformat(r.dt)].append(r.speed)

    def check(row, first, last):
        values = sorted(v for day, own in speeds[row.block_id].items() if first <= day <= last for v in own)
        assert row.readings == len(values)
        for got, q in ((row.p05_speed, 5), (row.p50_speed, 50), (row.p95_speed, 95)):
            assert math.isclose(got, values[-(-q * len(values) // 100) - 1], rel_tol=0.0051)

    rolling = jobs.rolling_speed_percentiles(spark, small_tables_dir).collect()
    assert len(rolling) == sum(map(len, speeds.values()))
    for row in rolling:
        day = date.fromisoformat(row.dt)
        check(row, day - timedelta(27), day)
    june = speed_percentiles(daily_speed_summaries(fact), "2025-06-01", "2025-07-15").collect()
    assert june
    for row in june:
        check(row, date(2025, 6, 1), date(2025, 7, 15))
    assert spark.table("traffic.speed_summaries").count() == len(rolling)


def test_outages_of_repeated_and_single_reports(spark):
    from roadstats.operators.outages import sensor_outages

    # Made up for the test: minutes after midnight at which two sensors report.
    rows = [("a", "2025-11-30", m) for m in (0, 1, 1, 2, 3, 4, 30)] + [("b", "2025-11-30", 5), ("b", "2025-11-30", 5)]
    fact = spark.createDataFrame(rows, "block_id string, dt string, minute int").withColumn("event_time", F.timestamp_add("MINUTE", "minute", F.col("dt").cast("timestamp_ntz")))
    got = sorted((r.last_seen.minute, r.silent_seconds, r.usual_seconds, r.seen_again is None) for r in sensor_outages(fact).collect())
    assert got == [(4, 26 * 60, 60, False), (30, 23 * 3600 + 1800, 60, True)]


@pytest.mark.parametrize("folder", ["tables_dir", "odd_tables_dir"])
def test_missing_hours(spark, request, folder):
    tables = request.getfixturevalue(folder)
    fact = fact_rows(spark, tables)
    cells = defaultdict(list)
    for r in fact.where("exponent is not null and dt between '2025-03-01' and '2025-11-30'").select("block_id", "dt", "hour", "exponent").collect():
        cells[r.block_id, r.dt, r.hour].append(r.exponent)
    of_hour = defaultdict(list)
    for (block, _, hour), values in cells.items():
        of_hour[block, hour].append(sum(values) / len(values))
    overall = np.mean([v for own in of_hour.values() for v in own])
    rows = jobs.fill_missing_hours(spark, tables).collect()
    keys = {(r.block_id, r.dt, r.hour) for r in rows}
    assert len(keys) == len(rows) == fact.select("block_id").distinct().count() * 275 * 24 - len(cells) and not keys & set(cells)
    assert all(0 <= r.estimated_exponent <= 10 for r in rows)
    known = [r for r in rows if r.redelivered_exponent is not None]
    plain = [np.mean(of_hour.get((r.block_id, r.hour), [overall])) for r in known]
    error = np.mean([abs(r.estimated_exponent - r.redelivered_exponent) for r in known])
    assert len(known) > 500 and error < 0.93 * np.mean([abs(p - r.redelivered_exponent) for p, r in zip(plain, known, strict=True)])


def test_profile_groups(spark, tables_dir):
    fact = fact_rows(spark, tables_dir)
    profiles = {r.block_id: np.array(r.profile) for r in daily_profiles(fact).collect()}
    rows = street_profile_groups(fact).collect()
    groups = {r.block_id: r.group_no for r in rows}
    centres = {g: np.mean([profiles[b] for b in groups if groups[b] == g], axis=0) for g in set(groups.values())}
    assert groups.keys() == profiles.keys() and set(centres) == {1, 2, 3, 4}
    for r in rows:
        far = {g: np.linalg.norm(profiles[r.block_id] - c) for g, c in centres.items()}
        assert r.distance == pytest.approx(far[r.group_no]) and r.distance <= min(far.values()) + 0.001


def test_fewer_profiles_than_groups(spark):
    fact = spark.createDataFrame([("a", 1, 2.0), ("b", 1, 2.0), ("c", 1, 5.0), ("d", 1, None)], "block_id string, hour int, exponent double")
    rows = {r.block_id: (r.group_no, r.distance) for r in street_profile_groups(fact).collect()}
    assert rows["a"] == rows["b"] and {g for g, _ in rows.values()} == {1, 2} and {d for _, d in rows.values()} == {0.0} and "d" not in rows
    assert street_profile_groups(fact.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [1_000_000, 7])
def test_compacted_files(spark, small_tables_dir, scratch, limit):
    fact = fact_rows(spark, small_tables_dir).repartition(4).cache()
    path = f"{scratch}/compacted-{limit}"
    write_compacted(fact, path, limit)
    rows = read_fact(spark, path, with_file=True).collect()
    assert_rows_match([r[:-1] for r in rows], fact.collect())
    days = defaultdict(lambda: defaultdict(list))
    for r in rows:
        days[r.dt][r.data_file].append((r.block_id, r.event_time))
    for files in days.values():
        assert len(files) <= 1 + sum(map(len, files.values())) // limit
        ends = sorted((min(own), max(own)) for own in files.values())
        assert all(a[1] <= b[0] for a, b in zip(ends, ends[1:]))
    assert any(len(files) > 1 for files in days.values()) == (limit == 7)


def test_compaction_of_the_streamed_table(spark, small_tables_dir):
    for _ in range(2):
        rows = jobs.compact_fact_table(spark, small_tables_dir)
        want = jobs.stream_ingest_pages(spark, small_tables_dir)
        assert_rows_match(rows.drop("data_file").collect(), want.collect())
    assert rows.select("data_file").distinct().count() == rows.select("dt").distinct().count()
