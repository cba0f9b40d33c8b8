"""Cleaning rules on hand-made boundary rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from roadstats.config import TrafficConfig
from roadstats.functions.clean import build_fact, epoch_seconds, seconds_between
from roadstats.schema import FACT_COLUMNS, RAW_SCHEMA

# Made-up readings at the edges of every rule (local zone Asia/Shanghai, UTC+8).
BOUNDARY = [
    ("1", 40.0, 1000.0, 1520179200000, 1, 2.0, 90.0),
    ("1", 0.0, None, 1520204399999, 84, 2.01, None),
    ("2", None, 500.0, 1520204400000, 85, 4.0, 60.0),
    ("2", -5.0, 500.0, 1520215199000, 120, 6.0, 60.0),
    ("3", 9.99, 200.0, 1520215200000, 121, 8.0, 72.0),
    ("3", 10.0, 200.0, 1520240400000, 205, 12.0, 72.0),
    ("4", 80.0, 900.0, 1520682300000, 238, -1.0, 40.0),
    ("4", 90.5, 900.0, 1520769600000, 241, None, 36.0),
    (None, 50.0, 100.0, 1520179200000, 1, 1.0, 7.0),
    ("5", 50.0, 100.0, None, 1, 1.0, 7.0),
    (" 6", float("nan"), float("nan"), 1520179200000, 1, float("nan"), 7.0),
    ("\\N", 50.0, 100.0, 1520179200000, 1, 1.0, 7.0),
    ("", 50.0, 100.0, 1520179200000, 1, 1.0, 7.0),
]

# (event_time, speed, exponent, weekday, quarter_hour, time_slot, congestion_level)
EXPECTED = [
    (dt.datetime(2018, 3, 5, 0, 0, 0), 40.0, 2.0, 2, 0, "平峰", "畅通"),
    (dt.datetime(2018, 3, 5, 6, 59, 59), 30.0, 2.01, 2, 3, "平峰", "基本畅通"),
    (dt.datetime(2018, 3, 5, 7, 0, 0), 30.0, 4.0, 2, 0, "早高峰", "基本畅通"),
    (dt.datetime(2018, 3, 5, 9, 59, 59), 30.0, 6.0, 2, 3, "早高峰", "缓行"),
    (dt.datetime(2018, 3, 5, 10, 0, 0), 9.99, 8.0, 2, 0, "平峰", "较拥堵"),
    (dt.datetime(2018, 3, 5, 17, 0, 0), 10.0, 10.0, 2, 0, "晚高峰", "拥堵"),
    (dt.datetime(2018, 3, 10, 19, 45, 0), 80.0, 0.0, 7, 3, "晚高峰", "畅通"),
    (dt.datetime(2018, 3, 11, 20, 0, 0), 90.5, None, 1, 0, "平峰", "拥堵"),
    (dt.datetime(2018, 3, 5, 0, 0, 0), 30.0, None, 2, 0, "平峰", "拥堵"),
]


def test_boundary_rows(spark):
    raw = spark.createDataFrame(BOUNDARY, RAW_SCHEMA)
    fact = build_fact(raw)
    assert tuple(fact.columns) == FACT_COLUMNS
    rows = sorted(fact.collect(), key=lambda r: (r.event_time, r.block_id))
    got = sorted(
        [(r.event_time, r.speed, r.exponent, r.weekday, r.quarter_hour, r.time_slot, r.congestion_level) for r in rows]
    )
    assert got == sorted(EXPECTED)
    by_block = {r.block_id for r in rows}
    assert by_block == {"1", "2", "3", "4", "6"}
    trimmed = [r for r in rows if r.block_id == "6"][0]
    assert trimmed.golen == 0.0 and trimmed.go_time == 7.0
    first = [r for r in rows if r.speed == 30.0 and r.exponent == 2.01][0]
    assert first.golen == 0.0 and first.go_time == 0.0
    assert all(r.dt == r.event_time.date().isoformat() for r in rows)
    assert all(r.is_weekend == (r.weekday in (1, 7)) for r in rows)
    names = {2: "周一", 7: "周六", 1: "周日"}
    assert all(r.weekday_name == names[r.weekday] for r in rows)


def test_result_does_not_depend_on_session_zone(spark):
    raw = spark.createDataFrame(BOUNDARY, RAW_SCHEMA)
    before = build_fact(raw).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        after = build_fact(raw).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert sorted(map(tuple, before), key=str) == sorted(map(tuple, after), key=str)


def test_period_slots_set_the_time_of_day(spark):
    # Made-up readings whose timestamps hold only the local day (local midnight).
    midnight = 1520179200000
    raw = spark.createDataFrame(
        [
            ("1", 40.0, 1.0, midnight, 1, 1.0, 1.0),
            ("1", 40.0, 1.0, midnight, 85, 1.0, 1.0),
            ("1", 40.0, 1.0, midnight, 288, 1.0, 1.0),
            ("1", 40.0, 1.0, midnight + 3_600_000, 0, 1.0, 1.0),
            ("1", 40.0, 1.0, midnight + 3_600_000, 289, 1.0, 1.0),
            ("1", 40.0, 1.0, midnight + 3_600_000, None, 1.0, 1.0),
        ],
        RAW_SCHEMA,
    )
    fact = build_fact(raw, TrafficConfig(period_minutes=5))
    got = sorted((r.period if r.period is not None else -1, r.event_time, r.hour, r.time_slot) for r in fact.collect())
    day = dt.datetime(2018, 3, 5)
    assert got == sorted(
        [
            (1, day, 0, "平峰"),
            (85, day + dt.timedelta(hours=7), 7, "早高峰"),
            (288, day + dt.timedelta(hours=23, minutes=55), 23, "平峰"),
            (0, day + dt.timedelta(hours=1), 1, "平峰"),
            (289, day + dt.timedelta(hours=1), 1, "平峰"),
            (-1, day + dt.timedelta(hours=1), 1, "平峰"),
        ]
    )


def test_empty_input_gives_empty_fact(spark):
    fact = build_fact(spark.createDataFrame([], RAW_SCHEMA))
    assert fact.count() == 0


def test_seconds_between_times_that_daylight_saving_skips(spark):
    # 02:30 on this day does not exist in the session's zone.
    times = spark.createDataFrame([("2025-03-09 02:30:00", "2025-03-09 03:00:00")], "a string, b string").select(F.col("a").cast("timestamp_ntz"), F.col("b").cast("timestamp_ntz"))
    row = times.select(seconds_between(F.col("a"), F.col("b")), epoch_seconds(F.col("a"))).first()
    assert tuple(row) == (1800, 1741487400)
