"""Approximate percentiles against the exact ones, edge inputs, and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from roadstats.functions.measures import dense_row_number, exact_quantiles, running_sum
from roadstats.operators import adhoc, blocks, distributions, marts, report, stats, temporal
from roadstats.config import DEFAULT
from roadstats.schema import RAW_SCHEMA
from roadstats.functions.clean import build_fact
from roadstats.sources.tables import fact_rows


def nearest_rank(values, q):
    ordered = sorted(values)
    need = math.ceil(q * len(ordered))
    return ordered[max(need, 1) - 1]


def test_exact_quantiles_brute_force(spark):
    # Made-up values with repeats, a hot group and a one-row group.
    data = [("a", float(v % 17)) for v in range(300)] + [("b", 5.0)] + [("c", float(v)) for v in (3, 1, 2, 2)]
    df = spark.createDataFrame(data, "g string, v double")
    qs = {"q05": 0.05, "q50": 0.5, "q95": 0.95, "q100": 1.0}
    got = {r.g: r for r in exact_quantiles(df, "v", qs, ["g"]).collect()}
    for g in "abc":
        values = [v for k, v in data if k == g]
        for name, q in qs.items():
            assert getattr(got[g], name) == nearest_rank(values, q), (g, name)


def test_running_sum_and_ranks(spark):
    df = spark.createDataFrame([(i % 3, i, float(i % 5)) for i in range(200)], "p int, k int, v double")
    got = running_sum(df, F.col("v"), "cum", [F.col("k")], ["p"]).collect()
    for r in got:
        assert r.cum == sum(float(k % 5) for k in range(r.k + 1) if k % 3 == r.p)
    ranked = dense_row_number(df, "rn", [F.col("v").desc(), F.col("k")]).collect()
    assert sorted(r.rn for r in ranked) == list(range(1, 201))


def test_approximate_percentiles_within_one_percent(spark, tables_dir):
    fact = fact_rows(spark, tables_dir).cache()
    speeds = [r.speed for r in fact.select("speed").collect()]
    approx = stats.basic_stats(fact).first()
    exact = stats.basic_stats_exact(fact).first()
    for name, q in stats.SPEED_QUANTILES.items():
        truth = nearest_rank(speeds, q)
        assert getattr(exact, name) == truth
        assert abs(getattr(approx, name) - truth) <= 0.01 * abs(truth)
    for a, e in zip(temporal.hourly_pattern(fact).collect(), temporal.hourly_pattern_exact(fact).collect()):
        assert a.hour == e.hour and abs(a.median_speed - e.median_speed) <= 0.01 * e.median_speed + 0.01
    per_block = {}
    for r in fact.select("block_id", "speed").collect():
        per_block.setdefault(r.block_id, []).append(r.speed)
    for r in blocks.block_speed_quantiles(fact).collect():
        for col, q in (("p05_speed", 0.05), ("p50_speed", 0.5), ("p95_speed", 0.95)):
            truth = nearest_rank(per_block[r.block_id], q)
            assert abs(getattr(r, col) - truth) <= 0.01 * truth
    fact.unpersist()


REPORTS = [
    marts.mart_exponent_daily, marts.mart_block_comprehensive, marts.mart_hourly_detailed,
    marts.mart_weekday_weekend_compare, marts.mart_peak_hour_analysis, marts.mart_monthly_trend,
    adhoc.overview, adhoc.level_counts, adhoc.slowest_hours, adhoc.blocks_by_exponent, adhoc.speed_bands_4,
    adhoc.speed_exponent_corr, distributions.congestion_distribution, distributions.speed_histogram,
    distributions.exponent_histogram, temporal.hourly_pattern, temporal.hourly_pattern_exact,
    temporal.weekday_pattern, temporal.daily_trend, temporal.time_slot_distribution, temporal.quarter_hour_profile,
    temporal.volume_volatility, temporal.peak_period_profile, temporal.congestion_level_by_hour,
    blocks.congested_blocks, blocks.block_peak_congestion, blocks.monthly_block_ranking, blocks.block_anomaly_rates,
    blocks.block_speed_quantiles, stats.basic_stats, stats.basic_stats_exact, stats.basic_stats_long,
    stats.correlations, stats.anomaly_rates, stats.kpi_cards, report.summary_report, report.report_headline,
    lambda f: stats.weekend_delta(stats.weekend_compare(f)),
]

# Made-up inputs: nothing, one reading, and a constant column (every speed 50, weekdays only).
EDGE = {
    "empty": [],
    "one_row": [("1", 50.0, 100.0, 1520215200000, 1, 5.0, 60.0)],
    "constant": [(str(i % 3), 50.0, 100.0, 1520215200000 + i * 60000, 1, float(i % 7), 60.0) for i in range(50)],
}


@pytest.mark.parametrize("case", sorted(EDGE))
def test_reports_on_edge_inputs(spark, case):
    fact = build_fact(spark.createDataFrame(EDGE[case], RAW_SCHEMA))
    for rep in REPORTS:
        rows = rep(fact).collect()
        if case == "empty" and rep in (adhoc.overview, marts.mart_peak_hour_analysis, stats.basic_stats):
            assert len(rows) == 1
    one = stats.anomaly_rates(fact).first()
    if case == "empty":
        assert one.ultra_slow_count == 0 and one.ultra_slow_rate is None
    corr = adhoc.speed_exponent_corr(fact).first().corr
    assert corr is None
    delta = stats.weekend_delta(stats.weekend_compare(fact)).collect()
    assert delta == []


def test_reports_stay_in_the_jvm(spark, tables_dir):
    fact = fact_rows(spark, tables_dir)
    for rep in REPORTS:
        plan = rep(fact)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_needed_columns(spark, tables_dir):
    plan = adhoc.hourly_volume(fact_rows(spark, tables_dir))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<block_id:string,time_stamp:bigint>" in plan
    assert "PushedFilters: [IsNotNull(time_stamp)]" in plan


def test_percent_rounds_the_exact_quotient(spark):
    from roadstats.functions.measures import percent

    # 18 * 100 / 4060 = 0.44334975..., which must not round up to 0.4434.
    row = spark.createDataFrame([(18, 4060)], "p long, w long").select(
        percent(F.col("p"), F.col("w"), 4).alias("r4"), percent(F.col("p"), F.col("w"), 2).alias("r2")
    ).first()
    assert (row.r4, row.r2) == (0.4433, 0.44)


def _scans(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan parquet")


def test_one_pass_plans_scan_the_fact_table_once(spark, scratch, small_tables_dir):
    import os

    from roadstats.plans.dashboard import _grouped
    from roadstats.sources import warehouse as store

    path = store.store_fact_table(
        spark, fact_rows(spark, small_tables_dir), os.path.join(scratch, "wh-plans"), table="dwd_plan_test"
    )
    fact = store.read_fact(spark, path)
    assert _scans(_grouped(fact, DEFAULT)) == 1
    plan = fact.select("hour").groupBy("hour").count()._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<hour:int>" in plan


def test_travel_time_reliability_against_exact(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    per_block = {}
    for r in fact.select("block_id", "go_time").collect():
        per_block.setdefault(r.block_id, []).append(r.go_time)
    for r in blocks.block_travel_time_reliability(fact).collect():
        values = per_block[r.block_id]
        mean = sum(values) / len(values)
        assert r.total_records == len(values) and abs(r.avg_go_time - round(mean, 2)) <= 0.005 + 1e-9
        p50, p95 = nearest_rank(values, 0.5), nearest_rank(values, 0.95)
        assert abs(r.p50_go_time - p50) <= 0.01 * p50 and abs(r.p95_go_time - p95) <= 0.01 * p95
        assert abs(r.buffer_index - (r.p95_go_time - mean) / mean) <= 5e-5


def test_slow_share_counts_against_its_medians(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    per_block = {}
    for r in fact.select("block_id", "go_time").collect():
        per_block.setdefault(r.block_id, []).append(r.go_time)
    rows = blocks.block_slow_share(fact).collect()
    assert {r.block_id for r in rows} == set(per_block)
    for r in rows:
        values = per_block[r.block_id]
        truth = nearest_rank(values, 0.5)
        assert abs(r.median_go_time - truth) <= 0.01 * truth
        slow = sum(1 for v in values if v > 1.5 * r.median_go_time)
        assert (r.total_records, r.slow_count) == (len(values), slow)
        assert r.slow_share == round(slow * 100 / len(values) + 1e-12, 2)


def test_hourly_speed_quantiles_within_one_percent(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    per_hour = {}
    for r in fact.select("hour", "speed").collect():
        per_hour.setdefault(r.hour, []).append(r.speed)
    for r in temporal.hourly_speed_quantiles(fact).collect():
        for col, q in (("p05_speed", 0.05), ("p50_speed", 0.5), ("p95_speed", 0.95)):
            truth = nearest_rank(per_hour[r.hour], q)
            assert abs(getattr(r, col) - truth) <= 0.01 * truth
