"""Every report against its DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from roadstats.operators import adhoc, blocks, distributions, leaders, marts, outages, stats, temporal
from roadstats.sources.tables import fact_rows, read_table
from tests.conftest import assert_rows_match
from tests.oracle import run

# (report, DuckDB SQL, rows compared in order)
CASES = {
    "mart_exponent_daily": (marts.mart_exponent_daily, marts.MART_EXPONENT_DAILY_SQL, False),
    "mart_block_comprehensive": (marts.mart_block_comprehensive, marts.MART_BLOCK_COMPREHENSIVE_SQL, False),
    "mart_hourly_detailed": (marts.mart_hourly_detailed, marts.MART_HOURLY_DETAILED_SQL, False),
    "mart_weekday_weekend_compare": (
        marts.mart_weekday_weekend_compare, marts.MART_WEEKDAY_WEEKEND_COMPARE_SQL, False),
    "mart_peak_hour_analysis": (marts.mart_peak_hour_analysis, marts.MART_PEAK_HOUR_ANALYSIS_SQL, False),
    "mart_monthly_trend": (marts.mart_monthly_trend, marts.MART_MONTHLY_TREND_SQL, False),
    "overview": (adhoc.overview, adhoc.OVERVIEW_SQL, False),
    "level_counts": (adhoc.level_counts, adhoc.LEVEL_COUNTS_SQL, False),
    "hourly_volume": (adhoc.hourly_volume, adhoc.HOURLY_VOLUME_SQL, False),
    "slowest_hours": (adhoc.slowest_hours, adhoc.SLOWEST_HOURS_SQL, True),
    "busiest_hours": (adhoc.busiest_hours, adhoc.BUSIEST_HOURS_SQL, True),
    "weekday_volume": (adhoc.weekday_volume, adhoc.WEEKDAY_VOLUME_SQL, False),
    "blocks_by_exponent": (adhoc.blocks_by_exponent, adhoc.BLOCKS_BY_EXPONENT_SQL, True),
    "blocks_by_volume": (adhoc.blocks_by_volume, adhoc.BLOCKS_BY_VOLUME_SQL, True),
    "day_type_speed": (adhoc.day_type_speed, adhoc.DAY_TYPE_SPEED_SQL, False),
    "time_slot_volume": (adhoc.time_slot_volume, adhoc.TIME_SLOT_VOLUME_SQL, False),
    "speed_bands_4": (adhoc.speed_bands_4, adhoc.SPEED_BANDS_4_SQL, False),
    "speed_exponent_corr": (adhoc.speed_exponent_corr, adhoc.SPEED_EXPONENT_CORR_SQL, False),
    "congestion_distribution": (
        distributions.congestion_distribution, distributions.CONGESTION_DISTRIBUTION_SQL, False),
    "speed_histogram": (distributions.speed_histogram, distributions.SPEED_HISTOGRAM_SQL, False),
    "speed_bands_5": (distributions.speed_bands_5, distributions.SPEED_BANDS_5_SQL, False),
    "exponent_histogram": (distributions.exponent_histogram, distributions.EXPONENT_HISTOGRAM_SQL, False),
    "hourly_pattern_exact": (temporal.hourly_pattern_exact, temporal.HOURLY_PATTERN_EXACT_SQL, False),
    "period_slot_profile": (temporal.period_slot_profile, temporal.PERIOD_SLOT_PROFILE_SQL, True),
    "weekday_pattern": (temporal.weekday_pattern, temporal.WEEKDAY_PATTERN_SQL, False),
    "daily_trend": (temporal.daily_trend, temporal.DAILY_TREND_SQL, True),
    "time_slot_distribution": (temporal.time_slot_distribution, temporal.TIME_SLOT_DISTRIBUTION_SQL, False),
    "quarter_hour_profile": (temporal.quarter_hour_profile, temporal.QUARTER_HOUR_PROFILE_SQL, True),
    "volume_volatility": (temporal.volume_volatility, temporal.VOLUME_VOLATILITY_SQL, False),
    "peak_period_profile": (temporal.peak_period_profile, temporal.PEAK_PERIOD_PROFILE_SQL, False),
    "weekday_hour_matrix": (temporal.weekday_hour_matrix, temporal.WEEKDAY_HOUR_MATRIX_SQL, False),
    "congestion_level_by_hour": (temporal.congestion_level_by_hour, temporal.CONGESTION_LEVEL_BY_HOUR_SQL, False),
    "congested_blocks": (lambda f: blocks.congested_blocks(f, min_records=10000), blocks.CONGESTED_BLOCKS_SQL, True),
    "busy_blocks": (blocks.busy_blocks, blocks.BUSY_BLOCKS_SQL, True),
    "ultra_slow_blocks": (blocks.ultra_slow_blocks, blocks.ULTRA_SLOW_BLOCKS_SQL, True),
    "block_peak_congestion": (blocks.block_peak_congestion, blocks.BLOCK_PEAK_CONGESTION_SQL, False),
    "block_daily_trend": (blocks.block_daily_trend, blocks.BLOCK_DAILY_TREND_SQL, False),
    "monthly_block_ranking": (blocks.monthly_block_ranking, blocks.MONTHLY_BLOCK_RANKING_SQL, False),
    "block_anomaly_rates": (blocks.block_anomaly_rates, blocks.BLOCK_ANOMALY_RATES_SQL, False),
    "weekend_compare_by_block": (blocks.weekend_compare_by_block, blocks.WEEKEND_COMPARE_BY_BLOCK_SQL, False),
    "block_hour_profile": (blocks.block_hour_profile, blocks.BLOCK_HOUR_PROFILE_SQL, False),
    "day_over_day_change": (blocks.day_over_day_change, blocks.DAY_OVER_DAY_CHANGE_SQL, False),
    "congestion_episodes": (blocks.congestion_episodes, blocks.CONGESTION_EPISODES_SQL, False),
    "jam_leaders": (leaders.jam_leaders, leaders.JAM_LEADERS_SQL, False),
    "sensor_outages": (outages.sensor_outages, outages.SENSOR_OUTAGES_SQL, False),
    "peak_congestion_hours": (temporal.peak_congestion_hours, temporal.PEAK_CONGESTION_HOURS_SQL, True),
    "basic_stats_exact": (stats.basic_stats_exact, stats.BASIC_STATS_EXACT_SQL, False),
    "correlations": (stats.correlations, stats.CORRELATIONS_SQL, False),
    "anomaly_rates": (stats.anomaly_rates, stats.ANOMALY_RATES_SQL, False),
    "weekend_compare": (stats.weekend_compare, stats.WEEKEND_COMPARE_SQL, False),
    "weekend_delta": (lambda f: stats.weekend_delta(stats.weekend_compare(f)), stats.WEEKEND_DELTA_SQL, False),
    "kpi_cards": (stats.kpi_cards, stats.KPI_CARDS_SQL, False),
}


@pytest.fixture(scope="module")
def fact(spark, tables_dir):
    cached = fact_rows(spark, tables_dir).cache()
    yield cached
    cached.unpersist()


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_duckdb(name, spark, fact, tables_dir):
    report, sql, ordered = CASES[name]
    actual = report(fact).collect()
    expected = run(tables_dir, sql)
    assert_rows_match(actual, expected, ordered=ordered)


def test_custom_slots_match_duckdb(spark, fact, tables_dir):
    slots = read_table(spark, tables_dir, "time_slots")
    actual = temporal.time_slot_distribution_custom(fact, slots).collect()
    expected = run(tables_dir, temporal.TIME_SLOT_DISTRIBUTION_CUSTOM_SQL)
    assert_rows_match(actual, expected)


def test_one_pass_marts_equal_separate_marts(spark, fact):
    built = marts.marts_in_one_pass(fact)
    for name, build in marts.MARTS:
        assert built[name].columns == build(fact).columns, name
        assert_rows_match(built[name].collect(), build(fact).collect())


def test_reload_audit_matches_duckdb(spark, fact, tables_dir):
    batch = fact_rows(spark, tables_dir, "redelivered_readings")
    assert_rows_match(blocks.reload_audit(fact, batch).collect(), run(tables_dir, blocks.RELOAD_AUDIT_SQL))
