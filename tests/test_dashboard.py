"""The one-pass dashboard data sets agree with the standalone reports."""

from __future__ import annotations

from roadstats.operators import blocks, distributions, marts, stats, temporal
from roadstats.plans.dashboard import CHARTS, dashboard_datasets
from roadstats.sources.tables import fact_rows


def _series(rows, chart, series):
    return {r.label: r.value for r in rows if r.chart == chart and r.series == series}


def test_dashboard_matches_reports(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    rows = dashboard_datasets(fact, min_block_records=60).collect()
    assert {r.chart for r in rows} == set(CHARTS)

    dist = distributions.congestion_distribution(fact).collect()
    assert _series(rows, "congestion_distribution", "percentage") == {r.congestion_level: r.percentage for r in dist}
    hourly = temporal.hourly_pattern(fact).collect()
    assert _series(rows, "hourly_pattern", "avg_speed") == {str(r.hour): r.avg_speed for r in hourly}
    busy = [r for r in rows if r.chart == "busiest_hours" and r.series == "traffic_volume"]
    assert [(int(r.label), r.value) for r in sorted(busy, key=lambda r: r.position)] == [
        (r.hour, r.traffic_volume) for r in temporal.peak_volume_hours(fact).collect()
    ]
    top_blocks = [r for r in rows if r.chart == "congested_blocks" and r.series == "avg_exponent"]
    assert [r.label for r in sorted(top_blocks, key=lambda r: r.position)] == [
        r.block_id for r in blocks.congested_blocks(fact, min_records=60).collect()
    ]
    corr = stats.correlations(fact).first()
    assert _series(rows, "correlations", "speed_exponent_corr") == {"all": corr.speed_exponent_corr}
    period = {r.time_slot: r.volume_per_hour for r in temporal.peak_period_profile(fact).collect()}
    assert _series(rows, "peak_period_profile", "volume_per_hour") == period
    monthly = {r.month: float(r.total_records) for r in marts.mart_monthly_trend(fact).collect()}
    assert _series(rows, "monthly_trend", "total_records") == monthly
