"""The summary document and headline row agree with the reports they are built from."""

from __future__ import annotations

from roadstats.operators import distributions, report, stats, temporal
from roadstats.sources.tables import fact_rows


def test_summary_and_headline(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir)
    basic = stats.basic_stats(fact).first()
    doc = report.summary_report(fact).first()
    assert (doc.total_records, doc.total_blocks, doc.avg_speed, doc.avg_exponent) == (
        basic.total_records, basic.total_blocks, basic.avg_speed, basic.avg_exponent)
    assert (doc.date_range.start, doc.date_range.end) == (basic.start_date, basic.end_date)
    dist = sorted(distributions.congestion_distribution(fact).collect(),
                  key=lambda r: (-r.record_count, r.congestion_level))
    assert [(x.level, x.percentage) for x in doc.congestion_distribution] == [
        (r.congestion_level, r.percentage) for r in dist]
    assert [(x.hour, x.volume) for x in doc.peak_hours] == [
        (r.hour, r.traffic_volume) for r in temporal.peak_volume_hours(fact).collect()]

    head = report.report_headline(fact).first()
    days = {r.day_type: r.avg_speed for r in stats.weekend_compare(fact).collect()}
    assert head.weekend_avg_speed == days.get("周末", 0.0)
    assert head.weekday_avg_speed == days.get("工作日", 0.0)
    assert head.p50_speed == basic.p50_speed and head.start_date == basic.start_date


def test_headline_without_weekend_rows(spark, small_tables_dir):
    fact = fact_rows(spark, small_tables_dir).where("NOT is_weekend")
    head = report.report_headline(fact).first()
    assert head.weekend_avg_speed == 0.0 and head.weekday_avg_speed > 0
