"""Unusual hours, the forecast, and the exports of the analyses."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from roadstats.operators import cells
from roadstats.plans.exports import analysis_exports
from roadstats.sources.tables import fact_rows
from tests.conftest import assert_rows_match
from tests.oracle import run


def test_unusual_hours_match_sql(spark, tables_dir):
    ours = cells.unusual_congestion(fact_rows(spark, tables_dir)).collect()
    assert ours
    assert_rows_match(ours, run(tables_dir, cells.UNUSUAL_CONGESTION_SQL), rel=1e-6)


def test_forecast_beats_the_mean_and_does_not_look_ahead(spark, tables_dir):
    fact = fact_rows(spark, tables_dir)
    forecast = cells.congestion_forecast(fact)
    mean = cells.hourly_cells(fact).where("dt < '2025-11-01'").agg(F.avg("avg_exponent")).first()[0]
    actual = F.col("actual_exponent")
    ours, plain, low, high = forecast.agg(
        F.avg(F.abs(actual - F.col("predicted_exponent"))), F.avg(F.abs(actual - mean)),
        F.min("predicted_exponent"), F.max("predicted_exponent"),
    ).first()
    assert ours <= 0.9 * plain and low >= 0 and high <= 10
    changed = fact.withColumn("exponent", F.when(F.col("dt") < "2025-11-01", F.col("exponent")).otherwise(F.col("exponent") * 0))
    keys = ["block_id", "dt", "hour", "predicted_exponent"]
    assert_rows_match(cells.congestion_forecast(changed).select(*keys).collect(), forecast.select(*keys).collect())


def test_exports_hold_their_reports(spark, tables_dir, tmp_path):
    fact = fact_rows(spark, tables_dir)
    for _ in range(2):
        listed = {(r.format, r.export_name): r.row_count for r in analysis_exports(spark, fact, str(tmp_path)).collect()}
    assert len(listed) == 12 and listed["csv", "congested_blocks"] == 0
    (empty,) = (tmp_path / "csv" / "congested_blocks").glob("*.csv")
    assert empty.read_text().splitlines() == ["block_id,record_count,avg_speed,avg_exponent,avg_go_time,severe_congestion_rate"]
    (summary,) = (tmp_path / "json" / "summary_report").glob("*.json")
    text = summary.read_text(encoding="utf-8")
    assert "畅通" in text and json.loads(text)["total_records"] == fact.count()
    assert spark.read.parquet(str(tmp_path / "parquet" / "spark_hourly_pattern")).count() == listed["parquet", "spark_hourly_pattern"]
