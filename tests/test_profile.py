"""The two-scan base reports equal the standalone reports."""

from __future__ import annotations

from pyspark.sql import functions as F

from roadstats.plans.exports import separate_base_reports
from roadstats.plans.profile import base_reports_from_profile
from roadstats.sources.tables import fact_rows
from tests.conftest import assert_rows_match

# Approximate percentile columns: the sketches may differ slightly between plans.
APPROX = {"basic_stats": {"p25_speed", "p50_speed", "p75_speed", "p90_speed", "p95_speed", "p99_speed"},
          "hourly_pattern": {"median_speed"}}


def _drop(df, cols):
    return df.drop(*cols) if cols else df


def test_profile_reports_equal_standalone(spark, tables_dir):
    fact = fact_rows(spark, tables_dir)
    one_pass = base_reports_from_profile(fact)
    standalone = separate_base_reports(fact)
    assert set(one_pass) == set(standalone)
    for name, expected in standalone.items():
        got = one_pass[name]
        assert got.columns == expected.columns, name
        approx = APPROX.get(name, set())
        assert_rows_match(_drop(got, approx).collect(), _drop(expected, approx).collect(), ordered=True)
        for col in approx:
            pairs = zip(got.select(col).collect(), expected.select(col).collect())
            assert all(abs(a[0] - b[0]) <= 0.01 * abs(b[0]) + 0.01 for a, b in pairs), (name, col)


def test_profile_on_empty_input(spark, tables_dir):
    empty = fact_rows(spark, tables_dir).where(F.lit(False))
    reports = base_reports_from_profile(empty)
    basic = reports["basic_stats"].collect()
    assert len(basic) == 1 and basic[0].total_records == 0 and basic[0].total_blocks == 0
    assert reports["congestion_distribution"].count() == 0
