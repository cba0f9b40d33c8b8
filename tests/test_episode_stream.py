"""Episodes from a stream equal those of the batch report, however the readings arrive."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import functions as F

from roadstats import jobs
from roadstats.functions.clean import build_fact
from roadstats.operators.blocks import congestion_episodes
from roadstats.schema import RAW_SCHEMA
from roadstats.sources.tables import read_raw
from roadstats.streaming.episodes import current_episodes, report_episodes
from roadstats.streaming.sources import file_stream
from tests.conftest import assert_rows_match


def test_late_readings_join_episodes_across_restarts(spark, scratch):
    base = os.path.join(scratch, f"episodes-{uuid.uuid4().hex[:8]}")
    land, out, progress = (os.path.join(base, x) for x in ("land", "out", "progress"))
    midnight = 1_748_707_200_000  # 2025-06-01 00:00 in Shanghai
    # Made up for the test: slots around the turn of a month arrive out of order.
    batches = [[-1, 3], [0, 0], [1, 50], [2, -2]]
    wanted = [[(1, 1), (1, 1)], [(2, 3), (1, 1)], [(3, 4), (1, 1), (1, 1)], [(6, 7), (1, 1)]]
    everything = None
    for n, (slots, expected) in enumerate(zip(batches, wanted, strict=True)):
        rows = [("7", 10.0, 1.0, midnight + 300_000 * s, 1, 9.0 + n / 10, 1.0) for s in slots] + [("7", 10.0, 1.0, midnight, 1, 8.0, 1.0), ("8", 1.0, 1.0, None, 1, 9.0, 1.0)]
        batch = spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1)
        batch.write.mode("append").parquet(land)
        everything = batch if everything is None else everything.union(batch)
        report_episodes(file_stream(spark, land, RAW_SCHEMA), out, progress).awaitTermination()
        got = current_episodes(spark, out).collect()
        assert sorted((r.slots, r.readings) for r in got) == sorted(expected)
        assert_rows_match(got, congestion_episodes(build_fact(everything)).collect())


def test_stream_equals_batch_report(spark, small_tables_dir, scratch):
    base = os.path.join(scratch, f"episodes-{uuid.uuid4().hex[:8]}")
    raw = read_raw(spark, small_tables_dir)
    raw.repartition(3, F.col("speed")).write.parquet(base + "/land")
    stream = file_stream(spark, base + "/land", RAW_SCHEMA, max_files_per_trigger=1)
    report_episodes(stream, base + "/out", base + "/progress").awaitTermination()
    want = congestion_episodes(build_fact(raw)).collect()
    assert want
    assert_rows_match(current_episodes(spark, base + "/out").collect(), want)
    assert_rows_match(jobs.stream_congestion_episodes(spark, small_tables_dir).collect(), want)
