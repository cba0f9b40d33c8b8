"""Size of the row batches that tasks exchange with Python."""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Whole texts are long: so many at a time keep a task's memory at a few MB.
BATCH_ROWS = 512
_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size to `BATCH_ROWS`; a lower one stays. It must hold
    when the plan runs, so it is not put back."""
    if not 0 < int(spark.conf.get(_SETTING)) <= BATCH_ROWS:
        spark.conf.set(_SETTING, str(BATCH_ROWS))
