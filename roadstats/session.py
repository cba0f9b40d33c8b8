"""Session settings the jobs read: the shared checkpoint folder and the warehouse root."""

from __future__ import annotations

import atexit
import contextlib
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

#: Folders that `stored` has made since the innermost running call of `stored_alone` began.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, `spark.checkpoint.dir`.

    Jobs never pick a machine-local folder: on a cluster this setting names storage every
    executor can reach. A session in local mode may leave it unset; a folder under the warehouse
    directory is used then. On a cluster that folder could be one machine's own, so the setting
    is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors can reach")
        root = warehouse_root(spark).rstrip("/") + "/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as Parquet in the shared checkpoint folder and return a DataFrame over it.

    Used where several results read the same intermediate and must agree on it. It cuts the
    lineage, so a lost executor never forces a recomputation from the raw scan. The folder is
    removed when the program ends.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/stored-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    atexit.register(_remove, spark, path)
    if (made := _made.get()) is not None:
        made.append(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame]) -> DataFrame:
    """Store what `make` returns, then delete all that was stored on the way to it.

    Keeps a long session from filling the disk. What `make` stores must serve its result only.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        result = stored(make())
        made.pop()
    finally:
        _made.reset(token)
        for path in made:
            _remove(spark, path)
    return result


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that `stored` made, if Spark's JVM still runs."""
    with contextlib.suppress(Py4JError, OSError):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jvm.org.apache.hadoop.conf.Configuration()).delete(folder, True)


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for stored tables, from `spark.sql.warehouse.dir`."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root[len("file:"):] if root.startswith("file:") else root
