"""The `traffic` warehouse: raw table, day-partitioned fact table and summary marts.

Every build writes a new version folder below the table's location and points the catalog
entry at it only once the write has succeeded. A build never touches the files of another
one, so builds can run side by side, and results read from an earlier version stay valid.
Old versions are kept until the warehouse's owner removes them.
"""

from __future__ import annotations

import os
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from roadstats.operators.marts import marts_in_one_pass
from roadstats.schema import FACT_SCHEMA

DATABASE = "traffic"
_catalog = threading.Lock()


def table_location(warehouse_dir: str, table: str, database: str = DATABASE) -> str:
    return os.path.join(warehouse_dir, f"{database}.db", table)


def new_version(warehouse_dir: str, table: str, database: str = DATABASE) -> str:
    """A folder for the next build of a table, which no other build uses."""
    return os.path.join(table_location(warehouse_dir, table, database), f"version-{uuid.uuid4().hex}")


def ensure_database(spark: SparkSession, database: str = DATABASE) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_table(
    spark: SparkSession, name: str, path: str, schema=None, partitioned_by: str | None = None
) -> None:
    """Point the catalog entry of an external Parquet table at `path`."""
    cols = f"({_ddl(schema)})" if schema is not None else ""
    part = f"PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    with _catalog:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(f"CREATE TABLE {name} {cols} USING parquet {part} LOCATION '{path}'")
        if partitioned_by:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def register_loads(spark: SparkSession, table: str, path: str, schema: StructType, by_day: bool = False, database: str = DATABASE) -> None:
    """Register a table that streams append to, partitioned by load (and by day before it)."""
    ensure_database(spark, database)
    with_load = StructType([*schema.fields, StructField("load", StringType())])
    register_table(spark, f"{database}.{table}", path, with_load, partitioned_by="dt, load" if by_day else "load")


def write_fact(fact: DataFrame, path: str) -> None:
    """Full rebuild of the day-partitioned fact table at `path`.

    Static overwrite: no day survives from an earlier load. The rebalance hint lets adaptive
    execution size the write tasks: each day is hash-placed, days too large for one file
    are split and small days are packed, so a hot day never becomes one huge task.
    """
    (
        fact.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("dt")
        .parquet(path)
    )


def reload_fact_days(batch_fact: DataFrame, path: str) -> None:
    """Replace exactly the days present in `batch_fact`; all other days stay untouched.

    Dynamic partition overwrite on a path write, so rerunning the same batch gives the same
    table.
    """
    (
        batch_fact.hint("rebalance", "dt")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("dt")
        .parquet(path)
    )


def read_fact(spark: SparkSession, path: str, start: str | None = None, end: str | None = None, with_file: bool = False) -> DataFrame:
    """The fact table at `path`, optionally only days `start`..`end` (inclusive, yyyy-MM-dd).

    The explicit schema keeps `dt` a string; a range on `dt` becomes a partition filter, so
    only the day folders in range are listed and read. A table that is also partitioned by
    load is read whole. With `with_file` each row has its file's path below `path` as `data_file`.
    """
    file = [F.regexp_extract("_metadata.file_path", "(dt=.*)", 1).alias("data_file")] if with_file else []
    fact = spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_SCHEMA.names, *file)
    if start is not None:
        fact = fact.where(F.col("dt") >= start)
    if end is not None:
        fact = fact.where(F.col("dt") <= end)
    return fact


def store_fact_table(
    spark: SparkSession, fact: DataFrame, warehouse_dir: str, table: str = "dwd_traffic", database: str = DATABASE
) -> str:
    """Rebuild the fact table and register it as `database.table`; returns the new version's
    folder. `fact` may have more columns than a fact row."""
    ensure_database(spark, database)
    path = new_version(warehouse_dir, table, database)
    write_fact(fact, path)
    register_table(spark, f"{database}.{table}", path, fact.schema, partitioned_by="dt")
    return path


def store_raw_table(
    spark: SparkSession, raw: DataFrame, warehouse_dir: str, table: str = "ods_traffic", database: str = DATABASE
) -> str:
    """Write typed raw rows and (re)register them as `database.table`; returns the new
    version's folder."""
    ensure_database(spark, database)
    path = new_version(warehouse_dir, table, database)
    raw.write.parquet(path)
    register_table(spark, f"{database}.{table}", path)
    return path


def store_marts(spark: SparkSession, fact: DataFrame, warehouse_dir: str, database: str = DATABASE) -> dict[str, str]:
    """Build the six marts over `fact` (one scan, see `marts_in_one_pass`) and replace their
    tables; returns each mart's new folder."""
    return replace_marts(spark, marts_in_one_pass(fact), warehouse_dir, database)


def replace_marts(spark: SparkSession, built: dict[str, DataFrame], warehouse_dir: str, database: str = DATABASE) -> dict[str, str]:
    """Replace the tables of the marts in `built`; returns each mart's new folder."""
    ensure_database(spark, database)
    paths = {}
    for name in built:
        paths[name] = new_version(warehouse_dir, name, database)
        built[name].write.parquet(paths[name])
        register_table(spark, f"{database}.{name}", paths[name], built[name].schema)
    return paths


def publish_marts(spark: SparkSession, fact: DataFrame, warehouse_dir: str, database: str = DATABASE) -> DataFrame:
    """Replace the six mart tables and list (mart_name, row_count)."""
    return table_counts(spark, store_marts(spark, fact, warehouse_dir, database), "mart_name")


def table_counts(spark: SparkSession, paths: dict[str, str], name_col: str = "table_name") -> DataFrame:
    """(name, row_count) for stored tables given by their folders, counted from the data."""
    parts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(name_col), "row_count")
        for name, path in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def preview_mart(spark: SparkSession, path: str, n: int = 20) -> DataFrame:
    """First `n` rows in rank order of the block mart stored at `path`."""
    return (
        spark.read.parquet(path)
        .where(F.col("rank_by_congestion") <= n)
        .orderBy("rank_by_congestion")
    )
