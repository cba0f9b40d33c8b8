"""Reading the input tables from a folder of Parquet files (one file or folder per table)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import build_fact
from roadstats.schema import RAW_COLUMNS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_raw(spark: SparkSession, tables_dir: str, name: str = "readings") -> DataFrame:
    """Raw readings with the seven raw columns in landed order."""
    return read_table(spark, tables_dir, name).select(*RAW_COLUMNS)


def fact_rows(
    spark: SparkSession, tables_dir: str, name: str = "readings", cfg: TrafficConfig = DEFAULT
) -> DataFrame:
    """Fact rows cleaned on the fly from a raw reading table (no write)."""
    return build_fact(read_raw(spark, tables_dir, name), cfg)
