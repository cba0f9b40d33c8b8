"""End-to-end warehouse runs: landed files -> raw table -> fact table -> marts -> exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.config import DEFAULT, TrafficConfig
from roadstats.functions.clean import build_fact
from roadstats.operators.report import summary_from
from roadstats.plans.exports import base_reports, result_pack_export
from roadstats.schema import RAW_SCHEMA
from roadstats.sources.exports import export_csv, export_json, export_parquet
from roadstats.sources.landed_csv import csv_rejects, parse_landed_lines
from roadstats.sources.warehouse import (
    DATABASE,
    read_fact,
    store_fact_table,
    store_marts,
    store_raw_table,
    table_counts,
)


def load_raw_csv(
    spark: SparkSession, lines: DataFrame, warehouse_dir: str, quarantine_dir: str, database: str = DATABASE
) -> DataFrame:
    """Parse landed lines into the typed raw table `database.ods_traffic` (recreated on each
    run) and write rejected lines to `quarantine_dir`. Returns the stored raw table."""
    path = store_raw_table(spark, parse_landed_lines(lines), warehouse_dir, database=database)
    csv_rejects(lines).write.mode("overwrite").parquet(quarantine_dir)
    return spark.read.schema(RAW_SCHEMA).parquet(path)


def warehouse_build(
    spark: SparkSession,
    lines: DataFrame,
    warehouse_dir: str,
    quarantine_dir: str,
    cfg: TrafficConfig = DEFAULT,
    database: str = DATABASE,
) -> DataFrame:
    """Register the landed files as the raw table, rebuild the fact table from it and
    publish the six marts over the stored fact table. Lists (table_name, row_count)."""
    return table_counts(spark, build_tables(spark, lines, warehouse_dir, quarantine_dir, cfg, database))


def build_tables(
    spark: SparkSession,
    lines: DataFrame,
    warehouse_dir: str,
    quarantine_dir: str,
    cfg: TrafficConfig = DEFAULT,
    database: str = DATABASE,
) -> dict[str, str]:
    """Rebuild every table of the warehouse from landed lines; returns the new folders."""
    raw_path = store_raw_table(spark, parse_landed_lines(lines), warehouse_dir, database=database)
    csv_rejects(lines).write.mode("overwrite").parquet(quarantine_dir)
    raw = spark.read.schema(RAW_SCHEMA).parquet(raw_path)
    fact_path = store_fact_table(spark, build_fact(raw, cfg), warehouse_dir, database=database)
    marts = store_marts(spark, read_fact(spark, fact_path), warehouse_dir, database)
    return {"ods_traffic": raw_path, "dwd_traffic": fact_path, **marts}


def end_to_end_refresh(
    spark: SparkSession,
    lines: DataFrame,
    warehouse_dir: str,
    export_dir: str,
    cfg: TrafficConfig = DEFAULT,
    database: str = DATABASE,
) -> DataFrame:
    """Full refresh: warehouse build, then every analysis export over the stored fact table.

    Each base report is computed once from the stored fact table (column-pruned scans) and
    written as Parquet; the CSV results, the JSON summary document and the numbered
    tab-separated result pack are then derived from those small stored results, so the fact
    table is not scanned again for them. Lists (output, kind, row_count).
    """
    paths = build_tables(spark, lines, warehouse_dir, os.path.join(export_dir, "quarantine"), cfg, database)
    tables = table_counts(spark, paths, "output").select("output", F.lit("table").alias("kind"), "row_count")
    fact = read_fact(spark, paths["dwd_traffic"])
    stored = {}
    for name, df in base_reports(fact, cfg).items():
        path = os.path.join(export_dir, "parquet", name)
        export_parquet(df, path)
        stored[name] = spark.read.parquet(path)
    for name in ("hourly_pattern", "congestion_distribution", "weekend_compare", "congested_blocks"):
        export_csv(stored[name], os.path.join(export_dir, "csv", name))
    summary = summary_from(stored["basic_stats"], stored["congestion_distribution"], stored["hourly_pattern"])
    export_json(summary, os.path.join(export_dir, "json", "summary_report"))
    pack = result_pack_export(spark, None, os.path.join(export_dir, "result_pack"), cfg, base=stored).select(
        F.col("file_name").alias("output"), F.lit("result_pack").alias("kind"), "row_count"
    )
    written = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("output"), F.lit("parquet").alias("kind"), "row_count"
        )
        for name, df in stored.items()
    ]
    out = tables.unionByName(pack)
    for w in written:
        out = out.unionByName(w)
    return out
