"""Streaming sources over landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the files landing in `folder`, each file read exactly once.

    Spark's file source records every file it has taken in the query's checkpoint, so a
    restarted query resumes with the files it has not seen.
    """
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def table_stream(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stream of the files of a Parquet table, stored as one file or as a folder of files."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(at).isDirectory():
        return file_stream(spark, path, schema)
    return file_stream(spark, at.getParent().toString(), schema, glob=at.getName())


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed CSV text files as a stream of (file_name, line) rows."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line"))
