"""Named jobs over a folder of text tables (`<tables_dir>/<table>.parquet`)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadstats.llm.decontamination import leaked_documents
from roadstats.llm.main_text import main_texts
from roadstats.llm.mixing import mix_report
from roadstats.llm.near_duplicates import near_duplicates
from roadstats.llm.ppm import score_documents
from roadstats.llm.quality import quality_report
from roadstats.llm.repeated_bytes import without_repeats
from roadstats.llm.repeated_words import without_later_copies
from roadstats.llm.sharding import shard_report
from roadstats.llm.url_filter import url_report
from roadstats.sources.tables import read_table


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for every document."""
    return quality_report(read_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the weighted mix takes from every document."""
    return mix_report(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_report(read_table(spark, tables_dir, "pages"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a byte model trained on six of seven documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return main_texts(read_table(spark, tables_dir, "pages"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return leaked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of every document: 85 % of the shingles are shared."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85)


def later_copies_of_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without runs of 50 words that an earlier document has."""
    return without_later_copies(read_table(spark, tables_dir, "documents")).drop("kept_text")


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without strings of 400 bytes that occur more than once."""
    return without_repeats(read_table(spark, tables_dir, "documents")).drop("text_hash")


def shards_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over eight shards."""
    return shard_report(read_table(spark, tables_dir, "documents"))
