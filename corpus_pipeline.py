"""From raw documents to a training mix.

Each stage takes the documents that the one before has kept. `run` stores every stage's
result before the next one reads it, so a lost executor costs one stage at most, and deletes
what the stage stored on its way.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from roadstats.llm.decontamination import without_leaks
from roadstats.llm.mixing import mixed_documents
from roadstats.llm.near_duplicates import one_of_each
from roadstats.llm.quality import keep_good
from roadstats.llm.repeated_bytes import cut_repeats
from roadstats.session import stored_alone
from roadstats.sources.tables import read_table


#: Bytes from which a repeated string is cut: more than 50 words have as many, even when their
#: words have three letters on average.
PASSAGE_BYTES = 200


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or are not prose."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave passages of more than 50 words only where they occur first."""
    return cut_repeats(docs, PASSAGE_BYTES, keep_first=True)


def benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, read_table(spark, tables_dir, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or drop documents until every source has its share."""
    return mixed_documents(docs)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
STAGES: list[tuple[str, Stage]] = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark items", benchmark_items),
    ("source mix", source_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix made of the `documents` table in `tables_dir`."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored_alone(spark, partial(stage, spark, docs, tables_dir))
    return docs
