"""The corpus pipeline: from raw documents to a mix for training, stage by stage.

Each stage takes the documents that the one before kept and is written as Parquet before the
next one reads it, so a lost executor repeats no more than one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablescrub.llm.decontamination import remove_leaks
from tablescrub.llm.identifiers import mask_identifiers
from tablescrub.llm.languages import keep_identified
from tablescrub.llm.mixing import mix_sources, mixed_rows
from tablescrub.llm.near_duplicates import drop_near_duplicates
from tablescrub.llm.tables import materialise
from tablescrub.sources.tables import read_table


def identified_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_identified(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_leaks(docs, read_table(spark, base_dir, "benchmark"))


def without_identifiers(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace personal identifiers in the texts by their kinds."""
    return mask_identifiers(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return mixed_rows(mix_sources(docs))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language identification", identified_languages),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_leaks),
    ("identifier masking", without_identifiers),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``base_dir``; every stage's result is a written table."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
