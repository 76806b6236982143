"""Slow, plain versions of operators for comparison on small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def similar_pairs_bruteforce(labels: DataFrame, column: str = "value", max_distance: int = 2) -> DataFrame:
    """Every pair of distinct labels compared."""
    vocab = labels.select(F.col(column).alias("s")).where(F.col("s").isNotNull()).distinct()
    pairs = vocab.select(F.col("s").alias("search_name")).crossJoin(vocab.select(F.col("s").alias("map_name")))
    pairs = pairs.withColumn("levenshtein", F.levenshtein("search_name", "map_name", max_distance))
    return pairs.where((F.col("levenshtein") >= 1) & (F.col("levenshtein") <= max_distance))
