"""Intermediate tables shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescrub.session import scratch_path

#: Rows of a narrow table (a few numbers or a short array each) that may be broadcast.
BROADCAST_ROWS = 1_000_000


def materialise(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage, so the loss of an executor repeats no earlier step, and gives
    the planner true sizes. The folder is removed when the application ends.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written, narrow table for broadcasting if its counted rows stay within ``limit``.

    Beyond the limit the join is left to Spark, which shuffles both sides and splits
    skewed partitions; the result is the same.
    """
    return F.broadcast(df) if df.count() <= limit else df
