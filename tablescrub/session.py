"""Session helpers: checkpoint location and a ready-made local session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. A local session without one gets a
    fresh folder under the system temp directory; a cluster session without one is an
    error, because a machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        path = tempfile.mkdtemp(prefix="tablescrub-ckpt-")
        sc.setCheckpointDir(path)
        return sc.getCheckpointDir() or path
    raise RuntimeError(
        "spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for a table this run writes."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame, reuse_input: bool = True) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and return the checkpointed copy.

    A reliable checkpoint writes the data in a second job. When ``df`` reads a large
    input (``reuse_input``), it is cached first so that the write reads the cache instead
    of scanning the input again. Small tables derived from an earlier checkpoint are
    cheaper to recompute than to cache. The result survives the loss of an executor and
    carries no lineage.
    """
    checkpoint_root(df.sparkSession)
    if not reuse_input:
        return df.checkpoint(eager=True)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def broadcast_if_small(df: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Mark a written, narrow table for broadcasting if its counted rows stay within ``limit``.

    Beyond the limit the join is left to Spark, which shuffles both sides and splits skewed
    partitions; the result is the same. Checkpointed tables carry no size of their own, so
    without the hint Spark would shuffle the large side even for a handful of rows.
    """
    return F.broadcast(df) if df.count() <= limit else df


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tablescrub") -> SparkSession:
    """A local session tuned for small inputs: AQE on, UI off, UTC, few shuffle partitions."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", os.environ.get("TABLESCRUB_DRIVER_MEMORY", "8g"))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
