"""Structured Streaming versions of the payroll jobs.

Every job reads a file stream, keeps its progress in a checkpoint location and writes
through an idempotent or transactional sink, so a restart after a stop neither loses
nor repeats work:

* running label counts: a streaming aggregation (state in the checkpoint), each
  micro-batch's updated counts written to a folder named by its batch id (a replayed
  batch overwrites its own folder);
* corrections: a stateless transformation written by the file sink, whose commit log
  makes each micro-batch land exactly once;
* fence flags: each micro-batch's outliers, less those written before;
* restatement upserts: each micro-batch adds its changes to the table, and every so many are
  merged into a new version; the latest change of a record wins whatever the arrival order;
* raw extract load: file headers are kept in a table, so a file may be split over any
  number of micro-batches; parsing reuses the batch parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from tablescrub.functions.numeric import is_outlying
from tablescrub.functions.text import quote_ident
from tablescrub.plans.deliveries import (
    FIELD_TYPES,
    INTEGER_FIELDS,
    accepted_rows,
    latest_changes,
    publish_version,
    rejected_lines,
    table_versions,
)
from tablescrub.plans.payroll import MEASURES, VALUE_COLUMNS
from tablescrub.sources import extract as X


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A Parquet file stream over ``folder`` (new files are new data)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with an available-now trigger to finish; surface errors."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(str(exc))


# ---------------------------------------------------------------- label counts


def start_label_counts(
    stream: DataFrame, column: str, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep running row counts per value of ``column``; after every micro-batch write the
    counts it changed to ``<out_path>/batch_id=<n>``."""
    counts = stream.groupBy(F.col(quote_ident(column)).alias("value")).agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_label_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Current counts: for each value, the row from the latest batch that updated it."""
    updates = spark.read.parquet(out_path)
    latest = updates.groupBy("value").agg(F.max(F.struct("batch_id", "count")).alias("last"))
    return latest.select("value", F.col("last.count").alias("count"))


# ---------------------------------------------------------------- corrections


def start_corrections(
    stream: DataFrame,
    column: str,
    corrections: DataFrame,
    out_path: str,
    checkpoint: str,
    rules: Sequence[str] = ("frequency",),
    available_now: bool = True,
) -> StreamingQuery:
    """Correct ``column`` on every streamed row with a precomputed correction map.

    A stream-static left join: the map has one row per label and is the small side.
    The file sink records each micro-batch in its commit log, so a restarted query
    neither loses nor repeats rows.
    """
    mapping = corrections.where(F.col("rule").isin(list(rules))).select(
        F.col("original").alias("__orig"), F.col("correctness").alias("__corr")
    )
    joined = stream.join(mapping, stream[quote_ident(column)] == mapping["__orig"], "left")
    fixed = F.coalesce(F.col("__corr"), F.col(quote_ident(column))).alias(column)
    out = joined.select(*[fixed if c == column else F.col(quote_ident(c)) for c in stream.columns])
    writer = out.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.outputMode("append").start()


# ---------------------------------------------------------------- fence flags


def start_fence_flags(
    stream: DataFrame,
    fences: dict[str, tuple[float | None, float | None]],
    out_path: str,
    checkpoint: str,
    key: str = "record_id",
    event_time: str = "published_at",
    columns: Sequence[str] = MEASURES,
    available_now: bool = True,
) -> StreamingQuery:
    """Flag streamed records outside fixed fences, each record once, however late it comes.

    The outliers written so far say which records were flagged before, so no watermark is
    needed and no late row is lost; records within the fences leave no state.
    """
    flags = [
        F.when(
            is_outlying(
                F.col(quote_ident(c)).cast("double"),
                F.lit(fences[c][0]).cast("double"),
                F.lit(fences[c][1]).cast("double"),
            ),
            F.lit(c),
        )
        for c in columns
    ]
    names = F.filter(F.array(*flags), lambda x: x.isNotNull())
    flagged = stream.select(F.col(key), F.col(event_time), names.alias("outlying_columns")).where(F.size("outlying_columns") > 0)

    def write(batch: DataFrame, batch_id: int) -> None:
        new = batch.dropDuplicates([key])
        if batch_id:
            schema = StructType([*batch.schema.fields, StructField("batch_id", LongType())])
            earlier = batch.sparkSession.read.schema(schema).parquet(out_path).where(F.col("batch_id") < batch_id)
            new = new.join(earlier.select(key), key, "left_anti")
        new.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    writer = flagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- upserts


CHANGE_COLUMNS = ["record_id", "changed_at", "update_id", "op", *VALUE_COLUMNS]


def _unmerged(spark: SparkSession, table_root: str, version: str, schema: StructType) -> DataFrame:
    """Changes that came after the micro-batch that ``version`` is named by."""
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    upto = int(version.rsplit("v-", 1)[1])
    return spark.read.schema(schema).parquet(f"{table_root}/changes").where(F.col("batch_id") >= upto).drop("batch_id")


def start_upserts(
    feed: DataFrame, records: DataFrame, table_root: str, checkpoint: str, available_now: bool = True, merge_every: int = 20
) -> StreamingQuery:
    """Merge a stream of changes into a versioned table that starts as ``records``.

    A micro-batch writes only its own changes, the latest of each record; ``merged_table`` reads
    them over the newest version. Every ``merge_every``-th micro-batch merges the changes since
    the last version into a new one, so a large table is not rewritten for a few changes. Choose
    it so that the changes in between stay well below the table's size.

    Versions and changes keep deletions too, so an older change that arrives late still loses.
    Both are named by their micro-batch: one replayed after a restart replaces its own changes,
    and finds its version complete or writes it again. Older versions stay until their owner
    removes them.
    """
    if merge_every < 1:
        raise ValueError("merge_every must be at least 1")
    spark = records.sparkSession
    if not table_versions(spark, table_root):
        unchanged = [F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("update_id"), F.lit("U").alias("op")]
        # Readers find an empty table of changes before the first micro-batch.
        feed_schema = StructType([feed.schema[c] for c in CHANGE_COLUMNS])
        spark.createDataFrame([], feed_schema).write.mode("overwrite").parquet(f"{table_root}/changes/batch_id=-1")
        publish_version(records.select("record_id", *unchanged, *VALUE_COLUMNS), table_root, f"{0:020d}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, name = batch.sparkSession, f"{batch_id + 1:020d}"
        latest_changes(batch.select(*CHANGE_COLUMNS)).write.mode("overwrite").parquet(f"{table_root}/changes/batch_id={batch_id}")
        if (batch_id + 1) % merge_every == 0:
            version = [v for v in table_versions(spark, table_root) if v.rsplit("v-", 1)[1] < name][-1]
            before = spark.read.parquet(version)
            publish_version(latest_changes(before.unionByName(_unmerged(spark, table_root, version, before.schema))), table_root, name)

    writer = feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def merged_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current records: the newest version with the changes since then, without those deleted."""
    version = table_versions(spark, table_root)[-1]
    merged = spark.read.parquet(version)
    changes = latest_changes(_unmerged(spark, table_root, version, merged.schema))
    changed = changes.select(F.col("record_id").alias("__id"))
    same = F.col("record_id").eqNullSafe(F.col("__id"))
    # Records without a change pass through; if the changes are few enough to be broadcast, without a shuffle.
    current = latest_changes(merged.join(changed, same, "left_semi").unionByName(changes))
    rows = merged.join(changed, same, "left_anti").unionByName(current)
    return rows.where(F.col("op") == "U").select("record_id", *VALUE_COLUMNS, "changed_at")


# ---------------------------------------------------------------- raw extract load


def start_extract_load(
    lines: DataFrame,
    deliveries: DataFrame,
    out_path: str,
    quarantine_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse streamed raw lines of 'raw_csv' files and load typed rows continuously.

    Each micro-batch writes the headers (line 1) that it brings to a small table, and every
    line is joined with its own file's header, whichever batch brought that. Lines whose
    header has not come yet wait in a table for the next batch; they are never loaded without
    one. Both tables lie beside the checkpoint. All writes carry the batch id in their folder
    names, so a replayed batch replaces itself.
    """
    raw_files = deliveries.where(F.col("channel") == "raw_csv").select("delivery_id")
    own = lines.join(raw_files, "delivery_id", "left_semi").select("delivery_id", "line_no", "line")
    headers_path, waiting_path = f"{checkpoint}-headers", f"{checkpoint}-waiting"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.persist()
        new.where("line_no = 1").select("delivery_id", F.col("line").alias("header")).write.mode("overwrite").parquet(f"{headers_path}/batch_id={batch_id}")
        known = spark.read.schema("delivery_id long, header string, batch_id long").parquet(headers_path).where(F.col("batch_id") <= batch_id)
        headers = known.groupBy("delivery_id").agg(F.min("header").alias("header"))
        every = new
        if batch_id:
            every = new.unionByName(spark.read.schema("delivery_id long, line_no long, line string").parquet(f"{waiting_path}/batch_id={batch_id - 1}"))
        joined = every.join(headers, "delivery_id", "left").persist()
        joined.where("header is null").drop("header").write.mode("overwrite").parquet(f"{waiting_path}/batch_id={batch_id}")
        names = F.transform(X.split_fields(F.col("header")), lambda h: X.normalise_header_name(h))
        with_names = joined.where("header is not null").withColumn("header_names", names)
        classified = X.classify(with_names, VALUE_COLUMNS, INTEGER_FIELDS, MEASURES).persist()
        accepted_rows(classified).write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")
        rejected_lines(classified).write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
        for cached in (classified, joined, new):
            cached.unpersist()

    writer = own.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def loaded_schema() -> str:
    """Schema of rows the extract load writes."""
    return ", ".join(["delivery_id bigint", "line_no bigint"] + [f"{c} {FIELD_TYPES[c]}" for c in VALUE_COLUMNS])
