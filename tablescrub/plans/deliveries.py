"""Delivery jobs: load raw payroll files, quarantine bad lines, check the manifest,
merge restatements, and score new rows against the published payroll.

Functions taking (spark, base_dir) return DataFrames; the loaders also write tables.
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescrub.plans.payroll import MEASURES, VALUE_COLUMNS, outlier_model
from tablescrub.session import broadcast_if_small, cut_lineage, scratch_path
from tablescrub.sources import extract as X
from tablescrub.sources.tables import filesystem, read_table

# Declared types of the 17 published fields (the payroll table's own types).
FIELD_TYPES = {c: "string" for c in VALUE_COLUMNS}
FIELD_TYPES.update({"fiscal_year": "int", "payroll_number": "bigint"})
FIELD_TYPES.update({m: "double" for m in MEASURES})
INTEGER_FIELDS = {"fiscal_year": "int", "payroll_number": "bigint"}


def classified_lines(spark: SparkSession, base_dir: str, delivery_ids: list[int] | None = None) -> DataFrame:
    """Every line of every raw file, or of some, with its status and mapped field texts."""
    lines = read_table(spark, base_dir, "extract_lines")
    deliveries = read_table(spark, base_dir, "deliveries")
    if delivery_ids is not None:
        # Before the parsing, so that the scan skips other files.
        lines, deliveries = (t.where(F.col("delivery_id").isin(delivery_ids)) for t in (lines, deliveries))
    return X.classify(X.file_lines(lines, deliveries), VALUE_COLUMNS, INTEGER_FIELDS, MEASURES)


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines typed by the declared schema: delivery_id, line_no, 17 fields."""
    return X.typed(classified.where(F.col("status") == X.ACCEPT), VALUE_COLUMNS, FIELD_TYPES)


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Rejected lines with the first reason each fails."""
    return classified.where(~F.col("status").isin(X.ACCEPT, X.SKIP)).select(
        "delivery_id", "line_no", "line", F.col("status").alias("reason")
    )


def extract_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted raw lines, typed: the rows the load would write."""
    return accepted_rows(classified_lines(spark, base_dir))


def extract_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected raw lines with their first failing check."""
    return rejected_lines(classified_lines(spark, base_dir))


def load_extracts(spark: SparkSession, base_dir: str, table_path: str, quarantine_path: str) -> DataFrame:
    """Parse every raw file and write the loaded rows (with a unique bigint ``row_id``) and
    the quarantined lines. Both writes replace earlier versions. Returns the loaded table.
    """
    classified = classified_lines(spark, base_dir).persist()
    loaded = accepted_rows(classified)
    loaded.withColumn("row_id", F.monotonically_increasing_id()).write.mode("overwrite").parquet(table_path)
    rejected_lines(classified).write.mode("overwrite").parquet(quarantine_path)
    classified.unpersist()
    return spark.read.parquet(table_path)


def extract_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the load into a fresh folder under the checkpoint root and return its rows."""
    table = load_extracts(
        spark, base_dir, scratch_path(spark, "extract_load"), scratch_path(spark, "extract_quarantine")
    )
    return table.select("delivery_id", "line_no", *VALUE_COLUMNS)


def infer_extract_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type each raw field as inference would, over structurally sound data lines."""
    classified = classified_lines(spark, base_dir)
    structured = classified.where(~F.col("status").isin(X.SKIP, "unclosed_quote", "field_count"))
    inferred = X.infer_types(structured, VALUE_COLUMNS)
    return inferred.orderBy("pos").select(
        "column_name", "inferred_type", (F.col("inferred_type") == "double").alias("feature")
    )


def delivery_row_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against received rows for every delivery in the manifest."""
    deliveries = read_table(spark, base_dir, "deliveries")
    published = read_table(spark, base_dir, "payroll").groupBy("delivery_id").agg(
        F.count(F.lit(1)).alias("published")
    )
    raw = extract_rows(spark, base_dir).groupBy("delivery_id").agg(F.count(F.lit(1)).alias("raw"))
    joined = deliveries.join(published, "delivery_id", "left").join(raw, "delivery_id", "left")
    received = (
        F.when(F.col("channel") == "raw_csv", F.coalesce("raw", F.lit(0)))
        .otherwise(F.coalesce("published", F.lit(0)))
        .cast("long")
    )
    return joined.select(
        "delivery_id",
        "channel",
        F.col("declared_rows").cast("long"),
        received.alias("received_rows"),
        F.when(received == F.col("declared_rows"), F.lit("ok")).otherwise(F.lit("mismatch")).alias("status"),
    )


# ---------------------------------------------------------------- resumable load

COMMITS = "_commits"

#: Raw files parsed together, at least, and groups into which more files are divided.
FILES_TOGETHER, MOST_GROUPS = 100, 16


def committed_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """(delivery_id) of the files whose commit record exists in the table's commit log."""
    schema = "delivery_id bigint, committed_at timestamp"
    try:
        log = spark.read.schema(schema).json(f"{table_path}/{COMMITS}")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        log = spark.createDataFrame([], schema)
    return log.select("delivery_id").distinct()


def read_committed(spark: SparkSession, table_path: str) -> DataFrame:
    """The loaded rows of committed deliveries only; a half-written file is never read."""
    done = committed_deliveries(spark, table_path)
    schema = ", ".join(["delivery_id bigint", "line_no bigint"] + [f"{c} {FIELD_TYPES[c]}" for c in VALUE_COLUMNS])
    if done.isEmpty():
        return spark.createDataFrame([], schema)
    data = spark.read.schema(schema).parquet(f"{table_path}/data")
    return data.join(broadcast_if_small(done), "delivery_id", "left_semi").select(
        "delivery_id", "line_no", *VALUE_COLUMNS
    )


def _commit(spark: SparkSession, table_path: str, delivery_id: int) -> None:
    """Add the file's commit record to the log, where it appears in one step."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    written, store = filesystem(spark, f"{table_path}/{COMMITS}/.{delivery_id}")
    out = store.create(written, True)
    out.write(bytearray(json.dumps({"delivery_id": delivery_id, "committed_at": stamp}).encode()))
    out.close()
    if not store.rename(written, filesystem(spark, f"{table_path}/{COMMITS}/delivery-{delivery_id}.json")[0]):
        raise OSError(f"the commit of delivery {delivery_id} could not be recorded in {table_path}")


def _write_files(rows: DataFrame, path: str, delivery_ids: list[int]) -> None:
    """Write each file's rows to its own partition folder, replacing what an earlier attempt left there."""
    folder, store = filesystem(spark := rows.sparkSession, path)
    stale = {s.getPath().getName() for s in store.listStatus(folder)} if store.exists(folder) else set()
    stale = [i for i in delivery_ids if f"delivery_id={i}" in stale]
    spread = rows.hint("rebalance", "delivery_id")
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("delivery_id").parquet(path)
    if stale:
        # The write leaves the folder of a file without rows as it was.
        filled = {r["delivery_id"] for r in rows.where(F.col("delivery_id").isin(stale)).select("delivery_id").distinct().collect()}
        for i in set(stale) - filled:
            spark.createDataFrame([], rows.drop("delivery_id").schema).write.mode("overwrite").parquet(f"{path}/delivery_id={i}")


def resumable_load(
    spark: SparkSession,
    base_dir: str,
    table_path: str,
    stop_after: int | None = None,
) -> DataFrame:
    """Load raw files one delivery after another, recording a commit for each.

    Files go in delivered_at order (ties by delivery_id). Groups of files are parsed and
    written together, each file to its own partition folder, replacing whatever an interrupted
    earlier attempt left there; then their commit records are appended one by one. A file
    counts as loaded only with its record. A restart skips committed files and redoes an
    uncommitted one from scratch, so after the last run the table holds every accepted line
    exactly once. ``stop_after`` stops after that many commits (to exercise restarts).
    Returns the committed rows.
    """
    deliveries = read_table(spark, base_dir, "deliveries").where(F.col("channel") == "raw_csv")
    waiting = deliveries.join(committed_deliveries(spark, table_path), "delivery_id", "left_anti")
    waiting = waiting.orderBy("delivered_at", "delivery_id").select("delivery_id")
    if stop_after is not None:
        waiting = waiting.limit(stop_after)
    ids = [int(row["delivery_id"]) for row in waiting.collect()]
    size = max(FILES_TOGETHER, -(-len(ids) // MOST_GROUPS))
    for start in range(0, len(ids), size):
        group = ids[start : start + size]
        lines = classified_lines(spark, base_dir, group).persist()
        _write_files(accepted_rows(lines), f"{table_path}/data", group)
        _write_files(rejected_lines(lines), f"{table_path}/quarantine", group)
        lines.unpersist()
        for delivery_id in group:
            _commit(spark, table_path, delivery_id)
    return read_committed(spark, table_path)


def resumable_delivery_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the resumable load into a fresh folder under the checkpoint root."""
    return resumable_load(spark, base_dir, scratch_path(spark, "resumable_load"))


# ---------------------------------------------------------------- restatements


_ORDER_SCHEMA = "kind string, pid int, record_id long, changed_at timestamp_ntz, update_id long"


def _adjacent_inversions(batches):
    """Within one range partition sorted by (record_id, received_at, update_id): the
    records whose next change (in arrival order) has a smaller (changed_at, update_id),
    plus the partition's first and last rows for the checks across partition edges."""
    import pandas as pd

    prev = None
    first = None
    pid = None
    for pdf in batches:
        if pdf.empty:
            continue
        pid = int(pdf["pid"].iloc[0])
        rec = pdf["record_id"].to_numpy()
        ct = pdf["changed_at"].to_numpy()
        uid = pdf["update_id"].to_numpy()
        if first is None:
            first = pdf.iloc[0]
        hits = []
        if prev is not None and prev["record_id"] == rec[0]:
            if (ct[0], uid[0]) < (prev["changed_at"].to_datetime64(), prev["update_id"]):
                hits.append(rec[0])
        same = rec[1:] == rec[:-1]
        dec = (ct[1:] < ct[:-1]) | ((ct[1:] == ct[:-1]) & (uid[1:] < uid[:-1]))
        hits.extend(rec[1:][same & dec].tolist())
        prev = pdf.iloc[-1]
        if hits:
            yield pd.DataFrame({
                "kind": "inv", "pid": pid, "record_id": pd.Series(hits, dtype="int64"),
                "changed_at": pd.NaT, "update_id": pd.Series([0] * len(hits), dtype="int64"),
            })
    if first is not None:
        edge = pd.DataFrame([first, prev])[["record_id", "changed_at", "update_id"]]
        edge.insert(0, "pid", pid)
        edge.insert(0, "kind", ["first", "last"])
        yield edge


def change_feed_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per record of the restatement feed: changes, copies, ties and out-of-order arrival."""
    return feed_check(read_table(spark, base_dir, "payroll_updates"))


def feed_check(feed: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per record: distinct changes, delivered rows, tied latest change time, out-of-order arrival.

    Everything is an aggregation except the order check, which range-partitions the
    changes by (record_id, received_at, update_id): a record with a huge number of
    changes spans several partitions, each partition compares neighbours in one sorted
    pass, and the few partition edges are compared afterwards. No record's changes are
    gathered into one task.
    """
    spark = feed.sparkSession
    copies = feed.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
    changes = feed.select("record_id", "update_id", "changed_at", "received_at").dropDuplicates(["update_id"])
    per = changes.groupBy("record_id", "changed_at").agg(F.count(F.lit(1)).alias("n")).groupBy("record_id").agg(
        F.sum("n").alias("changes"), F.max(F.struct("changed_at", "n")).alias("latest")
    )
    order = ["record_id", "received_at", "update_id"]
    parts = partitions or spark.sparkContext.defaultParallelism
    ranged = (
        changes.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .select(F.spark_partition_id().alias("pid"), "record_id", "changed_at", "update_id")
    )
    marks = cut_lineage(ranged.mapInPandas(_adjacent_inversions, _ORDER_SCHEMA), reuse_input=False)
    inside = marks.where(F.col("kind") == "inv").select("record_id").distinct()
    # Partition edges: two rows per partition, so this window has a bounded size.
    edges = marks.where(F.col("kind") != "inv")
    w = Window.orderBy("pid", F.when(F.col("kind") == "first", 0).otherwise(1))
    across = (
        edges.withColumn("prev_rec", F.lag("record_id").over(w))
        .withColumn("prev_ct", F.lag("changed_at").over(w))
        .withColumn("prev_uid", F.lag("update_id").over(w))
        .where(
            (F.col("kind") == "first")
            & (F.col("prev_rec") == F.col("record_id"))
            & (F.struct("changed_at", "update_id") < F.struct(F.col("prev_ct"), F.col("prev_uid")))
        )
        .select("record_id")
    )
    swapped = inside.unionByName(across).distinct().withColumn("swapped", F.lit(True))
    out = per.join(copies, "record_id").join(swapped, "record_id", "left")
    return out.where((F.col("changes") >= 2) | (F.col("copies") > F.col("changes"))).select(
        "record_id",
        F.col("changes").cast("long"),
        F.col("copies").cast("long"),
        (F.col("latest.n") >= 2).alias("tied"),
        F.coalesce("swapped", F.lit(False)).alias("out_of_order"),
    )


def latest_changes(feed: DataFrame) -> DataFrame:
    """The winning change per record: greatest changed_at, ties to the greatest update_id.

    A max over a (changed_at, update_id, values) struct is a partial aggregation, so a
    record changed a million times is reduced map-side before the shuffle.
    """
    payload = F.struct(
        F.col("changed_at"), F.col("update_id"), F.col("op"), *[F.col(c) for c in VALUE_COLUMNS]
    )
    best = feed.groupBy("record_id").agg(F.max(payload).alias("w"))
    return best.select("record_id", *[F.col(f"w.{c}").alias(c) for c in ["changed_at", "update_id", "op", *VALUE_COLUMNS]])


def merge_changes(records: DataFrame, feed: DataFrame) -> DataFrame:
    """Apply the winning change of each record: 'U' replaces or inserts, 'D' deletes.

    Records with no change keep their values (changed_at NULL). One full outer join on
    record_id.
    """
    win = latest_changes(feed)
    base = records.select("record_id", *VALUE_COLUMNS)
    joined = base.alias("b").join(win.alias("w"), "record_id", "full_outer")
    has_change = F.col("w.op").isNotNull()
    kept = joined.where(~has_change | (F.col("w.op") == "U"))
    return kept.select(
        "record_id",
        *[F.when(has_change, F.col(f"w.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in VALUE_COLUMNS],
        F.col("w.changed_at").alias("changed_at"),
    )


def payroll_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published records with the restatement feed merged in."""
    records = read_table(spark, base_dir, "payroll").dropDuplicates(["record_id"])
    feed = read_table(spark, base_dir, "payroll_updates")
    return merge_changes(records, feed)


def table_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Paths of the table's complete versions, oldest first.

    Spark writes a version's ``_SUCCESS`` file last, so a version appears to readers in one
    step and one whose writer died never does.
    """
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table_root}/v-*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def publish_version(df: DataFrame, table_root: str, name: str | None = None) -> str:
    """Write ``df`` as the table's newest version and return its path.

    Names sort by age; the default is the time.
    """
    name = name or _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    version = f"{table_root}/v-{name}"
    df.write.mode("overwrite").parquet(version)
    return version


def current_version(spark: SparkSession, table_root: str) -> DataFrame:
    """The newest complete version of the table."""
    versions = table_versions(spark, table_root)
    if not versions:
        raise FileNotFoundError(f"{table_root} has no complete version")
    return spark.read.parquet(versions[-1])


# ---------------------------------------------------------------- scoring new rows


def score_new_deliveries(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Judge accepted raw rows by a saved model, or else by one fitted to the published payroll."""
    judged = outlier_model(spark, base_dir, model_path).judge(extract_rows(spark, base_dir))
    return judged.select("delivery_id", "line_no", "prediction", "distances", "outlier")
