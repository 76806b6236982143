"""Table sources, report sinks and table preparation.

Reports (distributions, correction maps, sweeps, centres) are small and are written as
one CSV file with a header, replacing any earlier run. Large results are written in
parallel, as Parquet or, where one CSV file is asked for, in pieces that are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablescrub.functions.text import quote_ident
from tablescrub.session import cut_lineage, scratch_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV with a header. Without a schema the types are inferred from the text.

    Inference costs an extra pass and decides which columns look numeric; production
    loads should pass the declared schema.
    """
    # A quote inside a quoted field is written twice.
    reader = spark.read.option("header", "true").option("escape", '"')
    if schema is None:
        reader = reader.option("inferSchema", "true")
    else:
        reader = reader.schema(schema)
    return reader.csv(path)


#: Quotes inside a field are doubled, and labels keep their edge spaces, which the writer trims by default.
_CSV = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_report(df: DataFrame, path: str, order_by: Sequence[str] | None = None) -> None:
    """Write a small report as a single CSV part file with a header, replacing the old one.

    With ``order_by`` the one task that writes the file sorts it, spilling if it must.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*[F.col(quote_ident(c)).asc_nulls_first() for c in order_by])
    out.write.mode("overwrite").options(header="true", **_CSV).csv(path)


def filesystem(spark: SparkSession, path: str):
    """The path and the store that holds it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark._jsc.hadoopConfiguration())


def write_one_file(df: DataFrame, path: str, order_by: Sequence[str], header: str, kind: str = "csv", columns: Sequence[str] = ()) -> None:
    """Write rows in order as one text file after a header line, replacing an earlier file.

    Many tasks sort and write a range of the rows each, and only the finished pieces are joined.
    A store that can link files does so without moving data; otherwise their bytes are copied
    in a stream, which nothing holds as a whole. ``kind`` is csv or text.
    """
    spark = df.sparkSession
    pieces = scratch_path(spark, "pieces")
    order = [F.col(quote_ident(c)).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order).select(*[quote_ident(c) for c in columns or df.columns])
    ranged.write.format(kind).options(**_CSV if kind == "csv" else {}).save(pieces)

    source, store = filesystem(spark, pieces)
    target, _ = filesystem(spark, path)
    parts = sorted((s.getPath() for s in store.listStatus(source) if s.getPath().getName().startswith("part-") and s.getLen()), key=str)
    out = store.create(target, True)
    out.write(bytearray(f"{header}\n".encode()))
    out.close()
    try:
        linked = spark._sc._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Path, len(parts))
        for i, part in enumerate(parts):
            linked[i] = part
        if parts:
            store.concat(target, linked)
    except UnsupportedOperationException:
        out = store.create(target, True)
        out.write(bytearray(f"{header}\n".encode()))
        for part in parts:
            stream = store.open(part)
            spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            stream.close()
        out.close()
    store.delete(source, True)


def write_large_report(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a report of any size as one CSV file with a header, replacing the old one.

    Unlike in ``write_report``, no task sorts or writes all rows.
    """
    # An empty table first: it makes the folder, and clears what an earlier report left in it.
    df.sparkSession.createDataFrame([], "value string").write.mode("overwrite").text(path)
    header = ",".join('"' + c.replace('"', '""') + '"' if set(c) & set(',"\n') else c for c in df.columns)
    write_one_file(df, f"{path}/part-00000.csv", order_by, header)


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet in parallel, replacing an earlier version."""
    df.write.mode("overwrite").parquet(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> DataFrame:
    """Store a catalogue table with one row per ``key``, dealt into sorted buckets by it.

    Joins and deduplication on the key then read the buckets side by side, without a shuffle.
    Choose about one bucket per 200 MB. Replaces an earlier table of that name.
    """
    once = df.dropDuplicates([key]).repartition(buckets, F.col(quote_ident(key)))
    once.write.mode("overwrite").bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    return df.sparkSession.table(table)


def normalize_names(df: DataFrame) -> DataFrame:
    """Replace every space in column names with an underscore; reject collisions."""
    names = [c.replace(" ", "_") for c in df.columns]
    lowered = [n.lower() for n in names]
    if len(set(lowered)) != len(lowered):
        raise ValueError(f"column names collide after normalisation: {names}")
    return df.toDF(*names)


def with_row_id(df: DataFrame, name: str = "id") -> DataFrame:
    """Add a unique (not consecutive) bigint row id.

    The ids depend on the partition layout, so a caller that needs to join results
    back must materialise the table that carries them.
    """
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.monotonically_increasing_id())


def with_consecutive_id(df: DataFrame, name: str, order_by: Sequence[str], start: int = 1) -> DataFrame:
    """Number the rows from ``start`` without gaps, in the order of the given columns.

    The numbers follow from the values alone if these tell all rows apart, however the input is
    stored. Ranges of rows are sorted and counted side by side; each range then starts where the
    rows before it end. The numbered table is written once.
    """
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    order = [F.col(quote_ident(c)).asc_nulls_first() for c in order_by]
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # The generated id has the partition in its upper bits and counts the rows in its lower 33.
    placed = cut_lineage(ranged.withColumn("__id", F.monotonically_increasing_id()), reuse_input=False)
    part = F.shiftright("__id", 33)
    sizes = placed.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("__part")) - F.col("n")  # one row per range
    starts = F.broadcast(sizes.select("__part", before.alias("__before")))
    number = F.col("__before") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(start)
    return placed.join(starts, part == F.col("__part")).select(number.cast("long").alias(name), *[F.col(quote_ident(c)) for c in df.columns])


def select_measures(
    df: DataFrame,
    id_col: str,
    types: Iterable[str] = ("double",),
    contains: str | None = None,
) -> tuple[DataFrame, list[str]]:
    """Keep the id and the columns of the given types (optionally whose name contains a
    fragment). Returns the projection and the measure names in table order."""
    wanted = set(types)
    measures = [
        name
        for name, dtype in df.dtypes
        if name != id_col and dtype in wanted and (contains is None or contains in name)
    ]
    return df.select(quote_ident(id_col), *[quote_ident(m) for m in measures]), measures


def distinct_records(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` for tables whose rows are identical whenever the key is equal.

    Only ``columns`` (plus the key) are carried, so the scan reads no other column. The
    deduplication aggregates map-side first, so a key repeated a billion times is
    collapsed before the shuffle.
    """
    cols = [key] + [c for c in (columns or []) if c != key]
    source = df.select(*[quote_ident(c) for c in cols]) if columns is not None else df
    return source.dropDuplicates([key])
