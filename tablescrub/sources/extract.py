"""Raw delimited text files held one line per row: header mapping, parsing and checks.

A file's first line is its header; its names, lower-cased with spaces turned into
underscores, say which field is which, so files may order their columns differently.
Every other line is parsed with native expressions (no Python per line):

* fields are split on commas that lie outside double quotes; a quoted field loses its
  outer quotes and a doubled quote inside stands for one quote;
* an empty field, quoted or not, is NULL; any other text is kept exactly, untrimmed.

A line is skipped when it is empty or equal to its file's header. Otherwise it is
rejected with the first failing check, in this order: ``unclosed_quote`` (an odd number
of quote characters), ``field_count`` (not the header's), ``bad_integer`` (an integer
field that is not an optional sign and digits within its type's range) and
``bad_number`` (a decimal field that is not an optional sign, digits and an optional
decimal part). The rest are accepted and typed by the declared schema, never by
inference.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One field and the comma after it: characters other than comma and quote, or a quoted
# section (which may hold commas; a doubled quote is two adjacent sections). Matched
# against the line with one comma appended, so every field ends in a comma. Possessive
# repeats keep the matcher's stack flat on long fields.
_FIELD = r'((?:[^,"]++|"[^"]*+")*+),'
# The end is \z: $ would also match before a trailing line break.
_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
_INFER_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

SKIP = "skip"
ACCEPT = "accept"
REJECT_REASONS = ["unclosed_quote", "field_count", "bad_integer", "bad_number"]


def normalise_header_name(col: Column) -> Column:
    """Header text to a column name: lower case, each space an underscore."""
    return F.regexp_replace(F.lower(col), " ", "_")


def split_fields(line: Column) -> Column:
    """array<string> of raw fields (quotes still on), empty fields kept.

    Commas inside double quotes do not separate. Lines with an unbalanced quote are
    rejected before their fields are used.
    """
    return F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)


def unquote_fields(fields: Column) -> Column:
    """Field texts: outer quotes removed and doubled quotes collapsed; an empty field, quoted or not, becomes NULL."""
    return F.transform(
        fields,
        lambda f: F.when(f.isin("", '""'), F.lit(None).cast("string"))
        .when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        )
        .otherwise(f),
    )


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def file_lines(lines: DataFrame, deliveries: DataFrame, channel: str = "raw_csv") -> DataFrame:
    """Lines of the files delivered on ``channel``, with each file's header text attached.

    The header table has one row per file, so adaptive execution broadcasts it when
    the manifest is small and shuffles it otherwise.
    """
    files = deliveries.where(F.col("channel") == channel).select("delivery_id")
    # Few tasks read the files, as their text is small; parsing it is not, so lines are dealt out to all.
    own = lines.join(files, "delivery_id", "left_semi").repartition("delivery_id", "line_no")
    # Parse each header once, not once per line.
    headers = own.where(F.col("line_no") == 1).select(
        "delivery_id",
        F.col("line").alias("header"),
        F.transform(split_fields(F.col("line")), lambda h: normalise_header_name(h)).alias("header_names"),
    )
    return own.join(headers, "delivery_id", "left")


def classify(
    with_headers: DataFrame,
    columns: Sequence[str],
    int_columns: dict[str, str],
    decimal_columns: Sequence[str],
) -> DataFrame:
    """Add ``status`` (skip / accept / a reject reason) and the mapped raw field texts.

    ``columns`` are the expected column names; ``int_columns`` maps integer columns to
    'int' or 'bigint'; ``decimal_columns`` lists the measures. The result keeps
    delivery_id, line_no and line, plus one text column per expected column.
    """
    raw = with_headers.select(
        "delivery_id", "line_no", "line", "header", "header_names", split_fields(F.col("line")).alias("__raw")
    )
    df = raw.select(
        "delivery_id", "line_no", "line", "header",
        F.col("header_names").alias("__names"),
        F.col("__raw"),
        F.size("header_names").alias("__nh"),
        F.size("__raw").alias("__nf"),
    )
    # A column the header lacks, or a line too short for it, reads as NULL.
    place = lambda c: F.nullif(F.array_position(F.col("__names"), c).cast("int"), F.lit(0))
    fields = F.transform(F.array(*[F.lit(c) for c in columns]), lambda c: F.try_element_at(F.col("__raw"), place(c)))
    df = df.select("delivery_id", "line_no", "line", "header", "__nh", "__nf", unquote_fields(fields).alias("__values"))
    df = df.select("delivery_id", "line_no", "line", "header", "__nh", "__nf", *[F.col("__values")[i].alias(c) for i, c in enumerate(columns)])

    bad_int = None
    for c, t in int_columns.items():
        v = F.col(c)
        ok = v.isNull() | (v.rlike(_INTEGER) & F.expr(f"try_cast(`{c}` as {t})").isNotNull())
        bad_int = ~ok if bad_int is None else bad_int | ~ok
    bad_num = None
    for c in decimal_columns:
        v = F.col(c)
        ok = v.isNull() | v.rlike(_DECIMAL)
        bad_num = ~ok if bad_num is None else bad_num | ~ok
    status = (
        F.when((F.col("line") == "") | (F.col("line_no") == 1) | (F.col("line") == F.col("header")), F.lit(SKIP))
        .when(quote_count(F.col("line")) % 2 == 1, F.lit("unclosed_quote"))
        # A file without a header has no field count to meet, so none of its lines is accepted.
        .when(F.col("header").isNull() | (F.col("__nf") != F.col("__nh")), F.lit("field_count"))
        .when(F.coalesce(bad_int, F.lit(False)), F.lit("bad_integer"))
        .when(F.coalesce(bad_num, F.lit(False)), F.lit("bad_number"))
        .otherwise(F.lit(ACCEPT))
    )
    out = df.withColumn("status", status).drop("header", "__nh", "__nf")
    # Parse once per line: a filter on ``status`` must not be pushed below this point,
    # where the optimizer would inline (and repeat) the parsing into the predicate. A
    # generator is a boundary that predicates on its output cannot cross.
    return out.select(F.inline(F.array(F.struct(*[F.col(c) for c in out.columns]))))


def typed(accepted: DataFrame, columns: Sequence[str], types: dict[str, str]) -> DataFrame:
    """Cast accepted lines' field texts to the declared types."""
    return accepted.select(
        "delivery_id",
        "line_no",
        *[F.col(c).cast(types.get(c, "string")).alias(c) for c in columns],
    )


def infer_types(structured: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, inferred_type) the way a reader with type inference would decide.

    Over the non-empty values of each column: 'int' if all are integers within 32 bits,
    else 'bigint' within 64 bits, else 'double' if all are numbers (integer or decimal,
    optional exponent), else 'string'; 'string' when there is no value. One grouped
    aggregation over (column, value) cells computes all columns at once.
    """
    cells = structured.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in columns]))
    ).where(F.col("v").isNotNull())
    is_int = F.col("v").rlike(_INTEGER)
    agg = cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(is_int & F.expr("try_cast(v as int)").isNotNull()).alias("all_int"),
        F.bool_and(is_int & F.expr("try_cast(v as bigint)").isNotNull()).alias("all_bigint"),
        F.bool_and(F.col("v").rlike(_INFER_NUMBER)).alias("all_number"),
    )
    inferred = (
        F.when(F.col("n").isNull() | (F.col("n") == 0), F.lit("string"))
        .when(F.col("all_int"), F.lit("int"))
        .when(F.col("all_bigint"), F.lit("bigint"))
        .when(F.col("all_number"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    spark = structured.sparkSession
    names = spark.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, pos int")
    return (
        names.join(agg, "column_name", "left")
        .select("column_name", "pos", F.coalesce(inferred, F.lit("string")).alias("inferred_type"))
    )
