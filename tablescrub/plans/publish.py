"""The cleaned payroll for its users: as one CSV file, and as changes since the last version."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from tablescrub.plans import intake as I
from tablescrub.plans import payroll as P
from tablescrub.plans import reports as R
from tablescrub.plans.payroll import VALUE_COLUMNS
from tablescrub.session import scratch_path
from tablescrub.sources.tables import with_consecutive_id, write_one_file

#: The published names of the 17 payroll fields, in table order.
HEADER = (
    "Fiscal Year,Payroll Number,Agency Name,Last Name,First Name,Mid Init,Agency Start Date,Work Location Borough,Title Description,"
    "Leave Status as of June 30,Base Salary,Pay Basis,Regular Hours,Regular Gross Paid,OT Hours,Total OT Paid,Total Other Pay"
)


@F.pandas_udf(ArrayType(StringType()))
def plain_decimals(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The shortest decimals that read back as the same numbers, never with an exponent: 68000.0.

    NULL reaches Python as NaN, so callers tell the two apart themselves.
    """
    for rows in batches:
        yield rows.map(lambda values: ["NaN" if x != x else np.format_float_positional(x, trim="0") for x in values])


def csv_line(kinds: dict[str, str]) -> Column:
    """A row as the published files write it: text in quotes, NULL as nothing."""
    decimals = plain_decimals(F.array(*[F.col(c) for c in VALUE_COLUMNS if kinds[c] == "double"]))
    fields, place = [], 0
    for c in VALUE_COLUMNS:
        if kinds[c] == "double":
            field, place = F.when(F.col(c).isNotNull(), decimals[place]), place + 1
        elif kinds[c] == "string":
            field = F.concat(F.lit('"'), F.replace(F.col(c), F.lit('"'), F.lit('""')), F.lit('"'))
        else:
            field = F.col(c).cast("string")
        fields.append(F.coalesce(field, F.lit("")))
    return F.concat_ws(",", *fields)


def write_payroll_csv(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as one CSV file in the published layout, by record_id; returns its lines.

    The result has line_no, record_id and line; line 1 is the header. A line break within a text
    stays, so a row can take several lines of the file.
    """
    spark = rows.sparkSession
    numbered = with_consecutive_id(rows.select("record_id", csv_line(dict(rows.dtypes)).alias("line")), "line_no", ["record_id"], start=2)
    write_one_file(numbered, path, ["line_no"], HEADER, kind="text", columns=["line"])
    header = spark.createDataFrame([(1, None, HEADER)], "line_no long, record_id long, line string")
    return header.unionByName(numbered)


def clean_payroll_csv(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The cleaned payroll as one CSV file, and its lines as a table."""
    return write_payroll_csv(P.clean_payroll(spark, base_dir), path or f"{scratch_path(spark, 'clean-payroll')}.csv")


def changes_between(old: DataFrame, new: DataFrame, columns: list[str] = VALUE_COLUMNS) -> DataFrame:
    """What turns the old version of a table into the new one: a row per added, removed or changed record.

    Records match by record_id, which is unique in both; new rows without one are all added.
    Values are compared exactly, NULL being equal to NULL. ``changed_columns`` names the
    differing columns of a changed record.
    """
    before = old.select("record_id", F.struct(*columns).alias("old"))
    known = new.where("record_id is not null").select("record_id", "delivery_id", "line_no", F.struct(*columns).alias("new"))
    # Most records stay as they are: they go before their columns are compared one by one.
    both = before.join(known, "record_id", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in columns]))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    matched = both.withColumn("differing", differing).withColumn("change", change)
    none = F.array().cast("array<string>")
    matched = matched.select(
        "record_id", "delivery_id", "line_no", "change",
        F.when(F.col("change") == "changed", F.col("differing")).otherwise(none).alias("changed_columns"), *[F.col(f"new.{c}").alias(c) for c in columns],
    )
    lines = new.where("record_id is null").select("record_id", "delivery_id", "line_no", F.lit("added").alias("change"), none.alias("changed_columns"), *columns)
    return matched.unionByName(lines)


def clean_payroll_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes from the cleaned payroll as published to the current one. Writes them as a table."""
    changes = changes_between(P.clean_payroll(spark, base_dir), I.current_clean_payroll(spark, base_dir))
    return R.write_table_job(changes, scratch_path(spark, "clean-payroll-changes"))
