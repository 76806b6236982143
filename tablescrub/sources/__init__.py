"""Reading inputs, writing reports, and preparing tables for the operators."""

from tablescrub.sources.tables import (
    read_table,
    read_csv,
    write_report,
    write_table,
    normalize_names,
    with_row_id,
    select_measures,
    distinct_records,
)

__all__ = [
    "read_table",
    "read_csv",
    "write_report",
    "write_table",
    "normalize_names",
    "with_row_id",
    "select_measures",
    "distinct_records",
]
