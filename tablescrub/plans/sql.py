"""Reference SQL (DuckDB dialect) stating what several payroll queries return.

Each statement reads the tables as views named after them (``payroll``, ``agencies``,
...). The test suite runs them with DuckDB and compares with the Spark results; they
are a second, independent statement of each query, not an execution path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference statement."""
    folder = resources.files("tablescrub.plans").joinpath("reference_sql")
    out = {}
    if not folder.is_dir():
        return out
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
