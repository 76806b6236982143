"""Text column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One code point, line breaks included; Java regex matches whole code points.
_ANY_CODE_POINT = "(?s)."
# Non-empty and made of Unicode letters only; \z so a trailing newline does not pass.
_LETTERS_ONLY = r"^\p{L}+\z"


def characters(col: Column | str) -> Column:
    """The code points of a string as an array, in order, repeats kept."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(c, F.lit(_ANY_CODE_POINT), 0)


def letters_only(col: Column | str) -> Column:
    """True when the string is non-empty and every code point is a Unicode letter."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_LETTERS_ONLY), F.lit(False))


def quote_ident(name: str) -> str:
    """Quote a column name for use in SQL text or ``F.col`` with dots or spaces."""
    return "`" + name.replace("`", "``") + "`"
