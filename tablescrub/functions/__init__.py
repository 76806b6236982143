"""Column expressions shared by the operators; all are native Spark SQL expressions."""

from tablescrub.functions.numeric import nan_to_null, round_half_even, is_outlying
from tablescrub.functions.text import characters, letters_only, quote_ident
from tablescrub.functions.vectors import squared_distance, euclidean_distance

__all__ = [
    "nan_to_null",
    "round_half_even",
    "is_outlying",
    "characters",
    "letters_only",
    "quote_ident",
    "squared_distance",
    "euclidean_distance",
]
