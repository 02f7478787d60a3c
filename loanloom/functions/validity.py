"""Rules for detecting invalid values, which cleaning steps repair and data quality checks count."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that the source systems use for missing dates and unknown amounts.
MISSING_DATE_SENTINEL = 365243
UNKNOWN_AMOUNT_SENTINEL = 1_000_000_000

# A column with at least this percentage of nulls is too sparse to impute.
SPARSE_THRESHOLD_PERCENT = 50.0

AmountRules = Mapping[str, Callable[[Column], Column]]


def is_negative(value: Column) -> Column:
    return value < 0


def is_unknown_amount(value: Column) -> Column:
    return value == UNKNOWN_AMOUNT_SENTINEL


def is_sparse(null_count, row_count, threshold: float = SPARSE_THRESHOLD_PERCENT):
    """Check whether at least `threshold` percent of rows are null. Accepts numbers or columns."""
    return (null_count > 0) & (null_count * 100 >= row_count * threshold)


def has_surrounding_spaces(text: Column) -> Column:
    return text != F.trim(text)


def has_repeated_whitespace(text: Column) -> Column:
    return _has_irregular_whitespace(text) & text.rlike(r"\s\s")


def tidy(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends. Case is preserved."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def tidy_where_needed(text: Column) -> Column:
    """Apply `tidy`, running its regex only on values it could change, including invalid UTF-8."""
    return F.when(
        _has_irregular_whitespace(text) | ~F.is_valid_utf8(text), tidy(text)
    ).otherwise(F.trim(text))


def _has_irregular_whitespace(text: Column) -> Column:
    """Check for whitespace other than single spaces. Substring search avoids a regex match for most values."""
    return reduce(or_, map(text.contains, ("  ", *"\t\n\v\f\r")))
