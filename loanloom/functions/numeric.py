"""Numeric expressions that safely handle null and invalid values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(
    numerator: Column, denominator: Column, default: float | None = None
) -> Column:
    """Return the quotient if the denominator is positive, otherwise `default`."""
    return F.when(denominator > 0, numerator / denominator).otherwise(default)


def zero_if_null(name: str) -> Column:
    """Replace nulls with 0.0, for measures where missing history counts as zero."""
    return F.coalesce(name, F.lit(0.0))


def rounded_percent(count: Column, total: Column) -> Column:
    """Return 100 * count / total for integer counts, rounded half up to two decimals, or null if total is 0.

    Uses integer arithmetic because floating point can round ties incorrectly.
    """
    basis_points = F.call_function(
        "div", count.cast("bigint") * 20000 + total, total * 2
    )
    return F.when(total > 0, basis_points / 100.0)


def bucketize(
    value: Column, upper_bounds: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bound greater than `value`. All other values, including null, get the last label."""
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError(
            f"{len(labels)} labels need {len(labels) - 1} cuts, not {len(upper_bounds)}"
        )
    bucket_exprs = [
        F.when(value < bound, label) for bound, label in zip(upper_bounds, labels)
    ]
    return F.coalesce(*bucket_exprs, F.lit(labels[-1]))


def sum_or_zero(counts: Column) -> Column:
    """Sum `counts`, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(counts), F.lit(0))


def try_cast_numeric(value: Column, data_type: str) -> Column:
    """Cast a number or string to the numeric `data_type`, truncating if needed. Failed casts return null."""
    return F.coalesce(
        value.try_cast(data_type), value.try_cast("double").try_cast(data_type)
    )


def to_utc_date(timestamp_column: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_column) / 86_400).cast("int")
    )
