"""Compute medians and quantiles of many columns at once, without sorting or collecting a column.

Spark's exact percentile functions merge all distinct values of a column in one task, and the
approximate version does the same with every task's sketch. Instead, each pass here builds a histogram
with a bounded number of buckets, and the next pass refines only the bucket containing the target rank,
until that bucket holds one distinct value. Counts are partially aggregated before the shuffle, so the
method is robust to both table size and skew. Counts and codes converge in one pass, monetary amounts
usually in two, and any double in at most four.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from loanloom.functions.columns import quoted, sql_double

# The value range is unknown on the first pass. Logarithmic buckets need no range, and extreme outliers cannot
# collapse the other values into one bucket. Adding 746 makes the logarithm of the smallest double positive.
_BUCKET_BY_MAGNITUDE = "floor(signum(value) * coalesce(ln(abs(value)) + 746, 0) * 256)"
_BUCKET_WITHIN_RANGE = "floor((value - low) / (high - low) * 65536)"

_LOWER_MEDIAN_RANK = "(n + 1) div 2"
_UPPER_MEDIAN_RANK = "n div 2 + 1"


class _Range(NamedTuple):
    column: str
    low: float
    high: float


def values_at_ranks(
    df: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[str],
    weight: str | None = None,
    relative_error: float = 0.0,
) -> dict[str, list[float]]:
    """Return the values at the given `ranks` (positions in sorted order) for each non-empty column.

    A rank is a SQL expression, such as "n div 2", between 1 and `n`, the column's value count.
    Nulls and NaN are ignored. `weight` names an optional column of frequency weights.
    Values are compared as doubles. `relative_error` allows a rank error of up to
    `relative_error * n`, which often saves a pass.
    """
    resolved: dict[str, dict[int, float]] = defaultdict(dict)
    search_cols = list(columns)
    buckets = _search_columns(df, search_cols, ranks, weight) if search_cols else []
    tolerance = {
        search_cols[bucket.search]: relative_error * bucket.n for bucket in buckets
    }
    while buckets:
        pending_ranges: dict[_Range, dict[int, int]] = defaultdict(dict)
        for bucket in buckets:
            name = search_cols[bucket.search]
            if bucket.low == bucket.high or bucket.rank - 1 <= tolerance[name]:
                resolved[name][bucket.slot] = bucket.low
            else:
                pending_ranges[_Range(name, bucket.low, bucket.high)][
                    bucket.slot
                ] = bucket.rank
        search_cols = [value_range.column for value_range in pending_ranges]
        buckets = _search_ranges(df, pending_ranges, weight) if pending_ranges else []
    return {
        name: [values[slot] for slot in range(len(ranks))]
        for name, values in resolved.items()
    }


def lower_medians(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
) -> dict[str, float]:
    """Return the median of each non-empty column, taking the lower middle value for even counts."""
    middle_values = values_at_ranks(
        df, columns, [_LOWER_MEDIAN_RANK], relative_error=relative_error
    )
    return {name: low for name, (low,) in middle_values.items()}


def medians(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float]:
    """Return the median of each non-empty column, averaging the two middle values for even counts."""
    middle_values = values_at_ranks(
        df, columns, [_LOWER_MEDIAN_RANK, _UPPER_MEDIAN_RANK], weight
    )
    return {name: low / 2 + high / 2 for name, (low, high) in middle_values.items()}


def _search_columns(
    df: DataFrame, columns: Sequence[str], ranks: Sequence[str], weight: str | None
) -> list[Row]:
    values = _unpivot_values(df, columns, weight).filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )
    return _locate(values, _BUCKET_BY_MAGNITUDE, _rank_map_sql(enumerate(ranks)))


def _search_ranges(
    df: DataFrame,
    ranks_by_range: Mapping[_Range, Mapping[int, int]],
    weight: str | None,
) -> list[Row]:
    def lookup_sql(exprs: Iterable[str]) -> str:
        return f"array({', '.join(exprs)})[search]"

    columns, lows, highs = zip(*ranks_by_range)
    values = (
        _unpivot_values(df, columns, weight)
        .selectExpr(
            "*",
            f"{lookup_sql(map(sql_double, lows))} AS low",
            f"{lookup_sql(map(sql_double, highs))} AS high",
        )
        .filter("value BETWEEN low AND high")
    )
    target_ranks_sql = lookup_sql(
        _rank_map_sql(ranks.items()) for ranks in ranks_by_range.values()
    )
    return _locate(values, _BUCKET_WITHIN_RANGE, target_ranks_sql)


def _unpivot_values(
    df: DataFrame, columns: Sequence[str], weight: str | None
) -> DataFrame:
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    weight_sql = quoted(weight) if weight else "1"
    return df.selectExpr(
        f"posexplode(array({values_sql})) AS (search, value)", f"{weight_sql} AS copies"
    )


def _rank_map_sql(ranks: Iterable[tuple[int, int | str]]) -> str:
    return f"map({', '.join(f'{slot}, bigint({rank})' for slot, rank in ranks)})"


def _locate(values: DataFrame, bucket: str, wanted: str) -> list[Row]:
    """Return one row per search and target rank, with the containing bucket's bounds and the rank within it."""
    histogram_df = values.groupBy("search", F.expr(f"{bucket} AS bucket")).agg(
        F.expr("sum(copies) AS size"),
        F.expr("min(value) AS low"),
        F.expr("max(value) AS high"),
    )
    target_buckets_df = (
        histogram_df.selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY search ORDER BY bucket) - size AS before",
            "sum(size) OVER (PARTITION BY search) AS n",
        )
        .selectExpr("*", f"explode({wanted}) AS (slot, position)")
        .filter("position - before BETWEEN 1 AND size")
        .selectExpr("search", "slot", "position - before AS rank", "low", "high", "n")
    )
    return sorted(target_buckets_df.collect())
