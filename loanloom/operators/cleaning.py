"""Value-level cleaning transformations. Only `dedup_rows` shuffles; missing columns are skipped."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column, get_existing_columns, text_columns
from loanloom.functions.validity import (
    MISSING_DATE_SENTINEL,
    AmountRules,
    tidy,
    tidy_where_needed,
)
from loanloom.operators.skew import is_skewed_key

# Spark sizes tasks by compressed bytes, but deduplication holds rows uncompressed in hash tables.
# Millions of narrow rows would exceed a task's memory, so these tasks are sized by row count instead.
ROWS_PER_TASK = 500_000

# Checking more string columns than this for irregular whitespace generates a method too large for the JVM to compile.
MAX_SEARCHED_COLUMNS = 3


def dedup_rows(
    df: DataFrame, partition_col: str | None = None, rows: int | None = None
) -> DataFrame:
    """Remove exact duplicate rows.

    By default rows are partitioned on all columns, so a high-volume customer causes no skew and duplicates
    are combined before the shuffle. With `partition_col`, this applies only to that column's skewed keys.
    Rows for any other key are colocated, so a downstream aggregation shuffles one partial aggregate per key.
    The partition count scales with `rows`, the row count of `df`, which is computed if not provided.
    """
    if partition_col is None:
        return df.distinct()
    is_skewed = is_skewed_key(df, partition_col)
    min_partitions = math.ceil((df.count() if rows is None else rows) / ROWS_PER_TASK)
    num_partitions = max(
        min_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    return (
        df.filter(~is_skewed)
        .repartition(num_partitions, partition_col)
        .distinct()
        .union(df.filter(is_skewed).distinct())
    )


def cast_counts(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast count columns to integers, truncating fractions. Out-of-range values become null."""
    return _transform_columns(df, columns, lambda value: value.try_cast("int"))


def normalize_whitespace(df: DataFrame) -> DataFrame:
    """Normalize whitespace in every string column."""
    string_cols = text_columns(df)
    return _transform_columns(
        df,
        string_cols,
        tidy_where_needed if len(string_cols) <= MAX_SEARCHED_COLUMNS else tidy,
    )


def null_sentinels(
    df: DataFrame, columns: Iterable[str], value: int = MISSING_DATE_SENTINEL
) -> DataFrame:
    """Replace the missing-date sentinel with null."""
    return _transform_columns(
        df, columns, lambda offset: F.when(offset != value, offset)
    )


def absolute_offsets(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Convert offsets to absolute values, so 30 days ahead and 30 days ago both become 30."""
    zero = F.lit(0).cast("tinyint")
    return _transform_columns(
        df,
        columns,
        lambda offset: F.when(offset < 0, F.try_subtract(zero, offset)).otherwise(
            offset
        ),
    )


def null_invalid_amounts(df: DataFrame, rules: AmountRules) -> DataFrame:
    """Set amounts to null where their column's rule flags them as invalid. No rows are dropped."""
    return df.withColumns(
        {
            name: F.when(~rules[name](column(name)), column(name))
            for name in get_existing_columns(df, rules)
        }
    )


def _transform_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Column], Column]
) -> DataFrame:
    transformed_cols = {
        name: transform(column(name)) for name in get_existing_columns(df, columns)
    }
    return df.withColumns(transformed_cols) if transformed_cols else df
