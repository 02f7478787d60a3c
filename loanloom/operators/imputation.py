"""Missing value handling: impute mostly complete columns and drop sparse ones."""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import (
    column,
    get_numeric_columns,
    get_existing_columns,
    quoted,
    text_columns,
)
from loanloom.functions.validity import SPARSE_THRESHOLD_PERCENT, is_sparse
from loanloom.names import KEY_COLUMNS
from loanloom.operators.frames import create_local_df, unpivot_as_strings
from loanloom.operators.order_statistics import lower_medians
from loanloom.runtime import materialize_numbers, run_concurrently

FillValues = Mapping[str, float | str]
NullCounts = tuple[int, dict[str, int]]

_REPORT_SCHEMA = (
    "column_name string, null_count bigint, dropped boolean, "
    "fill_method string, numeric_value double, text_value string"
)


@dataclass(frozen=True)
class ImputationModel:
    """Fill values and columns to drop, fitted on one table. Can also be applied to new rows."""

    null_counts: Mapping[str, int]
    fills: FillValues
    dropped: Sequence[str]

    def fill(self, df: DataFrame) -> DataFrame:
        return fill_missing(df, self.fills)

    def apply(self, df: DataFrame) -> DataFrame:
        return self.fill(df).drop(*self.dropped)

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per column that has a fill value or is dropped."""
        rows = [
            (name, self.null_counts[name], True, None, None, None)
            for name in self.dropped
        ]
        for name, value in self.fills.items():
            fill_fields = (
                ("MODE", None, value)
                if isinstance(value, str)
                else ("MEDIAN", value, None)
            )
            rows.append((name, self.null_counts[name], False, *fill_fields))
        return create_local_df(spark, rows, _REPORT_SCHEMA)

    @classmethod
    def from_report(cls, report: DataFrame) -> ImputationModel:
        """Rebuild the model from one table's stored `report`."""
        rows = report.collect()
        return cls(
            null_counts={row.column_name: row.null_count for row in rows},
            fills={
                row.column_name: (
                    row.text_value if row.fill_method == "MODE" else row.numeric_value
                )
                for row in rows
                if not row.dropped
            },
            dropped=[row.column_name for row in rows if row.dropped],
        )


def count_nulls(df: DataFrame) -> NullCounts:
    """Return the row count and per-column null counts, computed in a single pass."""
    [(row_count, *non_null_counts)] = df.selectExpr(
        "count(*)", *(f"count({quoted(c)})" for c in df.columns)
    ).collect()
    return row_count, {
        name: row_count - count for name, count in zip(df.columns, non_null_counts)
    }


def materialize_with_null_counts(
    df: DataFrame, label: str, exclude: Collection[str] = ()
) -> tuple[DataFrame, NullCounts]:
    """Materialize `df` and return it with the `count_nulls` result for all columns not in `exclude`.

    Scanning the materialized columns is cheaper than observing metrics on each row during the write.
    """
    materialized_df = materialize_numbers(df, label)
    return materialized_df, count_nulls(materialized_df.drop(*exclude))


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the most frequent non-null value of each string column, breaking ties by lowest value.

    Uses a distributed count because the built-in `mode` holds all values in a single task.
    """
    if not columns:
        return {}
    modes_df = (
        unpivot_as_strings(df, columns, "name", "value")
        .filter("value IS NOT NULL")
        .groupBy("name", "value")
        .count()
        .groupBy("name")
        .agg(F.expr("min(struct(-count AS rarity, value)).value"))
    )
    return dict(modes_df.collect())


def compute_fill_values(
    df: DataFrame, columns: Collection[str], relative_error: float = 0.0
) -> dict[str, float | str]:
    """Return the lower median of each numeric column and the mode of each string column in `columns`.

    Medians ignore NaN and are exact unless `relative_error` allows an approximate rank. Columns of
    other types and columns with no values are omitted.
    """
    numeric_cols = [name for name in get_numeric_columns(df) if name in columns]
    string_cols = [name for name in text_columns(df) if name in columns]
    medians, modes = run_concurrently(
        df.sparkSession,
        lambda: lower_medians(df, numeric_cols, relative_error),
        lambda: compute_modes(df, string_cols),
    )
    return medians | modes


def fill_missing(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls and NaN with each column's fill value, preserving column types."""
    dtypes = dict(df.dtypes)

    def fill_column(name: str) -> Column:
        fill_value = F.lit(fill_values[name]).cast(dtypes[name])
        value = F.coalesce(column(name), fill_value)
        return (
            F.nanvl(value, fill_value) if dtypes[name] in ("float", "double") else value
        )

    return df.withColumns(
        {name: fill_column(name) for name in get_existing_columns(df, fill_values)}
    )


def fit_imputation(
    df: DataFrame,
    threshold: float = SPARSE_THRESHOLD_PERCENT,
    protect: Collection[str] = KEY_COLUMNS,
    relative_error: float = 0.0,
    for_later_rows: bool = False,
    counted: NullCounts | None = None,
) -> ImputationModel:
    """Select sparse columns to drop and compute fill values for the rest, skipping those in `protect`.

    `for_later_rows` also fits columns that currently have no nulls, since future rows may have some.
    Pass precomputed null counts as `counted` to avoid recomputing them.
    """
    row_count, null_counts = counted or count_nulls(df.drop(*protect))
    null_counts = {
        name: count for name, count in null_counts.items() if name not in protect
    }
    sparse_cols = [
        name
        for name, count in null_counts.items()
        if is_sparse(count, row_count, threshold)
    ]
    impute_cols = [
        name
        for name, count in null_counts.items()
        if name not in sparse_cols and (count or for_later_rows)
    ]
    return ImputationModel(
        null_counts, compute_fill_values(df, impute_cols, relative_error), sparse_cols
    )


def impute_median(
    df: DataFrame, columns: Sequence[str], relative_error: float = 0.0
) -> DataFrame:
    """Impute numeric columns with their lower median, which is always an observed value."""
    return fill_missing(df, compute_fill_values(df, columns, relative_error))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute string columns with their most frequent value."""
    return fill_missing(df, compute_modes(df, columns))


def impute_missing(
    df: DataFrame,
    threshold: float = SPARSE_THRESHOLD_PERCENT,
    protect: Collection[str] = (),
    relative_error: float = 0.0,
) -> DataFrame:
    """Impute every numeric or string column that has nulls in under `threshold` percent of rows."""
    return fit_imputation(df, threshold, protect, relative_error).fill(df)


def impute_remaining(
    df: DataFrame, keys: Collection[str] = KEY_COLUMNS, relative_error: float = 0.0
) -> tuple[DataFrame, DataFrame]:
    """Impute all non-key columns regardless of sparsity. Return the result and a report of fill values."""
    model = fit_imputation(df, math.inf, keys, relative_error)
    return model.fill(df), model.report(df.sparkSession).drop("dropped")


def drop_sparse_columns(
    df: DataFrame,
    threshold: float = SPARSE_THRESHOLD_PERCENT,
    keys: Collection[str] = KEY_COLUMNS,
) -> DataFrame:
    """Drop non-key columns that are null in at least `threshold` percent of rows."""
    row_count, null_counts = count_nulls(df.drop(*keys))
    return df.drop(
        *(
            name
            for name, count in null_counts.items()
            if is_sparse(count, row_count, threshold)
        )
    )
