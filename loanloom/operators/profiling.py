"""Data profiling reports used to decide how to clean a table.

Each profile processes all its columns together, so the number of passes is independent of column count.
Use `frames.union_table_reports` to combine the profiles of several tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import (
    get_amount_columns,
    column,
    get_offset_columns,
    text_columns,
)
from loanloom.functions.numeric import safe_divide, rounded_percent, sum_or_zero
from loanloom.functions.validity import (
    SPARSE_THRESHOLD_PERCENT,
    has_surrounding_spaces,
    is_sparse,
)
from loanloom.names import BUREAU_KEY, CUSTOMER_KEY
from loanloom.operators.frames import (
    aggregate_columns,
    create_local_df,
    union_with_label,
    unpivot_as_strings,
)
from loanloom.operators.imputation import count_nulls
from loanloom.operators.order_statistics import lower_medians, values_at_ranks
from loanloom.runtime import materialize

# Column name prefixes that suggest a model feature, and keywords that suggest a date.
FEATURE_PREFIXES = ("amt_", "days_", "months_", "cnt_", "flag_", "nflag_", "rate_")
DATE_KEYWORDS = ("date", "year")

# Maximum rank error of a profiled quantile, as a fraction of the value count.
QUANTILE_RANK_ERROR = 0.0001

_RANGE_STATS_SCHEMA = "min_value double, max_value double, mean_value double"


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    count_dfs = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_label(count_dfs, "table_name")


def table_shape(df: DataFrame, key: str = CUSTOMER_KEY) -> DataFrame:
    """Return the row count, column count, distinct customer count (null if `key` is absent) and column names."""
    customer_count = (
        F.count_distinct(key) if key in df.columns else F.lit(None).cast("bigint")
    )
    return df.agg(*_shape_aggs(df), customer_count.alias("customer_count")).withColumn(
        "column_names", F.lit(df.columns)
    )


def reconciliation_metrics(df: DataFrame) -> DataFrame:
    """Compute metrics to reconcile a load with its source: shape, null or empty cells, and total string length."""
    string_cols = [column(name) for name in text_columns(df)]
    empty_counts = [F.count_if(column(name).isNull()) for name in df.columns]
    empty_counts += [F.count_if(col == "") for col in string_cols]
    zero = F.lit(0).cast("bigint")
    return df.agg(
        *_shape_aggs(df),
        sum(empty_counts, zero).alias("empty_cells"),
        sum((sum_or_zero(F.length(col)) for col in string_cols), zero).alias(
            "text_length"
        ),
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Return the name and data type of every column."""
    return create_local_df(
        df.sparkSession, df.dtypes, "column_name string, data_type string"
    )


def find_columns(
    catalog: DataFrame,
    prefixes: Sequence[str] = FEATURE_PREFIXES,
    date_keywords: Sequence[str] = DATE_KEYWORDS,
) -> DataFrame:
    """Tag each `column_name` with its first matching prefix and whether it contains a date keyword."""
    name = F.lower("column_name")
    matching_prefixes = F.filter(
        F.lit(list(prefixes)), lambda prefix: name.startswith(prefix)
    )
    return catalog.withColumns(
        {
            "name_prefix": F.get(matching_prefixes, 0),
            "date_like": F.exists(
                F.lit(list(date_keywords)), lambda keyword: name.contains(keyword)
            ),
        }
    )


def null_profile(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD_PERCENT
) -> DataFrame:
    """Report the columns that contain nulls, marking each as too sparse to impute or as needing review."""
    row_count, null_counts = count_nulls(df)
    null_counts_df = create_local_df(
        df.sparkSession,
        [
            (name, dtype, row_count, null_counts[name])
            for name, dtype in df.dtypes
            if null_counts[name]
        ],
        "column_name string, data_type string, total_rows bigint, null_count bigint",
    )
    null_count = F.col("null_count")
    total_rows = F.col("total_rows")
    status = F.when(
        is_sparse(null_count, total_rows, threshold), "T3 - Highly Missing"
    ).otherwise("Needs Review")
    return null_counts_df.withColumns(
        {"null_percentage": rounded_percent(null_count, total_rows), "status": status}
    )


def category_frequencies(df: DataFrame) -> DataFrame:
    """Count the occurrences of each non-null value in each string column."""
    return (
        _unpivot_text_values(df, "category")
        .groupBy("column_name", "category")
        .agg(F.count("*").alias("row_count"))
    )


def whitespace_variants(df: DataFrame) -> DataFrame:
    """Return the distinct string values with leading or trailing spaces, and their count per column."""
    untrimmed_df = (
        _unpivot_text_values(df, "raw_value")
        .filter(has_surrounding_spaces(F.col("raw_value")))
        .distinct()
    )
    variant_counts_df = untrimmed_df.groupBy("column_name").agg(
        F.count("*").alias("variant_count")
    )
    return untrimmed_df.join(F.broadcast(variant_counts_df), "column_name")


def case_variants(df: DataFrame) -> DataFrame:
    """Find string values with inconsistent casing, ignoring leading and trailing spaces."""
    return (
        _unpivot_text_values(df, "value")
        .select("column_name", F.trim("value").alias("form"))
        .distinct()
        .groupBy("column_name", F.lower("form").alias("normalized"))
        .agg(F.count("*").alias("different_forms"))
        .filter("different_forms > 1")
    )


def offset_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The range and mean of each day and month offset, in which placeholder dates stand out."""
    columns = get_offset_columns(df.columns) if columns is None else columns
    return aggregate_columns(
        df, columns, _RANGE_STATS_SCHEMA, lambda _, col: _range_stats_aggs(col)
    )


def feature_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the non-null count, min, max and mean of each column in `columns`."""
    return aggregate_columns(
        df,
        columns,
        f"value_count bigint, {_RANGE_STATS_SCHEMA}",
        lambda _, col: (F.count(col), *_range_stats_aggs(col)),
    )


def amount_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the min, max, mean, approximate median, and negative and zero counts of each amount column."""
    columns = get_amount_columns(df.columns) if columns is None else columns
    medians = lower_medians(df, columns, QUANTILE_RANK_ERROR)
    return aggregate_columns(
        df,
        columns,
        f"{_RANGE_STATS_SCHEMA}, median_value double, negative_count bigint, zero_count bigint",
        lambda name, col: (
            *_range_stats_aggs(col),
            F.lit(medians.get(name)),
            F.count_if(col < 0),
            F.count_if(col == 0),
        ),
    )


def tail_outliers(
    df: DataFrame, columns: Sequence[str] | None = None, p: float = 0.999
) -> DataFrame:
    """Compute each amount column's approximate `p` quantile and the exact count of values above it."""
    columns = get_amount_columns(df.columns) if columns is None else columns
    quantiles = values_at_ranks(
        df, columns, [f"ceil({p} * n)"], relative_error=QUANTILE_RANK_ERROR
    )
    thresholds = {
        name: F.lit(quantiles[name][0] if name in quantiles else None)
        for name in columns
    }
    return aggregate_columns(
        df,
        columns,
        "value_count bigint, p999_value double, extreme_count bigint",
        lambda name, col: (
            F.count(col),
            thresholds[name],
            F.count_if(col > thresholds[name]),
        ),
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Count total rows, distinct keys (null counts as one), duplicated keys and rows with a null key."""
    row_count = F.col("count")
    return (
        df.groupBy(key)
        .count()
        .agg(
            F.lit(key).alias("key_column"),
            sum_or_zero(row_count).alias("total_rows"),
            F.count("*").alias("unique_ids"),
            F.count_if(row_count > 1).alias("duplicate_ids"),
            sum_or_zero(F.when(F.isnull(key), row_count)).alias("null_ids"),
        )
    )


def key_cardinality(df: DataFrame, key: str) -> DataFrame:
    """Report key cardinality and average rows per key, which show whether a table needs aggregating."""
    return key_counts(df, key).select(
        "key_column",
        F.col("total_rows").alias("total_records"),
        "unique_ids",
        F.col("duplicate_ids").alias("repeated_ids"),
        safe_divide(F.col("total_rows"), F.col("unique_ids"), default=0.0).alias(
            "avg_records"
        ),
    )


def distinct_applicants(application: DataFrame) -> DataFrame:
    """Materialize the distinct applicant keys for reuse across coverage reports."""
    return materialize(
        application.select(CUSTOMER_KEY, F.lit(True).alias("applied")).distinct(),
        "applicants",
    )


def history_coverage(history: DataFrame, applicants: DataFrame) -> DataFrame:
    """Count history rows with no matching applicant, and applicants with and without history."""
    joined_df = (
        history.groupBy(CUSTOMER_KEY).count().join(applicants, CUSTOMER_KEY, "full")
    )
    return joined_df.agg(*_row_coverage_aggs(), *_customer_coverage_aggs())


def credit_history_coverage(
    balance: DataFrame, bureau: DataFrame, applicants: DataFrame
) -> DataFrame:
    """Compute `history_coverage` for rows linked to one or more customers through a bureau account."""
    holders_df = (
        bureau.select(CUSTOMER_KEY, BUREAU_KEY)
        .distinct()
        .join(applicants, CUSTOMER_KEY)
    )
    counts_df = materialize(balance.groupBy(BUREAU_KEY).count(), "rows-per-credit")
    accounts_df = counts_df.join(
        holders_df.drop(CUSTOMER_KEY).distinct(), BUREAU_KEY, "left"
    )
    matched_df = (
        holders_df.join(counts_df, BUREAU_KEY)
        .groupBy(CUSTOMER_KEY)
        .agg(F.sum("count").alias("count"))
    )
    customers_df = applicants.join(matched_df, CUSTOMER_KEY, "left")
    coverage_df = accounts_df.agg(*_row_coverage_aggs()).unionByName(
        customers_df.agg(*_customer_coverage_aggs()), allowMissingColumns=True
    )
    return coverage_df.agg(*(F.max(name).alias(name) for name in coverage_df.columns))


def _row_coverage_aggs() -> list[Column]:
    row_count = F.col("count")
    return [
        sum_or_zero(row_count).alias("total_rows"),
        sum_or_zero(F.when(F.isnull("applied"), row_count)).alias("unused_rows"),
    ]


def _customer_coverage_aggs() -> list[Column]:
    return [
        F.count_if(F.col("applied") & F.isnotnull("count")).alias("customers_with"),
        F.count_if(F.col("applied") & F.isnull("count")).alias("customers_without"),
    ]


def _shape_aggs(df: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).alias("column_count"),
    ]


def _range_stats_aggs(col: Column) -> list[Column]:
    return [F.min(col), F.max(col), F.avg(col)]


def _unpivot_text_values(df: DataFrame, value_col: str) -> DataFrame:
    return unpivot_as_strings(df, text_columns(df), "column_name", value_col).filter(
        F.isnotnull(value_col)
    )
