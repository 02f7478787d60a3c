"""Data quality checks. Each returns its metrics and pass/fail status as rows instead of raising on failure."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import (
    get_offset_columns,
    get_existing_columns,
    text_columns,
)
from loanloom.functions.numeric import try_cast_numeric, sum_or_zero
from loanloom.functions.validity import (
    MISSING_DATE_SENTINEL,
    SPARSE_THRESHOLD_PERCENT,
    AmountRules,
    has_surrounding_spaces,
    has_repeated_whitespace,
    is_sparse,
)
from loanloom.names import CUSTOMER_KEY
from loanloom.operators.frames import (
    ColumnTypes,
    aggregate_columns,
    build_column_aggregates,
    create_local_df,
    union_with_label,
)
from loanloom.operators.imputation import count_nulls
from loanloom.operators.profiling import key_counts

_COLUMN_CHECK_SCHEMA = (
    "column_name string, requirement string, actual_type string, passed boolean"
)


def dedup_audit(raw_df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return row counts before and after deduplication."""
    labeled_df = union_with_label(
        {False: raw_df.select(), True: deduplicated_df.select()}, "deduplicated"
    )
    return labeled_df.agg(
        F.count_if(~F.col("deduplicated")).alias("bronze_rows"),
        F.count_if("deduplicated").alias("silver_rows"),
    ).withColumn("duplicates_removed", F.col("bronze_rows") - F.col("silver_rows"))


def check_missing_values(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD_PERCENT
) -> DataFrame:
    """Check separately that no column (including keys) is too sparse and that no value is null."""
    row_count, null_counts = count_nulls(df)
    nonzero_counts = [count for count in null_counts.values() if count]
    sparse_count = sum(
        is_sparse(count, row_count, threshold) for count in nonzero_counts
    )
    counts_df = create_local_df(
        df.sparkSession,
        [
            (
                row_count,
                len(null_counts),
                sum(nonzero_counts),
                sparse_count,
                len(nonzero_counts) - sparse_count,
            )
        ],
        "row_count bigint, column_count int, null_cells bigint, sparse_columns int, review_columns int",
    )
    return counts_df.selectExpr(
        "*",
        "sparse_columns = 0 AS no_sparse_passed",
        "null_cells = 0 AS no_nulls_passed",
    )


def check_types(df: DataFrame, expected_types: ColumnTypes) -> DataFrame:
    """Check that each expected column exists and has the expected data type."""
    actual_types = dict(df.dtypes)
    rows = [
        (name, dtype, actual_types.get(name), actual_types.get(name) == dtype)
        for name, dtype in expected_types.items()
    ]
    return create_local_df(df.sparkSession, rows, _COLUMN_CHECK_SCHEMA)


def check_columns(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Check that each required column exists."""
    actual_types = dict(df.dtypes)
    rows = [
        (name, "present", actual_types.get(name), name in actual_types)
        for name in required_columns
    ]
    return create_local_df(df.sparkSession, rows, _COLUMN_CHECK_SCHEMA)


def check_source_types(source_df: DataFrame, expected_types: ColumnTypes) -> DataFrame:
    """Check that values can be cast to their expected numeric type. Those that cannot become null downstream.

    Only columns whose source type differs from the expected type are scanned and reported.
    """
    target_types = {
        name: expected_types.get(name.lower(), dtype)
        for name, dtype in source_df.dtypes
    }
    mismatched_columns = [
        name
        for name, dtype in source_df.dtypes
        if target_types[name] not in (dtype, "string")
    ]
    if not mismatched_columns:
        return create_local_df(
            source_df.sparkSession,
            [],
            "column_name string, misfit_count bigint, passed boolean",
        )

    def count_cast_failures(name: str, value: Column) -> list[Column]:
        return [F.count(value) - F.count(try_cast_numeric(value, target_types[name]))]

    return _with_passed_flag(
        aggregate_columns(
            source_df, mismatched_columns, "misfit_count bigint", count_cast_failures
        ),
        "misfit_count",
    )


def check_whitespace(df: DataFrame) -> DataFrame:
    """Check that string columns have no leading or trailing spaces and no repeated whitespace."""
    return _explode_results(df.agg(_whitespace_violations(text_columns(df))))


def check_offsets(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Check that no day or month offset is negative or equal to the missing-date sentinel."""
    return _explode_results(
        df.agg(
            _offset_violations(
                get_offset_columns(df.columns) if columns is None else columns
            )
        )
    )


def check_amounts(df: DataFrame, rules: AmountRules) -> DataFrame:
    """Check each amount column against its validation rule."""
    return _explode_results(
        df.agg(_amount_violations(get_existing_columns(df, rules), rules))
    )


def check_values(df: DataFrame, rules: AmountRules) -> dict[str, DataFrame]:
    """Run the whitespace, offset and amount checks in a single pass and return the results by check name."""
    checks = {
        "check_whitespace": _whitespace_violations(text_columns(df)),
        "check_offsets": _offset_violations(get_offset_columns(df.columns)),
        "check_amounts": _amount_violations(get_existing_columns(df, rules), rules),
    }
    metrics_df = df.agg(*(check.alias(name) for name, check in checks.items()))
    local_metrics_df = df.sparkSession.createDataFrame(
        metrics_df.toArrow(), metrics_df.schema
    )
    return {name: _explode_results(local_metrics_df.select(name)) for name in checks}


def _whitespace_violations(columns: Sequence[str]) -> Column:
    def build_metrics(_: str, text: Column) -> list[Column]:
        untrimmed_count = F.count_if(has_surrounding_spaces(text))
        repeated_count = F.count_if(has_repeated_whitespace(text))
        return [untrimmed_count, repeated_count, untrimmed_count + repeated_count == 0]

    return build_column_aggregates(
        columns,
        "outer_space_rows bigint, repeated_space_rows bigint, passed boolean",
        build_metrics,
    )


def _offset_violations(columns: Sequence[str]) -> Column:
    def build_metrics(_: str, offset: Column) -> list[Column]:
        sentinel_count, negative_count, null_count = map(
            F.count_if, (offset == MISSING_DATE_SENTINEL, offset < 0, offset.isNull())
        )
        return [
            sentinel_count,
            negative_count,
            null_count,
            sentinel_count + negative_count == 0,
        ]

    counts_schema = "sentinel_count bigint, negative_count bigint, null_count bigint"
    return build_column_aggregates(
        columns, f"{counts_schema}, passed boolean", build_metrics
    )


def _amount_violations(columns: Sequence[str], rules: AmountRules) -> Column:
    def build_metrics(name: str, amount: Column) -> list[Column]:
        invalid_count = F.count_if(rules[name](amount))
        return [invalid_count, F.count_if(amount.isNull()), invalid_count == 0]

    return build_column_aggregates(
        columns,
        "invalid_count bigint, null_count bigint, passed boolean",
        build_metrics,
    )


def _explode_results(results_df: DataFrame) -> DataFrame:
    return results_df.toDF("rows").select(F.inline("rows"))


def check_unique_key(df: DataFrame, key: str) -> DataFrame:
    """Check that `key` is non-null and unique."""
    return _with_passed_flag(key_counts(df, key), "duplicate_ids", "null_ids")


def check_utilization(card_summary: DataFrame) -> DataFrame:
    """Check that average and maximum utilization are non-null for every card customer."""
    counts_df = card_summary.agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.isnull("cc_avg_utilization")).alias("avg_utilization_nulls"),
        F.count_if(F.isnull("cc_max_utilization")).alias("max_utilization_nulls"),
    )
    return _with_passed_flag(
        counts_df, "avg_utilization_nulls", "max_utilization_nulls"
    )


def check_join_grain(
    joined_df: DataFrame, base_df: DataFrame, key: str = CUSTOMER_KEY
) -> DataFrame:
    """Check that a join preserved the row count of `base_df` and produced one row per customer."""
    expected_count = F.lit(base_df.count()).cast("bigint")
    return check_unique_key(joined_df, key).select(
        expected_count.alias("expected_rows"),
        "total_rows",
        F.col("unique_ids").alias("unique_customers"),
        F.col("duplicate_ids").alias("duplicate_customers"),
        F.col("null_ids").alias("null_customer_ids"),
        (F.col("passed") & (F.col("total_rows") == expected_count)).alias("passed"),
    )


def check_gold_grain(
    df: DataFrame, label_col: str | None = None, weight_col: str | None = None
) -> DataFrame:
    """Check that there is one row per customer and, if `label_col` is given, that no label is null.

    If `weight_col` is given, row counts are weighted by it.
    """

    def count_rows(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col(weight_col) if weight_col else 1))

    null_label_count = (
        count_rows(F.isnull(label_col)) if label_col else F.lit(None).cast("bigint")
    )
    counts_df = df.agg(
        count_rows(F.lit(True)).alias("total_rows"),
        F.count_distinct(CUSTOMER_KEY).alias("unique_customers"),
        null_label_count.alias("null_target"),
    )
    return counts_df.withColumn(
        "passed",
        F.expr("total_rows = unique_customers AND coalesce(null_target, 0) = 0"),
    )


def _with_passed_flag(counts_df: DataFrame, *violation_columns: str) -> DataFrame:
    return counts_df.withColumn(
        "passed", F.expr(" AND ".join(f"{name} = 0" for name in violation_columns))
    )
