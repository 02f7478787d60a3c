"""Profiling reports on the source tables' contents and the data quality issues that cleaning must handle."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import get_amount_columns
from loanloom.names import BUREAU_KEY, CUSTOMER_KEY
from loanloom.operators import profiling, quality
from loanloom.operators.cleaning import dedup_rows
from loanloom.operators.frames import union_table_reports, create_local_df, sort_report
from loanloom.operators.imputation import impute_remaining
from loanloom.operators.table_cleaning import cleaned_layout
from loanloom.plans.portfolio import Portfolio
from loanloom.runtime import materialize
from loanloom.specs import APPLICATION, SPECS

log = logging.getLogger(__name__)

MEDIAN_RANK_ERROR = 0.01

HISTORY_TABLES = [table for table in SPECS if table != APPLICATION.name]
TABLES_WITH_TEXT = [table for table, spec in SPECS.items() if spec.text_columns]
TABLES_WITH_AMOUNTS = [
    table for table, spec in SPECS.items() if get_amount_columns(spec.columns)
]
TABLES_WITH_DERIVED = [table for table, spec in SPECS.items() if spec.derived]


def table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, column and customer counts of each raw source table."""
    return _profile_raw_tables(spark, data_dir, SPECS, profiling.table_shape)


def dedup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows that cleaning removes from each source table."""
    return _profile_raw_tables(
        spark,
        data_dir,
        SPECS,
        lambda raw_df: quality.dedup_audit(raw_df, dedup_rows(raw_df)),
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each table's columns with nulls by descending null count, flagging those too sparse to impute."""
    profile_df = _profile_raw_tables(
        spark,
        data_dir,
        SPECS,
        lambda raw_df: profiling.null_profile(dedup_rows(raw_df)),
    )
    return sort_report(
        profile_df, "table_name", "null_count", "column_name", descending=["null_count"]
    )


def fill_values_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill value (approximate median or mode) of each column with nulls, regardless of sparsity."""

    def build_imputation_report(raw_df: DataFrame) -> DataFrame:
        deduped_df = materialize(dedup_rows(raw_df), "distinct")
        _, report_df = impute_remaining(
            deduped_df, keys=(), relative_error=MEDIAN_RANK_ERROR
        )
        return report_df

    return _profile_raw_tables(spark, data_dir, SPECS, build_imputation_report)


def cleaning_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether cleaning drops or imputes each column with nulls, and the exact fill value used."""
    portfolio = Portfolio(spark, data_dir)
    return union_table_reports(
        spark, SPECS, lambda table: portfolio.cleaned(table).imputation.report(spark)
    )


def column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's data type before and after cleaning, with tags inferred from its name.

    Missing tables are logged and skipped.
    """
    portfolio = Portfolio(spark, data_dir)
    available_tables = list(filter(portfolio.has_table, SPECS))
    if not available_tables:
        raise FileNotFoundError(f"None of the source tables is in {data_dir}")
    for table in sorted(SPECS.keys() - available_tables):
        log.warning("Table %s is missing from %s", table, data_dir)

    def compare_schemas(table: str) -> DataFrame:
        raw_df = portfolio.raw(table)
        raw_types = dict(raw_df.dtypes)
        silver_types = dict(cleaned_layout(raw_df, SPECS[table]).dtypes)
        rows = [
            (name, raw_types.get(name), silver_types.get(name))
            for name in raw_types | silver_types
        ]
        return create_local_df(
            spark, rows, "column_name string, raw_type string, silver_type string"
        )

    return profiling.find_columns(
        union_table_reports(spark, available_tables, compare_schemas)
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each string column, most frequent first."""
    counts_df = _profile_raw_tables(
        spark, data_dir, TABLES_WITH_TEXT, profiling.category_frequencies
    )
    sort_columns = ("table_name", "column_name", "row_count", "category")
    return sort_report(counts_df, *sort_columns, descending=["row_count"])


def whitespace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find string values with leading or trailing spaces."""
    return _profile_raw_tables(
        spark, data_dir, TABLES_WITH_TEXT, profiling.whitespace_variants
    )


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categorical values with inconsistent casing. Cleaning does not normalize case."""
    return _profile_raw_tables(
        spark, data_dir, TABLES_WITH_TEXT, profiling.case_variants
    )


def offset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The range and mean of every day and month offset, which exposes placeholder dates."""
    return _profile_raw_tables(spark, data_dir, SPECS, profiling.offset_profile)


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range, mean, approximate median, and negative and zero counts of each amount column."""
    return _profile_raw_tables(
        spark, data_dir, TABLES_WITH_AMOUNTS, profiling.amount_profile
    )


def tail_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount column's approximate 99.9th percentile and count the values above it."""
    return _profile_raw_tables(
        spark, data_dir, TABLES_WITH_AMOUNTS, profiling.tail_outliers
    )


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the non-null count, range and mean of the 13 columns derived during cleaning."""
    portfolio = Portfolio(spark, data_dir)

    def summarize_derived_columns(table: str) -> DataFrame:
        spec = SPECS[table]
        return profiling.feature_summary(
            portfolio.cleaned(table, spec.derived_from).rows, spec.derived
        )

    return union_table_reports(spark, TABLES_WITH_DERIVED, summarize_derived_columns)


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of distinct history rows per join key (customer or bureau credit)."""

    def compute_cardinality(raw_df: DataFrame) -> DataFrame:
        return profiling.key_cardinality(
            dedup_rows(raw_df),
            CUSTOMER_KEY if CUSTOMER_KEY in raw_df.columns else BUREAU_KEY,
        )

    return _profile_raw_tables(spark, data_dir, HISTORY_TABLES, compute_cardinality)


def history_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each history table, count rows with no matching applicant and applicants with no history."""
    portfolio = Portfolio(spark, data_dir)
    applicants_df = profiling.distinct_applicants(portfolio.raw(APPLICATION.name))

    def compute_coverage(raw_df: DataFrame) -> DataFrame:
        if CUSTOMER_KEY in raw_df.columns:
            return profiling.history_coverage(dedup_rows(raw_df), applicants_df)
        return profiling.credit_history_coverage(
            dedup_rows(raw_df), portfolio.raw("bureau"), applicants_df
        )

    return _profile_raw_tables(spark, data_dir, HISTORY_TABLES, compute_coverage)


def _profile_raw_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    profile: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    portfolio = Portfolio(spark, data_dir)
    return union_table_reports(
        spark, tables, lambda table: profile(portfolio.raw(table))
    )
