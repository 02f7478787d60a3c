"""Data quality checks for raw and derived tables. Failed checks are reported as rows rather than raised."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import get_offset_columns, text_columns
from loanloom.names import BUREAU_KEY, CUSTOMER_KEY, LABEL_COL, LOAN_KEY
from loanloom.operators import features, history, quality, star
from loanloom.operators.frames import union_table_reports, union_with_label
from loanloom.operators.history import SUMMARIES
from loanloom.operators.table_cleaning import clean_table, cleaned_layout
from loanloom.plans.portfolio import Portfolio
from loanloom.plans.profiles import TABLES_WITH_DERIVED, TABLES_WITH_TEXT
from loanloom.specs import CREDIT_CARD_BALANCE, SPECS, TableSpec

# Silver master tables and the key that should be unique in each.
MASTER_KEYS = {
    "silver_application": CUSTOMER_KEY,
    "silver_bureau": BUREAU_KEY,
    "silver_previous_application": LOAN_KEY,
}


def check_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each table for nulls after deduplication, after imputation and after dropping sparse columns."""
    portfolio = Portfolio(spark, data_dir)

    def check_stages(table: str) -> DataFrame:
        cleaned = portfolio.cleaned(table)
        stages = {
            "deduplicated": cleaned.distinct,
            "filled": cleaned.imputation.fill(cleaned.distinct),
            "pruned": cleaned.filled,
        }
        return union_with_label(
            {name: quality.check_missing_values(df) for name, df in stages.items()},
            "stage",
        )

    return union_table_reports(spark, SPECS, check_stages)


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that count columns are integers and derived columns exist, before and after cleaning."""
    return _check_before_and_after(
        spark, data_dir, TABLES_WITH_DERIVED, cleaned_layout, expected_columns
    )


def check_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check string columns for leading or trailing spaces and repeated whitespace, before and after cleaning."""
    return _check_before_and_after(
        spark,
        data_dir,
        TABLES_WITH_TEXT,
        lambda raw, spec: _clean_rows(raw, spec, text_columns(raw)),
        lambda df, _: quality.check_whitespace(df),
    )


def check_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether offsets hold placeholder dates or negative values, before and after cleaning."""
    return _check_before_and_after(
        spark,
        data_dir,
        SPECS,
        lambda raw, spec: _clean_rows(raw, spec, get_offset_columns(raw.columns)),
        lambda df, _: quality.check_offsets(df),
    )


def check_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check amount columns for invalid values, before and after cleaning."""
    return _check_before_and_after(
        spark,
        data_dir,
        [table for table, spec in SPECS.items() if spec.amount_rules],
        lambda raw, spec: _clean_rows(raw, spec, list(spec.amount_rules)),
        lambda df, spec: quality.check_amounts(df, spec.amount_rules),
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each summary has one row per customer and each master table has one row per key."""
    portfolio = Portfolio(spark, data_dir)

    def check_table(name: str) -> DataFrame:
        if name in SUMMARIES:
            return quality.check_unique_key(portfolio.summary(name), CUSTOMER_KEY)
        keys_df = portfolio.cleaned(name.removeprefix("silver_"), columns=()).rows
        return quality.check_unique_key(keys_df, MASTER_KEYS[name])

    return union_table_reports(spark, [*SUMMARIES, *MASTER_KEYS], check_table)


def check_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check card customers for null utilization, with and without a fallback of 0 for months with no limit."""
    spec = CREDIT_CARD_BALANCE
    card_df = Portfolio(spark, data_dir).cleaned(spec.name, spec.derived_from).conformed
    variants = {
        "zero": card_df,
        "none": features.card_utilization(card_df, default=None),
    }
    checks = {
        name: quality.check_utilization(history.card_summary(df))
        for name, df in variants.items()
    }
    return union_with_label(checks, "fallback")


def check_join_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the history join preserves the application row count and yields one row per customer."""
    applications, measures = Portfolio(spark, data_dir).applications_and_history(
        columns=()
    )
    return quality.check_join_grain(
        history.customer_profile(applications, measures), applications
    )


def check_gold_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the customer dimension, fact table and feature table have one row per customer."""
    inputs = Portfolio(spark, data_dir).feature_inputs()
    weighted_fact_df = star.fact_side(inputs.fact, inputs.customers, inputs.hot)
    return gold_grain(inputs.customers, inputs.fact, weighted_fact_df, star.COPIES_COL)


def expected_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Check that a table's count columns are integers and its derived columns exist."""
    type_checks_df = quality.check_types(df, dict.fromkeys(spec.counts, "int"))
    return type_checks_df.unionByName(quality.check_columns(df, spec.derived))


def gold_grain(
    customers: DataFrame,
    fact: DataFrame,
    feature_table: DataFrame,
    weight: str | None = None,
) -> DataFrame:
    """Check that the three gold tables have one row per customer and the feature table has no null labels."""
    checks = {
        "dim_customer": quality.check_gold_grain(customers),
        "risk_fact": quality.check_gold_grain(fact),
        "ml_features": quality.check_gold_grain(feature_table, LABEL_COL, weight),
    }
    return union_with_label(checks, "table_name")


def _clean_rows(raw: DataFrame, spec: TableSpec, columns: Sequence[str]) -> DataFrame:
    return clean_table(raw, spec, columns).rows


def _check_before_and_after(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    clean: Callable[[DataFrame, TableSpec], DataFrame],
    check: Callable[[DataFrame, TableSpec], DataFrame],
) -> DataFrame:
    portfolio = Portfolio(spark, data_dir)

    def check_stages(table: str) -> DataFrame:
        raw, spec = portfolio.raw(table), SPECS[table]
        return union_with_label(
            {"raw": check(raw, spec), "silver": check(clean(raw, spec), spec)}, "stage"
        )

    report_df = union_table_reports(spark, tables, check_stages)
    return report_df.select("stage", *report_df.drop("stage").columns)
