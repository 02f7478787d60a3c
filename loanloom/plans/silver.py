"""The silver layer: cleaned tables, history summaries and the customer profile.

`build_silver` builds and validates the whole layer. The single-table jobs each rebuild one table
from the raw tables, overwrite it and return the stored result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.names import CUSTOMER_KEY, LABEL_COL, LOAN_KEY
from loanloom.operators import history, profiling, quality
from loanloom.operators.cleaning import dedup_rows
from loanloom.operators.frames import (
    conform_to_schema,
    pack_numeric_columns,
    pad,
    union_table_reports,
    preview,
    create_local_df,
    union_with_label,
)
from loanloom.operators.history import HISTORY_MEASURES, SUMMARIES
from loanloom.operators.imputation import ImputationModel
from loanloom.operators.skew import HotKeys
from loanloom.operators.table_cleaning import clean_table, standardize_source
from loanloom.plans import audit
from loanloom.plans.checks import expected_columns
from loanloom.plans.feature_store import FeatureStore
from loanloom.plans.portfolio import Portfolio
from loanloom.runtime import (
    frees_scratch,
    app_scoped_scratch_path,
    map_concurrently,
    run_concurrently,
    scratch_scope,
)
from loanloom.sources.publish import publish_table
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import APPLICATION, SPECS

PROFILE = "customer_profile"
TABLES = (*(f"silver_{table}" for table in SPECS), *SUMMARIES, PROFILE)

# Preview measures that are plain row counts, mapped to their source tables.
PREVIEW_COUNTS = {
    "credit_card_record_count": "credit_card_balance",
    "installment_record_count": "installments_payments",
    "pos_record_count": "pos_cash_balance",
    "previous_application_count": "previous_application",
}
PREVIEW_MEASURES = ("bureau_account_count", "bureau_total_debt", *PREVIEW_COUNTS)


class _CleaningResult(NamedTuple):
    """A table's fitted imputation model and its missing-value check, run before invalid values are set to null."""

    imputation: ImputationModel
    missing_values: DataFrame


def build_silver(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Build the silver layer, using the raw tables in `data_dir` as the bronze layer."""
    bronze = map_concurrently(spark, Portfolio(spark, data_dir).raw, SPECS)
    return store_silver(bronze, warehouse or Warehouse.scratch(spark), replace_schema)


def store_silver(
    bronze: Mapping[str, DataFrame], warehouse: Warehouse, replace_schema: bool = False
) -> DataFrame:
    """Overwrite the seven cleaned tables, the six summaries and the profile, then run quality checks.

    The columns retained in a cleaned table depend on the data, so its schema may change. The summaries
    and the profile have downstream consumers, so changing their schemas requires `replace_schema`.
    Returns the row, column and customer counts of each stored table. The `silver_tables` audit
    report also lists their column names.
    """
    spark, silver = warehouse.spark, warehouse.silver

    def clean_and_write(table: str) -> _CleaningResult:
        raw_df = standardize_source(bronze[table], SPECS[table])
        with scratch_scope(spark):
            cleaned = clean_table(
                raw_df, SPECS[table], for_later_rows=table == APPLICATION.name
            )
            _, missing_values = run_concurrently(
                spark,
                lambda: silver.overwrite_table(f"silver_{table}", cleaned.rows),
                lambda: quality.check_missing_values(cleaned.filled),
            )
        return _CleaningResult(cleaned.imputation, missing_values)

    cleaning_results = map_concurrently(spark, clean_and_write, SPECS)
    with scratch_scope(spark):
        run_concurrently(
            spark,
            lambda: _check_cleaning(warehouse, bronze, cleaning_results),
            lambda: _store_profile(
                warehouse, cleaning_results[APPLICATION.name].imputation, replace_schema
            ),
        )
    read_table = silver.read_table
    reports = audit.record(
        warehouse,
        silver_tables=lambda: union_table_reports(
            spark, TABLES, lambda name: profiling.table_shape(read_table(name))
        ),
        check_summary_keys=lambda: union_table_reports(
            spark,
            SUMMARIES,
            lambda name: quality.check_unique_key(read_table(name), CUSTOMER_KEY),
        ),
        check_utilization=lambda: quality.check_utilization(read_table("card_summary")),
        check_join_grain=lambda: quality.check_join_grain(
            read_table(PROFILE), read_table("silver_application")
        ),
    )
    return reports["silver_tables"].drop("column_names")


def _store_profile(
    warehouse: Warehouse, imputation: ImputationModel, replace_schema: bool
) -> None:
    """Build and write the summaries, the feature store and the profile from the stored cleaned tables."""
    silver = warehouse.silver

    def read_conformed(table: str) -> DataFrame:
        return conform_to_schema(
            silver.read_table(f"silver_{table}"), SPECS[table].cleaned_columns
        )

    def write_summary(name: str) -> DataFrame:
        summary = SUMMARIES[name]
        return silver.overwrite_table(
            name, summary.roll_up(*map(read_conformed, summary.reads)), replace_schema
        )

    summaries = map_concurrently(warehouse.spark, write_summary, SUMMARIES)
    store = FeatureStore.save(
        warehouse, imputation, history.customer_history(summaries.values())
    )
    applications_df = silver.read_table("silver_application")
    profile_df = history.customer_profile(
        applications_df, store.history, HotKeys.of(applications_df, CUSTOMER_KEY)
    )
    silver.overwrite_table(PROFILE, profile_df, replace_schema)


def _check_cleaning(
    warehouse: Warehouse,
    bronze: Mapping[str, DataFrame],
    cleaning_results: Mapping[str, _CleaningResult],
) -> None:
    """Record the cleaning audit reports and data quality checks for each table."""

    def build_reports(table: str) -> dict[str, DataFrame]:
        stored_df = warehouse.silver.read_table(f"silver_{table}")
        spec = SPECS[table]
        return {
            "check_source_types": quality.check_source_types(
                bronze[table], spec.columns
            ),
            "dedup_audit": quality.dedup_audit(bronze[table], stored_df),
            "fill_values": cleaning_results[table].imputation.report(warehouse.spark),
            "check_missing_values": cleaning_results[table].missing_values,
            "check_schema": expected_columns(stored_df, spec),
            **quality.check_values(stored_df, spec.amount_rules),
        }

    reports_by_table = map_concurrently(warehouse.spark, build_reports, SPECS)

    def union_reports(name: str) -> DataFrame:
        return union_with_label(
            {table: reports[name] for table, reports in reports_by_table.items()},
            "table_name",
        )

    audit.record(
        warehouse,
        **{
            name: partial(union_reports, name)
            for name in reports_by_table[APPLICATION.name]
        },
    )


def silver_application(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean current applications and derive age, job tenure and income ratios."""
    return _replace_cleaned(spark, data_dir, warehouse, "application")


def silver_bureau(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean credit bureau accounts, set invalid amounts to null, and derive debt and overdue ratios."""
    return _replace_cleaned(spark, data_dir, warehouse, "bureau")


def silver_bureau_balance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean monthly bureau account statuses, including those with no match in `bureau`."""
    return _replace_cleaned(spark, data_dir, warehouse, "bureau_balance")


def silver_previous_application(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean previous applications and derive the ratios of offered credit to requested amount and goods price."""
    return _replace_cleaned(spark, data_dir, warehouse, "previous_application")


def silver_pos_cash_balance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean monthly point-of-sale (POS) and cash loan balances and derive the number of elapsed installments."""
    return _replace_cleaned(spark, data_dir, warehouse, "pos_cash_balance")


def silver_credit_card_balance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean monthly card balances, set negative drawings to null, and derive utilization and payment ratios."""
    return _replace_cleaned(spark, data_dir, warehouse, "credit_card_balance")


def silver_installments_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Clean installment payments and derive the difference and ratio between the amounts paid and due."""
    return _replace_cleaned(spark, data_dir, warehouse, "installments_payments")


def bureau_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Aggregate bureau accounts into credit, debt and overdue amounts per customer."""
    return _replace_summary(
        spark, data_dir, warehouse, "bureau_summary", replace_schema
    )


def bureau_balance_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Count monthly status records and distinct accounts, months and statuses per customer."""
    return _replace_summary(
        spark, data_dir, warehouse, "bureau_balance_summary", replace_schema
    )


def card_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Aggregate monthly card records into balances, limits, utilization and payments per customer."""
    return _replace_summary(spark, data_dir, warehouse, "card_summary", replace_schema)


def installments_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Aggregate payments into amounts due, amounts paid and their differences per customer."""
    return _replace_summary(
        spark, data_dir, warehouse, "installments_summary", replace_schema
    )


def pos_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Aggregate monthly POS and cash loan records into loan terms and days past due per customer."""
    return _replace_summary(spark, data_dir, warehouse, "pos_summary", replace_schema)


def previous_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Aggregate previous applications into requested and offered credit per customer."""
    return _replace_summary(
        spark, data_dir, warehouse, "previous_summary", replace_schema
    )


@frees_scratch
def customer_profile(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    replace_schema: bool = False,
) -> DataFrame:
    """Join each cleaned application to its customer's 41 history measures and check the join grain.

    The measures are stored as columns and returned as the array `history_measures`. Changing the
    stored schema requires `replace_schema`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    portfolio = Portfolio(spark, data_dir)
    cleaned, history_df = run_concurrently(
        spark, lambda: portfolio.cleaned(APPLICATION.name), portfolio.history
    )
    profile_df = history.customer_profile(
        cleaned.rows, history_df, HotKeys.of(cleaned.rows, CUSTOMER_KEY)
    )
    stored_df = warehouse.silver.overwrite_table(PROFILE, profile_df, replace_schema)
    audit.record(
        warehouse,
        check_join_grain=lambda: quality.check_join_grain(stored_df, cleaned.rows),
    )
    return pack_numeric_columns(
        conform_profile(stored_df), HISTORY_MEASURES, "history_measures"
    )


@frees_scratch
def publish_customer_profile(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Publish the customer profile to an external store, overwriting the previous copy, and read it back.

    Writes to a scratch directory if neither a destination nor options are given. All profile columns are
    published, but only the guaranteed ones are returned, with the measures in the array `history_measures`.
    """
    if destination is None and not options:
        destination = app_scoped_scratch_path(spark, "published")
    published_df = publish_table(
        Portfolio(spark, data_dir).profile(), destination, table_format, options
    )
    return pack_numeric_columns(
        conform_profile(published_df), HISTORY_MEASURES, "history_measures"
    )


def profile_preview(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first `n` profile rows ordered by customer, with the label and the main history measures.

    Customers are selected first, so their IDs can be pushed down to the scans for the row counts.
    `bureau` still needs a full scan, because missing debt is imputed with the median.
    """
    portfolio = Portfolio(spark, data_dir)
    sort_cols = (CUSTOMER_KEY, LABEL_COL)
    first_rows, bureau_df = run_concurrently(
        spark,
        lambda: preview(
            portfolio.applications([LABEL_COL]), sort_cols, n, sort_cols
        ).collect(),
        lambda: portfolio.cleaned("bureau", ["amt_credit_sum_debt"]).conformed,
    )
    customer_filter = F.col(CUSTOMER_KEY).isin(
        [row[CUSTOMER_KEY] for row in first_rows]
    )
    summaries = [history.bureau_summary(bureau_df.filter(customer_filter))]
    for measure, table in PREVIEW_COUNTS.items():
        deduped_df = dedup_rows(portfolio.raw(table).filter(customer_filter))
        summaries.append(
            deduped_df.groupBy(CUSTOMER_KEY).agg(F.count(LOAN_KEY).alias(measure))
        )
    applications_df = create_local_df(
        spark, first_rows, f"{CUSTOMER_KEY} bigint, {LABEL_COL} int"
    )
    profile_df = history.customer_profile(
        applications_df, history.customer_history(summaries)
    )
    return preview(profile_df, sort_cols, n, (*sort_cols, *PREVIEW_MEASURES))


def conform_profile(profile_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Conform a stored profile to its fixed schema, adding columns dropped during cleaning as nulls."""
    columns = APPLICATION.cleaned_columns
    return pad(profile_df, columns).select(*columns, *HISTORY_MEASURES, *extra_cols)


@frees_scratch
def _replace_cleaned(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, table: str
) -> DataFrame:
    silver = (warehouse or Warehouse.scratch(spark)).silver
    stored_df = silver.overwrite_table(
        f"silver_{table}", Portfolio(spark, data_dir).cleaned(table).rows
    )
    return conform_to_schema(stored_df, SPECS[table].cleaned_columns)


@frees_scratch
def _replace_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    name: str,
    replace_schema: bool,
) -> DataFrame:
    silver = (warehouse or Warehouse.scratch(spark)).silver
    return silver.overwrite_table(
        name, Portfolio(spark, data_dir).summary(name), replace_schema
    )
