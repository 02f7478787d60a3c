"""Merge incremental credit bureau extracts into the stored history between full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.names import BUREAU_KEY, CUSTOMER_KEY
from loanloom.operators import csv_extracts, history, risk
from loanloom.operators.cleaning import dedup_rows
from loanloom.operators.frames import conform_to_schema, prefilter_for_join, pad
from loanloom.operators.table_cleaning import clean_table
from loanloom.plans.bronze import EXTRACT_COLUMNS, extract_lines
from loanloom.plans.portfolio import Portfolio
from loanloom.runtime import frees_scratch, materialize, scratch_scope
from loanloom.sources.files import fingerprint
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import BUREAU

HISTORY = "bureau_history"
QUARANTINE = "bureau_lines_set_aside"
SUMMARY = "bureau_summary"
DELIVERED_SUMMARY = "delivered_bureau_summary"

# Hash of each row added by an extract; null for rows from the full load.
_ADDITION = "addition"
_LINE_KEY = ["file_id", "line_no"]
_TOTALS = (
    "bureau_account_count",
    "bureau_total_credit",
    "bureau_total_debt",
    "bureau_total_overdue",
)
_FLAGS = ("overdue_flag", "high_debt_flag")


@frees_scratch
def refresh_bureau_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge bureau extracts into the stored history and return each customer's flags before and after.

    Recomputes and overwrites `silver_bureau` and `bureau_summary`, because new rows can shift an imputation
    median and affect even customers with no `added_rows`. The `*_before` flags reflect the full load
    alone. The result does not depend on file batching, arrival order or duplicate delivery.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    portfolio = Portfolio(spark, data_dir)
    history_table = open_history(portfolio, warehouse)
    merge_extracts(history_table, extract_lines(portfolio), warehouse)

    merged_df = history_table.read()
    cleaned_df = warehouse.silver.overwrite_table(
        "silver_bureau", clean_table(merged_df.drop(_ADDITION), BUREAU).rows
    )
    summary_df = history.bureau_summary(
        conform_to_schema(cleaned_df, BUREAU.cleaned_columns)
    )
    after_df = _with_bureau_flags(
        warehouse.silver.overwrite_table(SUMMARY, summary_df, replace_schema=False)
    )
    before_df = _with_bureau_flags(
        warehouse.serving.read_table(DELIVERED_SUMMARY)
    ).select(CUSTOMER_KEY, F.struct(*_FLAGS).alias("was"))
    added_counts_df = (
        merged_df.filter(F.isnotnull(_ADDITION)).groupBy(CUSTOMER_KEY).count()
    )
    flag_exprs = [
        expr
        for flag in _FLAGS
        for expr in (f"coalesce(was.{flag}, 0) AS {flag}_before", flag)
    ]
    joined_df = after_df.join(before_df, CUSTOMER_KEY, "left").join(
        added_counts_df, CUSTOMER_KEY, "left"
    )
    return joined_df.selectExpr(
        CUSTOMER_KEY, "coalesce(count, 0) AS added_rows", *_TOTALS, *flag_exprs
    )


def open_history(portfolio: Portfolio, warehouse: Warehouse) -> KeyedTable:
    """Open the deduplicated `bureau` history. On a new full load, rebuild it and keep extract rows the load lacks."""
    history_table = KeyedTable(warehouse.serving, HISTORY, [BUREAU_KEY, _ADDITION])
    source_fingerprint = fingerprint(portfolio.spark, [portfolio.path(BUREAU.name)])
    if history_table.origin() != source_fingerprint:
        warehouse.serving.overwrite_table(DELIVERED_SUMMARY, portfolio.summary(SUMMARY))
        history_df = pad(dedup_rows(portfolio.raw(BUREAU.name)), {_ADDITION: "string"})
        if history_table.exists():
            history_df = history_df.unionByName(
                _find_new_rows(
                    history_table.read().filter(F.isnotnull(_ADDITION)), history_df
                )
            )
        history_table.replace(history_df, origin=source_fingerprint)
    return history_table


def merge_extracts(
    history_table: KeyedTable, lines_df: DataFrame, warehouse: Warehouse
) -> None:
    """Upsert valid rows from complete extract files and quarantine invalid lines with their `verdict`.

    Idempotent: replaying a file writes nothing.
    """
    is_missing_id = (F.col("verdict") == "ok") & (
        F.isnull(BUREAU_KEY) | F.isnull(CUSTOMER_KEY)
    )
    validated_df = csv_extracts.validate_lines(lines_df, EXTRACT_COLUMNS)
    validated_df = validated_df.withColumn(
        "verdict", F.when(is_missing_id, "missing_id").otherwise(F.col("verdict"))
    )
    quarantine_table = KeyedTable(warehouse.serving, QUARANTINE, _LINE_KEY)
    with scratch_scope(warehouse.spark):
        validated_df = materialize(validated_df, "checked")
        accepted_df = validated_df.filter("verdict = 'ok'")
        rejected_df = validated_df.filter("verdict != 'ok'").select(
            *_LINE_KEY, "verdict", "line_text"
        )
        if quarantine_table.exists():
            rejected_df = rejected_df.subtract(quarantine_table.read())
        new_df = _find_new_rows(
            accepted_df,
            prefilter_for_join(history_table.read(), accepted_df, BUREAU_KEY),
        )
        for table, df in ((quarantine_table, rejected_df), (history_table, new_df)):
            if not (df := materialize(df, "new-rows")).isEmpty():
                table.upsert(df)


def _find_new_rows(rows: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the distinct `rows` with no exact match in `stored_df`, conformed to the stored schema."""
    existing_df = stored_df.drop(_ADDITION)
    new_df = conform_to_schema(rows, dict(existing_df.dtypes)).subtract(existing_df)
    return new_df.withColumn(_ADDITION, F.md5(F.to_json(F.struct("*"))))


def _with_bureau_flags(summary_df: DataFrame) -> DataFrame:
    return risk.high_debt_flag(risk.overdue_flag(summary_df))
