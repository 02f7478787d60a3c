"""Full refresh from a data delivery whose schema may differ from the previous one."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import get_numeric_columns
from loanloom.operators.frames import aggregate_columns, union_with_label
from loanloom.operators.history import SUMMARIES
from loanloom.plans import audit, gold, silver
from loanloom.runtime import run_concurrently
from loanloom.sources.warehouse import Warehouse


def load_delivery(
    raw_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    replace_schema: bool = False,
) -> None:
    """Rebuild the silver layer, the published profile and the gold layer from the seven raw tables.

    Imputation values and dropped columns are recomputed, so the result matches a load into an empty warehouse.
    Each existing table stays readable until its replacement is fully written. Schema changes to the summaries
    or the profile are rejected unless `replace_schema` is set.
    """
    silver.store_silver(raw_tables, warehouse, replace_schema)
    profile = warehouse.silver.read_table(silver.PROFILE)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.published.overwrite_table(silver.PROFILE, profile),
        lambda: gold.store_gold(profile, warehouse),
    )


def reload_delivery(
    raw_tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Reload a populated warehouse, allowing schema changes, and report how each column changed.

    Returns one row per old or new column of the summaries, profile, published profile and fact table, with
    its non-null counts before and after (null when the column is absent) and, if numeric, its new mean.
    """
    audit_tables = audit.record(
        warehouse, columns_before_reload=lambda: _profile_stored_columns(warehouse)
    )
    load_delivery(raw_tables, warehouse, replace_schema=True)
    keys = ["table_name", "column_name"]
    before_df = (
        audit_tables["columns_before_reload"].drop("mean").toDF(*keys, "values_before")
    )
    diff_df = before_df.join(
        _profile_stored_columns(warehouse).toDF(*keys, "values_after", "mean_after"),
        keys,
        "full",
    )
    return audit.record(warehouse, column_changes=lambda: diff_df)["column_changes"]


def _profile_stored_columns(warehouse: Warehouse) -> DataFrame:
    tables = {
        name: warehouse.silver.read_table(name) for name in (*SUMMARIES, silver.PROFILE)
    }
    tables["published_profile"] = warehouse.published.read_table(silver.PROFILE)
    tables[gold.FACT] = warehouse.gold.read_table(gold.FACT)
    return union_with_label(
        {name: _column_counts_and_means(df) for name, df in tables.items()},
        "table_name",
    )


def _column_counts_and_means(df: DataFrame) -> DataFrame:
    numeric_columns = get_numeric_columns(df)

    def build_aggs(name: str, col: Column) -> list[Column]:
        return [
            F.count(col),
            F.avg(col if name in numeric_columns else F.lit(None)).cast("double"),
        ]

    return aggregate_columns(df, df.columns, "values bigint, mean double", build_aggs)
