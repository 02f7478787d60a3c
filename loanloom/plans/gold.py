"""The gold layer: three dimensions, the risk fact table, three marts and the feature table.

`build_gold` builds and checks the whole layer. Every other job rebuilds a single table
from the raw tables and returns the stored result.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import column, get_numeric_columns
from loanloom.names import CUSTOMER_KEY, LABEL_COL, RISK_FLAGS, SEGMENTS
from loanloom.operators import marts, profiling, risk, star
from loanloom.operators.frames import (
    pack_numeric_columns,
    pad,
    sort_report,
    split_by_keys,
)
from loanloom.operators.skew import HotKeys
from loanloom.plans import audit
from loanloom.plans.checks import gold_grain
from loanloom.plans.portfolio import Portfolio, build_fact_table
from loanloom.plans.silver import PROFILE, conform_profile
from loanloom.runtime import frees_scratch, materialize, run_concurrently, scratch_scope
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import APPLICATION

log = logging.getLogger(__name__)

FACT = "risk_fact"
FEATURES = "ml_features"
TABLES = (
    "dim_customer",
    "dim_contract_type",
    "dim_customer_segment",
    FACT,
    "application_metrics",
    "segment_risk",
    "contract_type_risk",
    FEATURES,
)

# Columns the fact table adds to the customer profile.
FACT_DERIVED_COLUMNS = (*SEGMENTS.values(), *risk.EXPOSURE_MEASURES, *RISK_FLAGS)


@frees_scratch
def build_gold(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    obsolete: Iterable[str] = (),
) -> DataFrame:
    """Build the gold layer from the customer profile of the raw tables in `data_dir`."""
    profile = materialize(Portfolio(spark, data_dir).profile(), "profile")
    return store_gold(profile, warehouse or Warehouse.scratch(spark), obsolete)


def store_gold(
    profile: DataFrame, warehouse: Warehouse, obsolete: Iterable[str] = ()
) -> DataFrame:
    """Drop the `obsolete` tables, overwrite the eight gold tables, and check their grain.

    The fact table includes every profile column. It is computed once; the marts and the feature table read it
    from storage. Returns the row counts of the profile and each stored table.
    """
    gold = warehouse.gold
    gold.drop_tables(obsolete)
    with scratch_scope(warehouse.spark):
        tables = _store_tables(profile, warehouse)
    customers = tables["dim_customer"]
    fact = tables[FACT]
    log.info("Gold tables: %s", gold.list_tables())
    reports = audit.record(
        warehouse,
        gold_tables=lambda: profiling.row_counts({PROFILE: profile, **tables}),
        check_gold_grain=lambda: gold_grain(customers, fact, tables[FEATURES]),
        target_distribution=lambda: marts.target_distribution(tables[FEATURES]),
        risk_flag_summary=lambda: marts.risk_flag_summary(fact),
    )
    return reports["gold_tables"]


def _store_tables(profile: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the gold tables. Only duplicate customer keys are joined; other rows already hold their dimensions."""
    gold = warehouse.gold
    padded_df = pad(profile, APPLICATION.cleaned_columns)
    dimensions = {
        "dim_customer": star.dim_customer(padded_df),
        "dim_contract_type": star.dim_contract_type(padded_df),
        "dim_customer_segment": star.dim_customer_segment(padded_df),
    }
    tables, dup_keys, hot_keys = run_concurrently(
        warehouse.spark,
        lambda: gold.overwrite_tables(dimensions),
        lambda: materialize(
            profile.groupBy(CUSTOMER_KEY).count().filter("count > 1").drop("count"),
            "repeated",
        ),
        lambda: HotKeys.of(profile, CUSTOMER_KEY),
    )
    dup_key_df, unique_key_df = split_by_keys(padded_df, dup_keys)
    joined_df = star.join_segments(
        dup_key_df, split_by_keys(tables["dim_customer_segment"], dup_keys)[0], hot_keys
    )
    fact = star.with_risk(risk.with_segments(unique_key_df).unionByName(joined_df))
    tables[FACT] = gold.overwrite_table(
        FACT, fact.select(*map(column, profile.columns), *FACT_DERIVED_COLUMNS)
    )

    fact = pad(tables[FACT], APPLICATION.cleaned_columns)
    dup_key_df, unique_key_df = split_by_keys(fact, dup_keys)
    joined_features_df = star.ml_features(
        dup_key_df, split_by_keys(tables["dim_customer"], dup_keys)[0], hot_keys
    )
    return tables | gold.overwrite_tables(
        {
            "application_metrics": marts.application_metrics(fact),
            "segment_risk": marts.segment_risk(fact),
            "contract_type_risk": marts.contract_type_risk(fact),
            FEATURES: unique_key_df.select(joined_features_df.columns).union(
                joined_features_df
            ),
        }
    )


@frees_scratch
def dim_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customer dimension: household, employment, housing and region attributes."""
    applications = Portfolio(spark, data_dir).applications(star.DIMENSION_INPUTS)
    return _replace(warehouse, "dim_customer", star.dim_customer(applications))


@frees_scratch
def dim_contract_type(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the contract type (loan product) dimension."""
    applications = Portfolio(spark, data_dir).applications(["name_contract_type"])
    return _replace(
        warehouse, "dim_contract_type", star.dim_contract_type(applications)
    )


@frees_scratch
def dim_customer_segment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Assign each customer an income, an age and a credit exposure segment."""
    applications = Portfolio(spark, data_dir).applications(risk.SEGMENT_INPUTS)
    return _replace(
        warehouse, "dim_customer_segment", star.dim_customer_segment(applications)
    )


@frees_scratch
def risk_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table: the customer profile with segments, exposure measures and risk flags.

    Every profile column is stored. The returned DataFrame is conformed to a stable schema, with the numeric
    profile columns packed into the `profile_numbers` array.
    """
    portfolio = Portfolio(spark, data_dir)
    cleaned, measures = run_concurrently(
        spark, lambda: portfolio.cleaned(APPLICATION.name), portfolio.history
    )
    fact = build_fact_table(pad(cleaned.rows, APPLICATION.cleaned_columns), measures)
    missing_columns = set(APPLICATION.cleaned_columns).difference(cleaned.rows.columns)
    conformed_df = conform_profile(
        _replace(warehouse, FACT, fact.drop(*missing_columns)), *FACT_DERIVED_COLUMNS
    )
    numeric_columns = get_numeric_columns(
        conformed_df.drop(CUSTOMER_KEY, LABEL_COL, *risk.EXPOSURE_MEASURES, *RISK_FLAGS)
    )
    return pack_numeric_columns(conformed_df, numeric_columns, "profile_numbers")


@frees_scratch
def application_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build a one-row summary of the portfolio's application count, default rate, credit and income."""
    fact = Portfolio(spark, data_dir).fact_rows()
    return _replace(warehouse, "application_metrics", marts.application_metrics(fact))


@frees_scratch
def segment_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of default risk by income, age and credit exposure segment."""
    fact = Portfolio(spark, data_dir).fact_rows()
    mart_df = _replace(warehouse, "segment_risk", marts.segment_risk(fact))
    return sort_report(mart_df, "segment_type", "segment")


@frees_scratch
def contract_type_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of default risk and average credit by contract type."""
    fact = Portfolio(spark, data_dir).fact_rows(["name_contract_type"])
    mart_df = _replace(warehouse, "contract_type_risk", marts.contract_type_risk(fact))
    return sort_report(mart_df, "contract_type")


@frees_scratch
def ml_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the feature table: the customer ID, 77 features and the label.

    The 64 numeric features are stored as columns and returned as the `numeric_features` array.
    """
    features = _replace(warehouse, FEATURES, Portfolio(spark, data_dir).features())
    return pack_numeric_columns(features, star.NUMERIC_FEATURES, "numeric_features")


def _replace(warehouse: Warehouse | None, name: str, df: DataFrame) -> DataFrame:
    return (warehouse or Warehouse.scratch(df.sparkSession)).gold.overwrite_table(
        name, df
    )
