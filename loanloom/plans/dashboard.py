"""Datasets for the risk dashboard.

`store_dashboard` refreshes all datasets from a populated warehouse. Every other job computes a single
dataset from the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.ml import evaluation
from loanloom.ml.registry import ModelRegistry
from loanloom.names import CUSTOMER_KEY, LABEL_COL
from loanloom.operators import marts, profiling, risk, star
from loanloom.operators.frames import pad, sort_report
from loanloom.plans.gold import FACT, FEATURES
from loanloom.plans.modelling import PREDICTIONS
from loanloom.plans.portfolio import Portfolio
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import APPLICATION


def store_dashboard(warehouse: Warehouse) -> DataFrame:
    """Overwrite the dashboard tables and return their row counts.

    Reads only the stored gold and model layers. The remaining dashboard tiles read tables from those
    layers directly: `segment_risk`, `contract_type_risk` and `feature_importance`.
    """
    fact = pad(warehouse.gold.read_table(FACT), APPLICATION.cleaned_columns)
    predictions = warehouse.model.read_table(PREDICTIONS)
    scorer = ModelRegistry(warehouse).load()
    test_split_df = scorer.split.filter("split_name = 'test'")
    test_features_df = warehouse.gold.read_table(FEATURES).join(
        test_split_df, CUSTOMER_KEY, "semi"
    )
    datasets = {
        "portfolio_kpis": marts.portfolio_kpis(fact),
        "exposure_by_segments": marts.exposure_by_segments(fact),
        "risk_flag_summary": marts.risk_flag_summary(fact),
        "risk_flag_patterns": marts.risk_flag_patterns(fact),
        "attribute_risk": marts.attribute_risk(
            fact, warehouse.gold.read_table("dim_customer")
        ),
        "prediction_summary": marts.prediction_summary(predictions),
        "cutoff_table": evaluation.cutoff_table(
            predictions.withColumnRenamed("actual_target", LABEL_COL)
        ),
        "high_risk_applications": marts.high_risk_applications(predictions, fact),
        "predicted_risk_by_segment": marts.predicted_risk_by_segment(
            scorer.score(test_features_df)
        ),
    }
    return profiling.row_counts(warehouse.dashboard.overwrite_tables(datasets))


def portfolio_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute portfolio KPIs: customer and application counts, default rate, and credit and debt exposure."""
    return marts.portfolio_kpis(_load_exposure_totals(spark, data_dir))


def exposure_by_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute default rate and exposure for every combination of segment filters, including subtotals."""
    return marts.exposure_by_segments(_load_exposure_totals(spark, data_dir))


def risk_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers with each of the four risk flags set."""
    return marts.risk_flag_summary(_load_risk_flags(spark, data_dir))


def risk_flag_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate for each observed combination of risk flags."""
    return marts.risk_flag_patterns(
        risk.exposure_totals(_load_risk_flags(spark, data_dir))
    )


def attribute_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default rate per customer attribute value and its lift over the portfolio rate."""
    inputs = Portfolio(spark, data_dir).form_inputs()
    return marts.attribute_risk(inputs.fact, inputs.customers)


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of defaulted and repaid applications in the feature table."""
    inputs = Portfolio(spark, data_dir).form_inputs()
    weighted_fact_df = star.fact_side(inputs.fact, inputs.customers, inputs.hot)
    return sort_report(
        marts.target_distribution(weighted_fact_df, weight=star.COPIES_COL), LABEL_COL
    )


def _load_exposure_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.exposure_totals(
        Portfolio(spark, data_dir).fact_rows(summaries=["bureau_summary"])
    )


def _load_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.with_flags(
        Portfolio(spark, data_dir).fact_rows(summaries=risk.FLAG_SUMMARIES)
    )
