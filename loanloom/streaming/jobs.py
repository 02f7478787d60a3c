"""Streaming jobs. Each returns its output table after the query terminates.

When restarted with the same warehouse, a job resumes from its checkpoint with exactly-once semantics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.ml.experiment import fit_on_all_rows
from loanloom.ml.registry import ModelRegistry
from loanloom.ml.scoring import SCORE_COLUMNS
from loanloom.names import CUSTOMER_KEY, EVENT_KEY
from loanloom.operators.risk import FLAG_SUMMARIES
from loanloom.plans.feature_store import HISTORY, FeatureStore, ensure_scoring_inputs
from loanloom.plans.portfolio import Portfolio
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import FEED, FEED_COLUMNS, INSTALLMENTS_PAYMENTS
from loanloom.streaming import transforms
from loanloom.streaming.plumbing import (
    TriggerConfig,
    append_enriched,
    append_to_table,
    read_stream,
    upsert_into_table,
)


def stream_ingest_applications(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Ingest the application feed into a bronze table, deduplicated but otherwise unmodified."""
    warehouse = warehouse or Warehouse.scratch(spark)
    messages = transforms.deduplicate_messages(_read_feed_stream(spark, data_dir, pace))
    return append_to_table(messages, warehouse.bronze, FEED, pace)


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain running daily totals of incoming applications and requested credit per income segment."""
    warehouse = warehouse or Warehouse.scratch(spark)
    totals = transforms.aggregate_daily_intake(_read_feed_stream(spark, data_dir, pace))
    key_columns = ["submitted_day", "income_segment"]
    return upsert_into_table(
        totals, warehouse.serving, "daily_intake", key_columns, pace
    )


def stream_installments_summary(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert each customer's repayment metrics as payments arrive."""
    warehouse = warehouse or Warehouse.scratch(spark)
    spec = INSTALLMENTS_PAYMENTS
    payments = read_stream(
        spark, Portfolio(spark, data_dir).path(spec.name), spec.columns, pace
    )
    metrics = transforms.compute_repayment_metrics(payments)
    return upsert_into_table(
        metrics, warehouse.serving, "repayment_measures", [CUSTOMER_KEY], pace
    )


def stream_risk_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Emit an alert for each application from a customer whose credit history sets a risk flag.

    Flags are computed from the warehouse's history table, which is re-read for each micro-batch.
    Falls back to the raw tables if the history table does not exist at startup.
    """
    serving = (warehouse or Warehouse.scratch(spark)).serving
    fallback_df = (
        None
        if serving.has_table(HISTORY)
        else Portfolio(spark, data_dir).history(FLAG_SUMMARIES)
    )

    def build_batch_alerts(batch_df: DataFrame) -> DataFrame:
        return transforms.build_risk_alerts(
            batch_df,
            serving.read_table(HISTORY) if fallback_df is None else fallback_df,
        )

    messages = transforms.deduplicate_messages(
        _read_feed_stream(spark, data_dir, pace), CUSTOMER_KEY
    )
    return append_enriched(messages, build_batch_alerts, serving, "risk_alerts", pace)


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Score each incoming application with the active model from the registry.

    If the warehouse has no model, a logistic regression is first fitted on all raw applications. History
    is re-read for each micro-batch. The model is loaded once, so restart the stream after a promotion.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    ensure_scoring_inputs(Portfolio(spark, data_dir), warehouse, fit_on_all_rows)
    scorer = ModelRegistry(warehouse).load()

    def score_batch(batch_df: DataFrame) -> DataFrame:
        features = FeatureStore.load(warehouse).features_of(
            batch_df, EVENT_KEY, CUSTOMER_KEY
        )
        return scorer.score(features).select(EVENT_KEY, CUSTOMER_KEY, *SCORE_COLUMNS)

    messages = transforms.deduplicate_messages(_read_feed_stream(spark, data_dir, pace))
    return append_enriched(
        messages, score_batch, warehouse.serving, "application_scores", pace
    )


def _read_feed_stream(
    spark: SparkSession, data_dir: str, pace: TriggerConfig
) -> DataFrame:
    return read_stream(spark, Portfolio(spark, data_dir).path(FEED), FEED_COLUMNS, pace)
