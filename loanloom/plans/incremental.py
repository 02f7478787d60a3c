"""Incremental batch jobs that process the application feed between full refreshes."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import get_existing_columns
from loanloom.functions.numeric import to_utc_date
from loanloom.ml import evaluation
from loanloom.ml.drift import compute_psi
from loanloom.ml.encoding import Encoding
from loanloom.ml.experiment import Experiment, fit_on_all_rows
from loanloom.ml.logistic import fit_logistic
from loanloom.ml.registry import ModelRegistry, Scorer
from loanloom.ml.split import FOLD_COL, extend_split
from loanloom.names import CUSTOMER_KEY, EVENT_KEY, LABEL_COL, PROBABILITY_COL
from loanloom.operators import marts, revisions, risk, star
from loanloom.operators.cleaning import dedup_rows
from loanloom.operators.frames import (
    prefilter_for_join,
    pack_numeric_columns,
    sort_report,
)
from loanloom.operators.imputation import fit_imputation
from loanloom.operators.table_cleaning import CleanedTable, clean_incremental_rows
from loanloom.plans import audit
from loanloom.plans.feature_store import (
    FeatureStore,
    build_feature_store,
    ensure_scoring_inputs,
)
from loanloom.plans.portfolio import Portfolio, form_inputs
from loanloom.runtime import (
    frees_scratch,
    map_concurrently,
    materialize,
    run_concurrently,
    scratch_scope,
)
from loanloom.sources.files import fingerprint
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.warehouse import Warehouse
from loanloom.specs import APPLICATION, FEED

log = logging.getLogger(__name__)

CURRENT_APPLICATIONS = "current_applications"
COHORT = "cohort_week"
IN_USE = "Model in use"
RETRAINED = "Retrained model"


def upsert_applications(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed into the stored applications, keeping each customer's latest application form.

    The table is initialized from the deduplicated raw applications. `change_kind` records whether a row was
    'inserted', 'updated' or 'kept' unchanged, and `event_id` identifies the message that changed it.
    """
    portfolio = Portfolio(spark, data_dir)
    table = open_applications(portfolio, warehouse or Warehouse.scratch(spark))
    merge_feed(table, portfolio.raw(FEED))
    return table.read().drop("submitted_ts")


def open_applications(portfolio: Portfolio, warehouse: Warehouse) -> KeyedTable:
    """Open the current applications table, initializing it from the raw applications if needed.

    When the source files change, the table is rebuilt from them and the feed's revisions are reapplied.
    """
    table = KeyedTable(warehouse.serving, CURRENT_APPLICATIONS, [CUSTOMER_KEY])
    source_fingerprint = fingerprint(
        portfolio.spark, [portfolio.path(APPLICATION.name)]
    )
    if table.origin() != source_fingerprint:
        source_df = dedup_rows(portfolio.raw(APPLICATION.name))
        revisions_df = (
            revisions.reapply_feed_revisions(table.read(), source_df)
            if table.exists()
            else revisions.to_initial_revisions(source_df)
        )
        table.replace(revisions_df, origin=source_fingerprint)
    return table


def merge_feed(table: KeyedTable, messages: DataFrame) -> None:
    """Upsert a batch of feed messages. Stale or replayed messages are ignored and trigger no write."""
    with scratch_scope(messages.sparkSession):
        latest_df = materialize(revisions.get_latest_forms(messages), "latest-forms")
        existing_df = prefilter_for_join(table.read(), latest_df, CUSTOMER_KEY)
        changes_df = materialize(
            revisions.filter_newer_forms(latest_df, existing_df), "newer-forms"
        )
        if not changes_df.isEmpty():
            table.upsert(changes_df)


@frees_scratch
def refresh_segment_risk(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed into the stored applications and refresh the segment risk mart.

    One new application can shift a median and affect every customer imputed with it, so the mart is
    fully recomputed. This reads only five application columns and no history tables.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    portfolio = Portfolio(spark, data_dir)
    table = open_applications(portfolio, warehouse)

    def rebuild_mart() -> DataFrame:
        applications = materialize(
            table.read().select(CUSTOMER_KEY, LABEL_COL, *risk.SEGMENT_INPUTS), "forms"
        )
        cleaned_df = CleanedTable(
            APPLICATION, applications, fit_imputation(applications)
        ).conformed
        fact = star.join_segments(cleaned_df, star.dim_customer_segment(cleaned_df))
        return warehouse.gold.overwrite_table("segment_risk", marts.segment_risk(fact))

    if not warehouse.gold.has_table("segment_risk"):
        rebuild_mart()
    merge_feed(table, portfolio.raw(FEED))
    return sort_report(rebuild_mart(), "segment_type", "segment")


def new_application_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compute the 77 features for each feed message using the stored imputation values and history.

    If the feature store is missing, it is first built from the raw tables. The 64 numeric features are
    returned as the `numeric_features` array.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    portfolio = Portfolio(spark, data_dir)
    if not FeatureStore.exists(warehouse):
        build_feature_store(portfolio, warehouse)
    features = FeatureStore.load(warehouse).features_of(
        _read_deduplicated_feed(portfolio), EVENT_KEY, CUSTOMER_KEY
    )
    return pack_numeric_columns(features, star.NUMERIC_FEATURES, "numeric_features")


def encode_new_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode feed messages with an encoder fitted on historical applications. Unseen categories become null."""
    portfolio = Portfolio(spark, data_dir)
    feature_store, historical_inputs = build_feature_store(
        portfolio, Warehouse.scratch(spark)
    )
    encoder = Encoding.fit_sides(historical_inputs.sides())
    encoded_df = encoder.encode(
        feature_store.features_of(
            _read_deduplicated_feed(portfolio), EVENT_KEY, CUSTOMER_KEY
        )
    )
    return pack_numeric_columns(encoded_df, star.NUMERIC_FEATURES, "numeric_features")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift (PSI) between the training data and the feed for the 25 application form features."""
    portfolio = Portfolio(spark, data_dir)
    baseline = portfolio.cleaned(APPLICATION.name, for_later_rows=True)
    cleaned_feed_df = clean_incremental_rows(
        _read_deduplicated_feed(portfolio), APPLICATION, baseline.imputation
    )
    incoming_df = risk.with_segments(cleaned_feed_df)

    def compute_drift(df: DataFrame) -> DataFrame:
        numeric_columns = get_existing_columns(df, star.NUMERIC_FEATURES)
        categorical_columns = get_existing_columns(df, star.TEXT_FEATURES)
        baseline_df = materialize(
            df.select(*numeric_columns, *categorical_columns, star.COPIES_COL),
            "drift-base",
        )
        return compute_psi(
            baseline_df,
            incoming_df,
            numeric_columns,
            categorical_columns,
            base_weight=star.COPIES_COL,
        )

    fact_psi_df, customer_psi_df = map_concurrently(
        spark, compute_drift, form_inputs(baseline.conformed).sides()
    ).values()
    return fact_psi_df.unionByName(customer_psi_df)


def monitor_model_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Compare the active model's scores for new customers' first applications with outcomes, by weekly cohort.

    Covers feed customers absent from the raw applications, grouped by the Monday of the UTC week they first
    applied. Uses the latest reported outcome. All metrics after `outcome_count` cover only customers with
    an outcome. If the warehouse has no model, a logistic regression is first fitted on all raw applications.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    portfolio = Portfolio(spark, data_dir)
    new_applicants_df = revisions.get_earliest_forms(portfolio.raw(FEED)).join(
        portfolio.raw(APPLICATION.name), CUSTOMER_KEY, "anti"
    )
    with scratch_scope(spark) as persist_result:
        ensure_scoring_inputs(portfolio, warehouse, fit_on_all_rows)
        cohort_df = materialize(
            new_applicants_df.withColumn(
                COHORT, F.next_day(to_utc_date("submitted_ts") - 7, "Mon")
            ),
            "new",
        )
        features = FeatureStore.load(warehouse).features_of(
            cohort_df, COHORT, "outcome"
        )
        scored_df = (
            ModelRegistry(warehouse)
            .load()
            .score(features)
            .withColumnRenamed("outcome", LABEL_COL)
        )
        scored_df = persist_result(
            scored_df.select(
                COHORT, LABEL_COL, evaluation.PREDICTION_COL, PROBABILITY_COL
            ),
            "scored",
        )
    return sort_report(evaluation.evaluate_by_cohort(scored_df, COHORT), COHORT)


@frees_scratch
def retrain_on_new_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the feed, retrain the active model on the merged applications, and keep the better model.

    If the warehouse has no model, a logistic regression is first trained on the raw applications alone.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def train_initial_model(inputs: star.FeatureInputs) -> Scorer:
        experiment = Experiment.of_inputs(inputs)
        return experiment.scorer(fit_logistic(experiment.training))

    applications, _ = run_concurrently(
        spark,
        lambda: upsert_applications(spark, data_dir, warehouse),
        lambda: ensure_scoring_inputs(
            Portfolio(spark, data_dir), warehouse, train_initial_model
        ),
    )
    return retrain(warehouse, applications)


def retrain(warehouse: Warehouse, applications: DataFrame) -> DataFrame:
    """Retrain the active model on the labelled raw `applications` and promote the result if it performs better.

    Both models are evaluated on the same holdout customers, which neither was trained on because existing
    split assignments are preserved. Ties keep the active model. Returns one row per model with its
    version, holdout metrics and `is_kept`. The report is also written to the audit layer.
    """
    registry = ModelRegistry(warehouse)
    champion_version = registry.version_in_use()
    champion = registry.load(champion_version)
    labelled_df = applications.filter(F.isnotnull(LABEL_COL))
    split = materialize(extend_split(champion.split, labelled_df), "split")
    features = FeatureStore.load(warehouse).features_of(
        labelled_df, CUSTOMER_KEY, LABEL_COL
    )
    experiment = Experiment.prepare(features, split)
    challenger = experiment.scorer(champion.model.refit(experiment.training))

    predictions_by_model = {
        IN_USE: champion.score(experiment.features.filter(F.isnull(FOLD_COL))),
        RETRAINED: challenger.model.score(experiment.held_out),
    }
    comparison_df = evaluation.flag_best_model(
        evaluation.compare_models(predictions_by_model), "is_kept"
    )
    best_model_name = comparison_df.filter("is_kept").first().model_name
    challenger_version = registry.save(challenger, promote=best_model_name == RETRAINED)
    log.info("Saved model version %d. Kept: %s", challenger_version, best_model_name)
    version_expr = F.when(F.col("model_name") == IN_USE, champion_version).otherwise(
        challenger_version
    )
    report_df = comparison_df.select(version_expr.alias("model_version"), "*")
    return audit.record(warehouse, retraining=lambda: report_df)["retraining"]


def _read_deduplicated_feed(portfolio: Portfolio) -> DataFrame:
    """Read the feed and drop redelivered messages, which are exact duplicates."""
    return materialize(dedup_rows(portfolio.raw(FEED)), "messages")
