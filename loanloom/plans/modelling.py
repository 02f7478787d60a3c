"""Training of loan default models, and reports on their holdout predictions.

`train_and_score` is the production job. The other jobs each run one of its steps in isolation for inspection.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanloom.ml import evaluation, logistic, scoring, trees, tuning
from loanloom.ml.experiment import (
    FOREST,
    TUNED_LOGISTIC,
    TUNED_TREE,
    Experiment,
    fit_on_all_rows,
)
from loanloom.ml.registry import ModelRegistry
from loanloom.ml.split import stratified_split
from loanloom.names import LABEL_COL
from loanloom.operators import marts, profiling
from loanloom.operators.frames import create_local_df, sort_report
from loanloom.plans import audit
from loanloom.plans.portfolio import Portfolio, feature_inputs
from loanloom.runtime import frees_scratch, materialize, run_concurrently
from loanloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
IMPORTANCE = "feature_importance"


@frees_scratch
def train_and_score(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the model layer using features computed from the raw tables in `data_dir`."""
    return store_model(
        prepare_experiment(spark, data_dir), warehouse or Warehouse.scratch(spark)
    )


def store_model(experiment: Experiment, warehouse: Warehouse) -> DataFrame:
    """Fit, tune and compare the models, promote the best, and save its predictions and feature importance.

    Returns the saved holdout predictions. The class balance, both hyperparameter searches, both model
    comparisons and the selected model's confusion matrix are written to the audit layer.
    """
    selection, baselines = run_concurrently(
        warehouse.spark,
        experiment.select,
        lambda: experiment.baselines(with_forest=False),
    )
    log.info("Selected model: %s", selection.name)
    importance_df = scoring.feature_importance(selection.model, experiment.encoding)
    forest_metrics_df = selection.comparison.filter(
        selection.comparison.model_name == FOREST
    )
    row_counts_df, _, baseline_comparison_df = run_concurrently(
        warehouse.spark,
        lambda: save_model_outputs(
            warehouse, experiment.predictions(selection.model), importance_df
        ),
        lambda: ModelRegistry(warehouse).save(experiment.scorer(selection.model)),
        lambda: experiment.compare(baselines)
        .unionByName(forest_metrics_df)
        .drop("is_selected"),
    )
    predictions_df = warehouse.model.read_table(PREDICTIONS)
    audit.record(
        warehouse,
        class_balance=lambda: marts.target_distribution(experiment.features),
        baseline_comparison=lambda: baseline_comparison_df,
        logistic_search=lambda: selection.logistic.results,
        tree_search=lambda: selection.tree.results,
        final_comparison=lambda: selection.comparison,
        confusion_matrix=lambda: _confusion_matrix(predictions_df),
        prediction_summary=lambda: marts.prediction_summary(predictions_df),
        model_tables=lambda: row_counts_df,
    )
    return predictions_df


def save_model_outputs(
    warehouse: Warehouse, predictions_df: DataFrame, importance_df: DataFrame
) -> DataFrame:
    """Create or overwrite both output tables, then read them back and return their row counts."""
    saved_tables = warehouse.model.overwrite_tables(
        {PREDICTIONS: predictions_df, IMPORTANCE: importance_df}
    )
    return profiling.row_counts(saved_tables)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced logistic regression and score the holdout set."""
    experiment = prepare_experiment(spark, data_dir)
    return experiment.predictions(logistic.fit_logistic(experiment.training))


def fit_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced decision tree of depth 8 and score the holdout set."""
    experiment = prepare_experiment(spark, data_dir)
    return experiment.predictions(trees.fit_tree(experiment.training))


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest (100 trees, depth 10) and score the holdout set."""
    experiment = prepare_experiment(spark, data_dir)
    return experiment.predictions(trees.fit_forest(experiment.training))


def logistic_coefficients(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    promote: bool = False,
) -> DataFrame:
    """Fit the logistic model on all applications, save it, and return its coefficients.

    The model is promoted only if `promote` is set or the registry has no active version.
    """
    scorer = fit_on_all_rows(Portfolio(spark, data_dir).feature_inputs())
    registry = ModelRegistry(warehouse or Warehouse.scratch(spark))
    registry.save(scorer, promote or registry.version_in_use() is None)
    intercept = [("intercept", scorer.model.intercept)]
    return create_local_df(
        spark, intercept, "feature_name string, coefficient double"
    ).unionByName(scorer.encoding.name_values(scorer.model.coefficients, "coefficient"))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three untuned models on the same holdout set."""
    experiment = prepare_experiment(spark, data_dir)
    return experiment.compare(experiment.baselines()).drop("is_selected")


def tune_logistic(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Tune the logistic model by cross-validation. Write the best model's holdout metrics to the audit layer."""
    experiment = prepare_experiment(spark, data_dir)
    search = tuning.tune_logistic(experiment.training)
    metrics_df = experiment.compare({TUNED_LOGISTIC: search.best}).drop("is_selected")
    audit.record(
        warehouse or Warehouse.scratch(spark), tuned_logistic=lambda: metrics_df
    )
    return search.results


def tune_tree(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Tune the decision tree by cross-validation. Write the best model's holdout metrics to the audit layer."""
    experiment = prepare_experiment(spark, data_dir)
    search = tuning.tune_tree(experiment.training)
    metrics_df = experiment.compare({TUNED_TREE: search.best}).drop("is_selected")
    audit.record(warehouse or Warehouse.scratch(spark), tuned_tree=lambda: metrics_df)
    return search.results


def select_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both tuned models and the random forest on the holdout set, and flag the selected model."""
    return prepare_experiment(spark, data_dir).select().comparison


def feature_importance(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the selected model's top `k` features, by impurity decrease (trees) or absolute coefficient."""
    experiment = prepare_experiment(spark, data_dir)
    return scoring.feature_importance(experiment.select().model, experiment.encoding, k)


def cutoff_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the selected model's flag rate and defaults captured on the holdout set at each cutoff."""
    experiment = prepare_experiment(spark, data_dir)
    scored_df = experiment.select().model.score(experiment.held_out)
    return sort_report(evaluation.cutoff_table(scored_df), "cutoff_percent")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logistic model's holdout predictions by actual and predicted class."""
    return _confusion_matrix(fit_logistic(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the logistic model's holdout predictions by predicted class and risk level."""
    return marts.prediction_summary(fit_logistic(spark, data_dir))


def high_risk_applications(
    spark: SparkSession, data_dir: str, k: int = 100
) -> DataFrame:
    """Return the `k` highest-risk holdout customers according to the logistic model, with their risk flags."""
    experiment = prepare_experiment(spark, data_dir)
    predictions_df = experiment.predictions(logistic.fit_logistic(experiment.training))
    return sort_report(
        marts.high_risk_applications(predictions_df, experiment.features, k),
        "risk_rank",
    )


def predicted_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's mean prediction with the observed default rate for each segment."""
    experiment = prepare_experiment(spark, data_dir)
    model = logistic.fit_logistic(experiment.training)
    return marts.predicted_risk_by_segment(model.score(experiment.held_out))


def prepare_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    """Split and encode features from the raw tables. The split runs concurrently with history aggregation."""
    portfolio = Portfolio(spark, data_dir)

    def clean_and_split() -> tuple[DataFrame, DataFrame]:
        applications_df = portfolio.applications()
        return applications_df, materialize(stratified_split(applications_df), "split")

    (applications_df, split_df), history_df = run_concurrently(
        spark, clean_and_split, portfolio.history
    )
    return Experiment.of_inputs(feature_inputs(applications_df, history_df), split_df)


def _confusion_matrix(predictions_df: DataFrame) -> DataFrame:
    return evaluation.confusion_matrix(
        predictions_df.withColumnRenamed("actual_target", LABEL_COL)
    )
