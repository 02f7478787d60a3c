"""Run model selection on a feature table: split, encode, fit, tune and compare."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.ml import evaluation
from loanloom.ml.encoding import FEATURES_COL, Encoding
from loanloom.ml.logistic import fit_logistic
from loanloom.ml.registry import Scorer
from loanloom.ml.scoring import RiskModel, score_applications
from loanloom.ml.split import FOLD_COL, stratified_split
from loanloom.ml.training import ROW_HASH_COL, TrainingData
from loanloom.ml.trees import fit_forest, fit_tree
from loanloom.ml.tuning import GridSearchResult, tune_logistic, tune_tree
from loanloom.names import COPIES_COL, CUSTOMER_KEY, LABEL_COL, SEGMENTS
from loanloom.operators.star import FeatureInputs
from loanloom.runtime import (
    map_concurrently,
    materialize,
    materialize_numbers,
    run_concurrently,
    repartition_if_small,
)

TUNED_LOGISTIC = "Tuned Logistic Regression"
TUNED_TREE = "Tuned Decision Tree"
FOREST = "Random Forest"


def fit_on_all_rows(inputs: FeatureInputs) -> Scorer:
    """Fit a class-balanced logistic model for scoring new applications, without a holdout set."""
    spark, inputs = inputs.fact.sparkSession, inputs.stored()
    encoder, rows, split_df = run_concurrently(
        spark,
        lambda: Encoding.fit_sides(inputs.sides()),
        lambda: materialize_numbers(inputs.merged_rows(), "features"),
        lambda: stratified_split(inputs.fact, test_share=0.0),
    )
    return Scorer(
        encoder,
        fit_logistic(
            TrainingData.of(_materialize_encoded(rows, encoder, LABEL_COL, COPIES_COL))
        ),
        split_df,
    )


def _materialize_encoded(rows: DataFrame, encoder: Encoding, *kept: str) -> DataFrame:
    """Materialize each row's feature vector, hash and `kept` columns.

    Doubles are cast to float before hashing because the low-order bits of sums depend on row order.
    """
    hash_cols = (
        column(name).cast("float") if dtype == "double" else column(name)
        for name, dtype in rows.dtypes
    )
    hashed_df = repartition_if_small(
        rows.withColumn(ROW_HASH_COL, F.xxhash64(*hash_cols)), ROW_HASH_COL
    )
    return materialize_numbers(
        encoder.transform(hashed_df).select(*kept, ROW_HASH_COL, FEATURES_COL),
        "encoded",
    )


@dataclass(frozen=True)
class Experiment:
    """A feature table split by customer, with an encoder fitted on the training rows only.

    Attributes:
        features: The unencoded rows with their `fold`, which is null for holdout rows.
        held_out: The customer key, label, segments and feature vector of each holdout row.
    """

    features: DataFrame
    split: DataFrame
    encoding: Encoding
    training: TrainingData
    held_out: DataFrame

    @classmethod
    def prepare(
        cls, features_df: DataFrame, split_df: DataFrame | None = None
    ) -> Experiment:
        """Split and encode `features_df`, computing a stratified split if none is given."""
        if split_df is None:
            split_df = materialize(stratified_split(features_df), "split")
        return cls._of_divided(
            features_df.join(split_df.select(CUSTOMER_KEY, FOLD_COL), CUSTOMER_KEY),
            split_df,
        )

    @classmethod
    def of_inputs(
        cls, inputs: FeatureInputs, split_df: DataFrame | None = None
    ) -> Experiment:
        """Like `prepare`, but build the feature table from `inputs`, assigning folds before the joins fan out."""
        if split_df is None:
            split_df = materialize(stratified_split(inputs.fact), "split")
        inputs_with_folds = replace(
            inputs,
            fact=inputs.hot.join(inputs.fact, split_df.select(CUSTOMER_KEY, FOLD_COL)),
        )
        return cls._of_divided(inputs_with_folds.rows(FOLD_COL), split_df)

    @classmethod
    def _of_divided(cls, features_df: DataFrame, split_df: DataFrame) -> Experiment:
        rows = materialize_numbers(features_df, "divided")
        is_training = F.isnotnull(FOLD_COL)
        encoder = Encoding.fit(
            rows.filter(is_training), exclude=(CUSTOMER_KEY, LABEL_COL, FOLD_COL)
        )
        encoded_df = _materialize_encoded(
            rows, encoder, CUSTOMER_KEY, LABEL_COL, FOLD_COL, *SEGMENTS.values()
        )
        training = TrainingData.of(encoded_df.filter(is_training))
        return cls(
            rows,
            split_df,
            encoder,
            training,
            encoded_df.filter(~is_training).drop(FOLD_COL, ROW_HASH_COL),
        )

    @property
    def spark(self) -> SparkSession:
        return self.held_out.sparkSession

    def predictions(self, model: RiskModel) -> DataFrame:
        return score_applications(model, self.held_out)

    def compare(self, models: Mapping[str, RiskModel]) -> DataFrame:
        """Compute each model's confusion matrix and metrics on the holdout set, and flag the best model."""
        scored_by_model = {
            name: model.score(self.held_out) for name, model in models.items()
        }
        return evaluation.select_model(evaluation.compare_models(scored_by_model))

    def scorer(self, model: RiskModel) -> Scorer:
        return Scorer(self.encoding, model, self.split)

    def baselines(self, with_forest: bool = True) -> dict[str, RiskModel]:
        """Fit the untuned baseline models concurrently."""
        trainers = {"Logistic Regression": fit_logistic, "Decision Tree": fit_tree}
        if with_forest:
            trainers[FOREST] = fit_forest
        return map_concurrently(
            self.spark, lambda name: trainers[name](self.training), trainers
        )

    def select(self) -> ModelSelection:
        """Tune the logistic regression and decision tree, fit the random forest, and select the best of the three.

        The same holdout set is used for selection and reporting, so the best model's metrics are slightly optimistic.
        """
        logistic_search, tree_search, forest = run_concurrently(
            self.spark,
            lambda: tune_logistic(self.training),
            lambda: tune_tree(self.training),
            lambda: fit_forest(self.training),
        )
        candidates = {
            TUNED_LOGISTIC: logistic_search.best,
            TUNED_TREE: tree_search.best,
            FOREST: forest,
        }
        comparison_df = self.compare(candidates)
        best_name = comparison_df.filter("is_selected").first().model_name
        return ModelSelection(
            logistic_search,
            tree_search,
            forest,
            comparison_df,
            best_name,
            candidates[best_name],
        )


@dataclass(frozen=True)
class ModelSelection:
    """Both grid search results, the random forest, their comparison and the selected model."""

    logistic: GridSearchResult
    tree: GridSearchResult
    forest: RiskModel
    comparison: DataFrame
    name: str
    model: RiskModel
