"""L2-regularized logistic regression, minimizing 0.5 * ||coefficients||^2 + C * weighted log loss."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.ml import newton
from loanloom.ml.encoding import FEATURES_COL
from loanloom.ml.scoring import RiskModel
from loanloom.ml.split import FOLD_COL
from loanloom.ml.training import BALANCED, TrainingData
from loanloom.names import PROBABILITY_COL
from loanloom.sources.files import Location

MAX_ITERATIONS = 1000


class LogisticFitConfig(NamedTuple):
    """Hyperparameters for one fit, and the validation fold to exclude, if any."""

    c: float = 1.0
    class_weight: str = BALANCED
    without_fold: int | None = None


@dataclass(frozen=True)
class LogisticModel(RiskModel):
    """Models the log odds of default as the intercept plus the dot product of coefficients and encoded features."""

    c: float
    class_weight: str
    coefficients: Sequence[float]
    intercept: float

    def with_probability(
        self, encoded_df: DataFrame, output_col: str = PROBABILITY_COL
    ) -> DataFrame:
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(self.coefficients),
            inputCol=FEATURES_COL,
            outputCol=output_col,
        )
        terms = F.unwrap_udt(output_col)["values"]
        log_odds = F.aggregate(
            terms, F.lit(self.intercept), lambda acc, term: acc + term
        )
        return scaler.transform(encoded_df).withColumn(
            output_col, 1 / (1 + F.exp(-log_odds))
        )

    def importances(self) -> list[float]:
        return [abs(coefficient) for coefficient in self.coefficients]

    def refit(self, training: TrainingData) -> LogisticModel:
        return fit_logistic(training, self.c, self.class_weight)

    def save(self, folder: Location) -> None:
        (folder / "logistic.json").write_json(asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> LogisticModel:
        return cls(**(folder / "logistic.json").read_json())


def with_fold_probabilities(
    encoded_df: DataFrame,
    models: Mapping[int, Sequence[LogisticModel]],
    output_col: str,
) -> DataFrame:
    """Filter to the folds in `models` and add an array of probabilities, one per model for the row's fold."""
    folds = sorted(models)
    candidates = list(zip(*(models[fold] for fold in folds), strict=True))
    coefficients = np.array(
        [[model.coefficients for model in fold_models] for fold_models in candidates]
    )
    intercepts = np.array(
        [[model.intercept for model in models[fold]] for fold in folds]
    )

    def score(fold: pa.Array, indices: pa.Array, values: pa.Array) -> pa.Array:
        fold_idx = np.searchsorted(folds, fold.to_numpy())
        row_idx = np.repeat(np.arange(len(values)), values.value_lengths())
        coef_idx = (
            fold_idx[row_idx] * coefficients.shape[-1] + indices.flatten().to_numpy()
        )
        flat_values = values.flatten().to_numpy()
        dot_products = [
            np.bincount(row_idx, flat_values * coefs.take(coef_idx), len(values))
            for coefs in coefficients
        ]
        with np.errstate(over="ignore"):
            probabilities = 1 / (
                1 + np.exp(-np.column_stack(dot_products) - intercepts[fold_idx])
            )
        return pa.ListArray.from_arrays(
            np.arange(len(values) + 1) * len(dot_products), probabilities.ravel()
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter inferred from its result.
    score_udf = F.arrow_udf(score, "array<double>").asNondeterministic()
    return encoded_df.filter(F.col(FOLD_COL).isin(folds)).withColumn(
        output_col, score_udf(FOLD_COL, *newton.get_vector_entries())
    )


def fit_logistic(
    training: TrainingData,
    c: float = 1.0,
    class_weight: str = BALANCED,
    near: LogisticModel | None = None,
) -> LogisticModel:
    """Fit one model. To converge in fewer passes, warm-start from `near`, a similar model with the same encoding."""
    [model] = fit_logistic_models(
        training, [LogisticFitConfig(c, class_weight)], near
    ).values()
    return model


def fit_logistic_models(
    training: TrainingData,
    configs: Sequence[LogisticFitConfig],
    near: LogisticModel | None = None,
) -> dict[LogisticFitConfig, LogisticModel]:
    """Fit one model per config, sharing each pass over the training data."""

    def build_problem(config: LogisticFitConfig) -> newton.OptimizationProblem:
        repaid_total, default_total = _compute_weighted_class_totals(training, config)
        intercept_only_params = [0.0] * training.width + [
            math.log(default_total / repaid_total)
        ]
        initial_params = (
            [*near.coefficients, near.intercept] if near else intercept_only_params
        )
        weights = training.class_weights(config.class_weight, config.without_fold)
        return newton.OptimizationProblem(
            1 / config.c, weights, config.without_fold, initial_params
        )

    solutions = newton.solve(
        training.rows,
        training.usage,
        [build_problem(config) for config in configs],
        MAX_ITERATIONS,
    )
    return {
        config: LogisticModel(
            config.c, config.class_weight, solution[:-1].tolist(), float(solution[-1])
        )
        for config, solution in zip(configs, solutions)
    }


def _compute_weighted_class_totals(
    training: TrainingData, config: LogisticFitConfig
) -> list[float]:
    weights = training.class_weights(config.class_weight, config.without_fold)
    return [
        weight * size
        for weight, size in zip(weights, training.class_sizes(config.without_fold))
    ]
