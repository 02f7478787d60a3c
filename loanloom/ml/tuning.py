"""Hyperparameter tuning by grid search on cross-validated ROC AUC."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.ml.evaluation import AUC_COL, roc_auc
from loanloom.ml.logistic import (
    LogisticFitConfig,
    fit_logistic,
    fit_logistic_models,
    with_fold_probabilities,
)
from loanloom.ml.scoring import RiskModel
from loanloom.ml.split import FOLD_COL, NUM_FOLDS
from loanloom.ml.training import BALANCED, UNWEIGHTED, TrainingData
from loanloom.ml.trees import MAX_BINS, TreeLimits, fit_tree
from loanloom.names import LABEL_COL, PROBABILITY_COL
from loanloom.operators.frames import create_local_df
from loanloom.runtime import map_concurrently

# Hyperparameter grid. Ties go to the candidate listed first.
C_VALUES = (0.01, 0.1, 1.0, 10.0)
MAX_DEPTHS = (5, 8, 12, 16)
MIN_SPLIT_ROWS = (2, 10, 20)
CLASS_WEIGHTS = (BALANCED, UNWEIGHTED)

# Fallback AUC for a fold that cannot be evaluated because its validation or training data has only one class.
CHANCE_AUC = 50.0


@dataclass(frozen=True)
class GridSearchResult:
    """Each candidate's `cv_auc_percent` and `is_best` flag, plus the best model refitted on all training data."""

    results: DataFrame
    best: RiskModel


def tune_logistic(
    training: TrainingData,
    c_values: Sequence[float] = C_VALUES,
    class_weights: Sequence[str] = CLASS_WEIGHTS,
    folds: int = NUM_FOLDS,
) -> GridSearchResult:
    """Grid search regularization and class weighting. All candidates and folds share each pass over the data."""
    candidates = list(product(c_values, class_weights))
    usable_folds = _get_usable_folds(training, folds)
    models = fit_logistic_models(
        training,
        [
            LogisticFitConfig(*params, fold)
            for params in candidates
            for fold in usable_folds
        ],
    )
    models_by_fold = {
        fold: [models[LogisticFitConfig(*params, fold)] for params in candidates]
        for fold in usable_folds
    }
    scored_folds = (
        [
            _explode_candidates(
                with_fold_probabilities(training.rows, models_by_fold, PROBABILITY_COL)
            )
        ]
        if usable_folds
        else []
    )
    spark = training.rows.sparkSession
    mean_aucs = _compute_mean_aucs(scored_folds, len(candidates), folds)
    best_params = candidates[mean_aucs.index(max(mean_aucs))]
    warm_start = (
        models[LogisticFitConfig(*best_params, usable_folds[0])]
        if usable_folds
        else None
    )
    results_df = _build_search_report(
        spark, candidates, mean_aucs, "c_value double, class_weight string"
    )
    return GridSearchResult(
        results_df, fit_logistic(training, *best_params, warm_start)
    )


def tune_tree(
    training: TrainingData,
    max_depths: Sequence[int] = MAX_DEPTHS,
    min_split_rows: Sequence[int] = MIN_SPLIT_ROWS,
    class_weights: Sequence[str] = CLASS_WEIGHTS,
    folds: int = NUM_FOLDS,
    max_bins: int = MAX_BINS,
) -> GridSearchResult:
    """Grid search maximum depth, minimum rows per split and class weighting.

    Only the deepest tree is fitted for each weighting and fold; the other candidates are derived by pruning it.
    """
    limits_grid = [
        TreeLimits(*limits) for limits in product(max_depths, min_split_rows)
    ]
    candidates = [
        (*limits, class_weight)
        for class_weight in class_weights
        for limits in limits_grid
    ]

    def score_fold(job: tuple[str, int]) -> DataFrame:
        class_weight, fold = job
        deepest_tree = fit_tree(
            training, TreeLimits(max(max_depths)), class_weight, fold, max_bins
        )
        scored_df = deepest_tree.with_probabilities(
            training.in_fold(fold), limits_grid, PROBABILITY_COL
        )
        return _explode_candidates(
            scored_df, first=class_weights.index(class_weight) * len(limits_grid)
        )

    spark = training.rows.sparkSession
    usable_folds = _get_usable_folds(training, folds)
    with training.dealt_once(usable_folds):
        scored_folds = map_concurrently(
            spark, score_fold, product(class_weights, usable_folds)
        )
        mean_aucs = _compute_mean_aucs(scored_folds.values(), len(candidates), folds)
        *limits, class_weight = candidates[mean_aucs.index(max(mean_aucs))]
        best_model = fit_tree(
            training, TreeLimits(*limits), class_weight, max_bins=max_bins
        )
    results_df = _build_search_report(
        spark,
        candidates,
        mean_aucs,
        "max_depth int, min_split_rows int, class_weight string",
    )
    return GridSearchResult(results_df, best_model)


def _get_usable_folds(training: TrainingData, folds: int) -> list[int]:
    return [
        fold for fold in range(folds) if all(training.class_sizes(without_fold=fold))
    ]


def _explode_candidates(rows: DataFrame, first: int = 0) -> DataFrame:
    """Explode the probability array into one row per candidate, with indices starting at `first`."""
    exploded_df = rows.select(
        FOLD_COL,
        LABEL_COL,
        F.posexplode(PROBABILITY_COL).alias("candidate", PROBABILITY_COL),
    )
    return exploded_df.withColumn("candidate", F.col("candidate") + first)


def _compute_mean_aucs(
    scored_folds: Iterable[DataFrame], candidates: int, folds: int
) -> list[float]:
    aucs = [[CHANCE_AUC] * folds for _ in range(candidates)]
    if scored_folds := list(scored_folds):
        auc_df = roc_auc(
            reduce(DataFrame.unionByName, scored_folds), by=["candidate", FOLD_COL]
        )
        for row in auc_df.dropna(subset=[AUC_COL]).collect():
            aucs[row.candidate][row[FOLD_COL]] = row[AUC_COL]
    return [fmean(fold_aucs) for fold_aucs in aucs]


def _build_search_report(
    spark: SparkSession, candidates: Sequence[tuple], areas: list[float], ddl: str
) -> DataFrame:
    best_idx = areas.index(max(areas))
    rows = [
        (*candidate, areas[i], i == best_idx) for i, candidate in enumerate(candidates)
    ]
    return create_local_df(
        spark, rows, f"{ddl}, cv_auc_percent double, is_best boolean"
    )
