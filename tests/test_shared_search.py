"""Tests for computation shared across candidates in the logistic regression grid search."""

import numpy as np
import pytest

from loanloom.ml import tuning
from loanloom.ml.logistic import LogisticModel, with_fold_probabilities
from loanloom.ml.products import accumulate_hessians
from loanloom.ml.training import TrainingData
from tests.test_models import FOLD_IDS, X, Y, make_encoded_df, predict_probabilities


@pytest.mark.parametrize("fitted", [[1], [0, 2, 3, 5]])
def test_sparse_hessian_accumulation_matches_dense_computation(fitted):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(200, 6)) * (
        rng.random((200, 6)) < [1, 0.9, 0.3, 0.05, 0, 1]
    )
    curvatures = rng.random((len(fitted), 200))
    hessians = np.ones((6, 6, 6))
    expected = np.ones((6, 6, 6))
    accumulate_hessians(hessians, fitted, features, curvatures)
    expected[fitted] += np.einsum("pr,ri,rj->pij", curvatures, features, features)
    assert np.tril(hessians) == pytest.approx(np.tril(expected))


def test_each_row_is_scored_by_the_models_of_its_own_fold(spark):
    df = make_encoded_df(spark, X, Y, FOLD_IDS)
    models_by_fold = {
        k: [
            LogisticModel(1.0, "none", [w, k, -1.0, 0.5], k - 1.0) for w in (0.3, 900.0)
        ]
        for k in (2, 0)
    }
    scores_by_id = dict(
        with_fold_probabilities(df, models_by_fold, "scores")
        .select("id", "scores")
        .collect()
    )
    assert sorted(scores_by_id) == np.flatnonzero(FOLD_IDS != 1).tolist()
    for fold, fold_models in models_by_fold.items():
        expected = np.column_stack(
            [predict_probabilities(model, df) for model in fold_models]
        )[FOLD_IDS == fold]
        assert np.array(
            [scores_by_id[row_id] for row_id in np.flatnonzero(FOLD_IDS == fold)]
        ) == pytest.approx(expected)


def test_search_scores_all_folds_in_one_scan(spark, monkeypatch, capsys):
    roc_auc = tuning.roc_auc
    monkeypatch.setattr(
        tuning,
        "roc_auc",
        lambda scored_df, by: scored_df.explain() or roc_auc(scored_df, by),
    )
    tuning.tune_logistic(
        TrainingData.of(make_encoded_df(spark, X, Y, FOLD_IDS)), [0.01], ["none"]
    )
    plan = capsys.readouterr().out
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
