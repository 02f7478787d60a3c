"""Compare fitted models with small single-node reference implementations."""

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector

from loanloom.ml import newton, tuning
from loanloom.ml.logistic import LogisticFitConfig, fit_logistic, fit_logistic_models
from loanloom.ml.training import TrainingData
from loanloom.ml.trees import TreeLimits, fit_forest, fit_tree
from loanloom.runtime import materialize, settings
from loanloom.sources.files import Location
from tests.support import pairwise_auc, list_scratch_files, table

_rng = np.random.default_rng(7)
X = _rng.integers(-8, 9, (600, 4)) / 4
Y = (_rng.random(600) < 1 / (1 + np.exp(2 - 1.5 * X[:, 0] + X[:, 1]))).astype(int)
FOLD_IDS = np.arange(600) % 3


def make_encoded_df(spark, x, y, folds):
    rows = zip(range(len(y)), x.tolist(), map(int, y), map(int, folds))
    df = table(spark, "id int, features array<double>, target int, fold int", *rows)
    return materialize(
        df.withColumn("features", array_to_vector("features")).repartition(5), "encoded"
    )


@pytest.fixture(scope="module")
def rows(spark):
    return make_encoded_df(spark, X, Y, FOLD_IDS)


@pytest.fixture(scope="module")
def training(rows):
    return TrainingData.of(rows)


def predict_probabilities(model, rows):
    return np.array(
        [
            p
            for _, p in sorted(
                model.score(rows).select("id", "default_probability").collect()
            )
        ]
    )


def compute_sample_weights(y, class_weight):
    return (
        (len(y) / (2 * np.bincount(y)))[y]
        if class_weight == "balanced"
        else np.ones(len(y))
    )


def compute_logistic_gradient(x, y, c, class_weight, params):
    """Return the gradient of the logistic objective at `params` (coefficients, then intercept)."""
    design_matrix = np.column_stack([x, np.ones(len(y))])
    errors = compute_sample_weights(y, class_weight) * (
        (1 + np.tanh(design_matrix @ params / 2)) / 2 - y
    )
    return c * errors @ design_matrix + np.append(params[:-1], 0)


def fit_reference_logistic(x, y, c, class_weight):
    params = np.zeros(x.shape[1] + 1)
    for _ in range(3000):
        params -= compute_logistic_gradient(x, y, c, class_weight, params) / (
            1 + c * len(y)
        )
    return params


def predict_with_reference_tree(x, y, weights, depth, min_split_rows):
    """Return each row's predicted probability from a tree fitted by exhaustive split search."""

    def weighted_gini(mask):
        positive_rate = np.average(y[mask], weights=weights[mask])
        return weights[mask].sum() * 2 * positive_rate * (1 - positive_rate)

    probabilities = np.full(len(y), np.average(y, weights=weights))
    splits = [column <= value for column in x.T for value in np.unique(column)[:-1]]
    if depth and len(y) >= min_split_rows and 0 < y.mean() < 1 and splits:
        left_mask = min(
            splits, key=lambda mask: weighted_gini(mask) + weighted_gini(~mask)
        )
        for mask in (left_mask, ~left_mask):
            probabilities[mask] = predict_with_reference_tree(
                x[mask], y[mask], weights[mask], depth - 1, min_split_rows
            )
    return probabilities


@pytest.mark.parametrize(("c", "class_weight"), [(1.0, "balanced"), (0.01, "none")])
@pytest.mark.parametrize("block_features", [4, 1])
def test_logistic_fit_converges_to_reference_solution(
    training, rows, monkeypatch, block_features, c, class_weight
):
    monkeypatch.setattr(newton, "BLOCK_FEATURES", block_features)
    model = fit_logistic(training, c, class_weight)
    expected = fit_reference_logistic(X, Y, c, class_weight)
    assert [*model.coefficients, model.intercept] == pytest.approx(expected, abs=1e-3)
    assert predict_probabilities(model, rows) == pytest.approx(
        1 / (1 + np.exp(-X @ expected[:-1] - expected[-1])), abs=1e-3
    )


def test_newton_with_tree_aggregation_handles_outliers_collinearity_and_separation(
    spark, monkeypatch
):
    monkeypatch.setattr(newton, "FAN_IN", 2)
    outlier = np.where(np.arange(600) == Y.argmax(), 500.0, 0.0)
    x = np.column_stack([X, X[:, 0], outlier, np.zeros(600), Y])
    model = fit_logistic(
        TrainingData.of(make_encoded_df(spark, x, Y, FOLD_IDS)), 10.0, "none"
    )
    assert (
        np.abs(
            compute_logistic_gradient(
                x, Y, 10.0, "none", np.array([*model.coefficients, model.intercept])
            )
        ).max()
        < 1e-2
    )


@pytest.mark.parametrize("width", [200, 2000])
def test_sparse_fits_converge_in_few_shared_passes_regardless_of_feature_count(
    spark, monkeypatch, width
):
    rng = np.random.default_rng(width)
    num_categories = (width - 4) // 2
    numeric_features = np.tile(X, (4, 1))
    labels = np.tile(Y, 4)
    category = rng.integers(num_categories, size=2400)
    correlated_category = np.where(
        rng.random(2400) < 0.7, category, rng.integers(num_categories, size=2400)
    )
    x = np.column_stack(
        [
            numeric_features,
            np.eye(num_categories)[category],
            np.eye(num_categories)[correlated_category],
        ]
    )
    dense_df = make_encoded_df(spark, x, labels, np.arange(2400) % 3).withColumnRenamed(
        "features", "dense"
    )
    sparse_df = materialize(
        VectorAssembler(inputCols=["dense"], outputCol="features").transform(dense_df),
        "sparse",
    )

    passes, task_sums = [], newton._task_sums
    monkeypatch.setattr(
        newton, "_task_sums", lambda *args: passes.append(1) or task_sums(*args)
    )
    models = fit_logistic_models(
        TrainingData.of(sparse_df),
        [LogisticFitConfig(1.0, "balanced"), LogisticFitConfig(0.1, "none")],
    )
    assert len(passes) <= 25
    for config, model in models.items():
        params = np.array([*model.coefficients, model.intercept])
        assert (
            np.linalg.norm(
                compute_logistic_gradient(
                    x, labels, config.c, config.class_weight, params
                )
            )
            < 0.05
        )


def test_logistic_fit_reads_packed_rows_and_is_independent_of_batch_size(
    spark, training, monkeypatch
):
    input_dtypes, task_sums = set(), newton._task_sums
    monkeypatch.setattr(
        newton,
        "_task_sums",
        lambda *args: input_dtypes.update(args[0].dtypes[:2]) or task_sums(*args),
    )
    monkeypatch.setattr(newton, "MATRIX_ROWS", 7)
    files_before = list_scratch_files(spark)
    [model] = fit_logistic_models(
        training, [LogisticFitConfig(1.0, "balanced", 1)]
    ).values()
    assert (
        input_dtypes == {("indices", "binary"), ("values", "binary")}
        and list_scratch_files(spark) == files_before
    )
    expected = fit_reference_logistic(
        X[FOLD_IDS != 1], Y[FOLD_IDS != 1], 1.0, "balanced"
    )
    assert [*model.coefficients, model.intercept] == pytest.approx(expected, abs=1e-3)


def test_copies_column_acts_as_frequency_weight(rows):
    weighted_model = fit_logistic(
        TrainingData.of(rows.selectExpr("*", "1 + id % 2 AS copies"))
    )
    duplicated_rows_model = fit_logistic(
        TrainingData.of(rows.union(rows.filter("id % 2 = 1")))
    )
    assert weighted_model.coefficients == pytest.approx(
        duplicated_rows_model.coefficients
    )


def test_forest_is_independent_of_row_order_and_partitioning(spark, training, rows):
    expected = predict_probabilities(fit_forest(training, 10, 4), rows)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        reordered_training = TrainingData.of(
            materialize(rows.orderBy(-rows.id).coalesce(1), "relaid")
        )
        assert predict_probabilities(
            fit_forest(reordered_training, 10, 4), rows
        ) == pytest.approx(expected)


def test_tree_search_uses_same_thresholds_as_standalone_fit(spark):
    df = make_encoded_df(
        spark, X + np.random.default_rng(1).normal(size=X.shape), Y, FOLD_IDS
    )
    training = TrainingData.of(df)
    tuned_tree = tuning.tune_tree(training, [8], [2], ["balanced"]).best
    assert predict_probabilities(tuned_tree, df) == pytest.approx(
        predict_probabilities(fit_tree(training), df)
    )


def test_training_requires_both_classes(rows):
    with pytest.raises(ValueError, match="both"):
        TrainingData.of(rows.filter("target = 0"))


@pytest.mark.parametrize("class_weight", ["balanced", "none"])
def test_pruned_tree_matches_reference_gini_tree_with_same_limits(
    training, rows, class_weight
):
    deep_tree = fit_tree(training, TreeLimits(10), class_weight)
    for limits in (TreeLimits(2), TreeLimits(6, 90)):
        expected = predict_with_reference_tree(
            X, Y, compute_sample_weights(Y, class_weight), *limits
        )
        assert predict_probabilities(deep_tree.cut_to(limits), rows) == pytest.approx(
            expected, abs=1e-9
        )
    expected_importances = fit_tree(
        training, TreeLimits(3), class_weight
    ).grown.featureImportances.toArray()
    assert deep_tree.cut_to(TreeLimits(3)).importances() == pytest.approx(
        expected_importances
    )


@pytest.mark.parametrize(
    "fit",
    [
        fit_logistic,
        lambda rows: fit_tree(rows, TreeLimits(4, 50)),
        lambda rows: fit_forest(rows, 10, 4),
    ],
    ids=["logistic", "tree", "forest"],
)
def test_loaded_model_scores_and_refits_identically_and_ranks_informative_features(
    spark, training, rows, tmp_path, fit
):
    model = fit(training)
    model_dir = Location(spark, tmp_path / "model")
    model.save(model_dir)
    loaded = type(model).load(spark, model_dir)
    expected = predict_probabilities(model, rows)
    assert predict_probabilities(loaded, rows) == pytest.approx(expected)
    assert predict_probabilities(loaded.refit(training), rows) == pytest.approx(
        expected
    )
    assert np.argsort(loaded.importances())[-2:].tolist() == [1, 0]


def test_logistic_search_matches_per_fold_reference_fits(training):
    search = tuning.tune_logistic(training)
    results = search.results.collect()
    for c, class_weight, cv_auc, _ in results:
        fold_params = [
            fit_reference_logistic(X[FOLD_IDS != k], Y[FOLD_IDS != k], c, class_weight)
            for k in range(3)
        ]
        fold_aucs = [
            pairwise_auc(Y[FOLD_IDS == k], X[FOLD_IDS == k] @ fold_params[k][:-1])
            for k in range(3)
        ]
        assert cv_auc == pytest.approx(np.mean(fold_aucs), abs=0.02)
    best = max(results, key=lambda row: row.cv_auc_percent)
    assert len(results) == 8
    assert [row for row in results if row.is_best] == [best]
    assert search.best.coefficients == pytest.approx(
        fit_reference_logistic(X, Y, *best[:2])[:-1], abs=1e-3
    )


def test_tree_search_matches_separately_fitted_trees(training, rows):
    search = tuning.tune_tree(training, max_depths=(2, 5), min_split_rows=(2, 60))
    results = {row[:3]: row for row in search.results.collect()}
    assert len(results) == 8
    for *limits, class_weight in [(2, 2, "balanced"), (5, 60, "none")]:
        trees = [
            fit_tree(training, TreeLimits(*limits), class_weight, k) for k in range(3)
        ]
        fold_aucs = [
            pairwise_auc(
                Y[FOLD_IDS == k], predict_probabilities(trees[k], rows)[FOLD_IDS == k]
            )
            for k in range(3)
        ]
        assert results[(*limits, class_weight)].cv_auc_percent == pytest.approx(
            np.mean(fold_aucs)
        )
    best = results[(*search.best.limits, search.best.class_weight)]
    assert best.is_best and best.cv_auc_percent == max(
        row.cv_auc_percent for row in results.values()
    )


@pytest.mark.parametrize("tune", [tuning.tune_logistic, tuning.tune_tree])
def test_single_class_folds_score_chance_auc_and_ties_select_first_candidate(
    spark, tune
):
    single_default_df = make_encoded_df(spark, X[:9], np.arange(9) == 0, FOLD_IDS[:9])
    results = tune(TrainingData.of(single_default_df)).results.collect()
    assert {row.cv_auc_percent for row in results} == {50.0}
    assert [row.is_best for row in results] == [True] + [False] * (len(results) - 1)
    assert results[0].class_weight == "balanced"
