"""Tests for the modelling jobs on the lending tables: holdout performance and consistency across reports."""

from collections import Counter
from functools import cache
from itertools import product

import pytest
from pyspark.sql import functions as F

from loanloom.ml.encoding import Encoding
from loanloom.ml.experiment import Experiment
from loanloom.ml.registry import ModelRegistry
from loanloom.operators.star import FeatureInputs
from loanloom.plans import model_inputs, modelling
from loanloom.plans.portfolio import Portfolio
from tests.support import assert_same_rows, pairwise_auc, collect_sorted_tuples, values


@pytest.fixture(scope="module")
def experiment(spark, large_dir):
    """Share one prepared experiment and its cached model selection across all jobs in this module."""
    prepared = modelling.prepare_experiment(spark, large_dir)
    cached_select = cache(prepared.select)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(modelling, "prepare_experiment", lambda *_: prepared)
        patch.setattr(Experiment, "select", lambda _: cached_select())
        yield prepared


@pytest.fixture(scope="module")
def held_out(experiment):
    return experiment.features.where("fold IS NULL").toArrow().to_pandas()


@pytest.fixture(scope="module")
def outside_auc(held_out):
    return pairwise_auc(held_out.target, -held_out.ext_source_2)


@pytest.fixture(scope="module")
def logistic_predictions(spark, large_dir, experiment):
    return modelling.fit_logistic(spark, large_dir).toArrow().to_pandas()


def validate_and_compute_auc(predictions, held_out):
    assert sorted(zip(predictions.sk_id_curr, predictions.actual_target)) == sorted(
        zip(held_out.sk_id_curr, held_out.target)
    )
    assert predictions.default_probability.between(0, 1).all()
    assert (
        predictions.predicted_target == (predictions.default_probability > 0.5)
    ).all()
    assert (
        predictions.risk_level
        == predictions.predicted_target.map({0: "LOW_RISK", 1: "HIGH_RISK"})
    ).all()
    return pairwise_auc(predictions.actual_target, predictions.default_probability)


def test_experiment_uses_published_split_without_holdout_leakage(
    spark, large_dir, experiment
):
    assert_same_rows(experiment.split, model_inputs.stratified_split(spark, large_dir))
    train_df = experiment.features.where("fold IS NOT NULL")
    [credit_stats] = Encoding.fit(train_df.select("amt_credit")).numbers
    assert {n.name: n for n in experiment.encoding.numbers}[
        "amt_credit"
    ] == pytest.approx(credit_stats)
    assert (len(experiment.encoding.numbers), len(experiment.encoding.texts)) == (
        64,
        13,
    )


def test_logistic_model_outperforms_external_score(
    logistic_predictions, held_out, outside_auc
):
    assert validate_and_compute_auc(logistic_predictions, held_out) > outside_auc


def test_tree_and_forest_aucs_are_near_external_score_and_match_comparison_report(
    spark, large_dir, logistic_predictions, held_out, outside_auc
):
    tree_pdf = modelling.fit_tree(spark, large_dir).toArrow().to_pandas()
    forest_pdf = modelling.fit_forest(spark, large_dir).toArrow().to_pandas()
    scored = {
        "Logistic Regression": logistic_predictions,
        "Decision Tree": tree_pdf,
        "Random Forest": forest_pdf,
    }
    auc_by_model = {
        name: validate_and_compute_auc(predictions, held_out)
        for name, predictions in scored.items()
    }
    assert tree_pdf.default_probability.nunique() <= 256
    assert auc_by_model["Decision Tree"] > outside_auc - 12
    assert auc_by_model["Random Forest"] > outside_auc - 2
    comparison_df = modelling.compare_models(spark, large_dir).select(
        "model_name", "roc_auc_percent"
    )
    assert dict(comparison_df.collect()) == pytest.approx(auc_by_model, abs=0.1)


def test_training_saves_best_model_with_reports_and_predictions(
    spark, large_dir, warehouse, experiment, held_out, outside_auc
):
    predictions_df = modelling.train_and_score(spark, large_dir, warehouse)
    auc = validate_and_compute_auc(predictions_df.toArrow().to_pandas(), held_out)
    read_report = warehouse.audit.read_table
    candidates = {
        row.model_name: row for row in read_report("final_comparison").collect()
    }
    [selected] = [row for row in candidates.values() if row.is_selected]
    assert selected.roc_auc_percent == max(
        row.roc_auc_percent for row in candidates.values()
    )
    assert selected.roc_auc_percent == pytest.approx(auc)
    assert candidates["Random Forest"].roc_auc_percent > outside_auc - 2
    expected_counts = {
        "baseline_comparison": 3,
        "logistic_search": 8,
        "tree_search": 24,
    }
    assert {
        name: read_report(name).count() for name in expected_counts
    } == expected_counts
    assert collect_sorted_tuples(read_report("model_tables")) == [
        ("feature_importance", 20),
        ("predictions", len(held_out)),
    ]
    assert "num__ext_source_2" in values(
        warehouse.model.read_table("feature_importance"), "feature_name"
    )
    rescored_df = (
        ModelRegistry(warehouse).load().score(experiment.features.where("fold IS NULL"))
    )
    rescored_df = rescored_df.withColumnRenamed("target", "actual_target")
    assert_same_rows(rescored_df.select(predictions_df.columns), predictions_df)


def test_logistic_grid_search_marks_one_best_candidate_and_saves_refit_metrics(
    spark, large_dir, warehouse, outside_auc
):
    rows = modelling.tune_logistic(spark, large_dir, warehouse).collect()
    assert {row[:2] for row in rows} == set(
        product((0.01, 0.1, 1, 10), ("balanced", "none"))
    )
    best = min(
        rows, key=lambda row: (-row.cv_auc_percent, row.c_value, row.class_weight)
    )
    assert [row for row in rows if row.is_best] == [best]
    assert (
        warehouse.audit.read_table("tuned_logistic").first().roc_auc_percent
        > outside_auc
    )


def test_tree_grid_search_auc_is_within_five_points_of_external_score(
    spark, large_dir, warehouse, experiment, held_out
):
    rows = modelling.tune_tree(spark, large_dir, warehouse).collect()
    assert {row[:3] for row in rows} == set(
        product((5, 8, 12, 16), (2, 10, 20), ("balanced", "none"))
    )
    best = min(rows, key=lambda row: (-row.cv_auc_percent, row.class_weight, *row[:2]))
    assert [row for row in rows if row.is_best] == [best]
    train_pdf = experiment.features.where("fold IS NOT NULL").toArrow().to_pandas()
    assert (
        best.cv_auc_percent
        >= pairwise_auc(train_pdf.target, -train_pdf.ext_source_2) - 5
    )
    refit_metrics = warehouse.audit.read_table("tuned_tree").first()
    assert (
        refit_metrics.true_positives + refit_metrics.false_negatives
        == held_out.target.sum()
    )


def test_selects_highest_auc_model_and_reports_feature_importance(
    spark, large_dir, experiment, held_out, outside_auc
):
    candidates = modelling.select_model(spark, large_dir).collect()
    model_names = ["Tuned Logistic Regression", "Tuned Decision Tree", "Random Forest"]
    best = min(
        candidates,
        key=lambda row: (-row.roc_auc_percent, model_names.index(row.model_name)),
    )
    assert [row for row in candidates if row.is_selected] == [
        best
    ] and best.roc_auc_percent >= outside_auc - 2
    assert [sum(row[1:5]) for row in candidates] == [len(held_out)] * 3
    top_importances = sorted(experiment.select().model.importances(), reverse=True)[:20]
    assert (
        values(modelling.feature_importance(spark, large_dir), "importance")
        == top_importances
    )


def test_cutoff_table_matches_selected_model_predictions(spark, large_dir, experiment):
    predictions = (
        experiment.predictions(experiment.select().model).toArrow().to_pandas()
    )
    rows = modelling.cutoff_table(spark, large_dir).collect()
    assert [row.cutoff_percent for row in rows] == list(range(101))
    for row in rows:
        flagged = predictions.actual_target[
            predictions.default_probability > row.cutoff_percent / 100
        ]
        assert (row.true_positives, row.false_positives) == (
            flagged.sum(),
            len(flagged) - flagged.sum(),
        )


def test_summary_and_confusion_matrix_match_predictions(
    spark, large_dir, logistic_predictions
):
    predictions = logistic_predictions
    summary = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(modelling.prediction_summary(spark, large_dir))
    }
    assert summary == Counter(zip(predictions.predicted_target, predictions.risk_level))
    matrix = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(modelling.confusion_matrix(spark, large_dir))
    }
    assert matrix == Counter(
        zip(predictions.actual_target, predictions.predicted_target)
    )


def test_high_risk_applications_ranks_top_100_customers(
    spark, large_dir, logistic_predictions, held_out
):
    high_risk_rows = modelling.high_risk_applications(spark, large_dir).collect()
    top_scores = (
        logistic_predictions.groupby("sk_id_curr")
        .default_probability.max()
        .nlargest(100)
    )
    assert [(row.risk_rank, row.sk_id_curr) for row in high_risk_rows] == list(
        enumerate(top_scores.index, 1)
    )
    debt_flags = dict(zip(held_out.sk_id_curr, held_out.high_debt_flag))
    assert all(
        row.high_debt_flag == debt_flags[row.sk_id_curr] for row in high_risk_rows
    )


def test_predicted_risk_totals_reconcile_for_each_segment_type(
    spark, large_dir, logistic_predictions, held_out
):
    report = modelling.predicted_risk_by_segment(spark, large_dir).toArrow().to_pandas()
    age_segments = report[report.segment_type == "AGE"]
    assert dict(zip(age_segments.segment, age_segments.application_count)) == Counter(
        held_out.age_segment
    )
    totals = (
        (report.mean_probability * report.application_count)
        .groupby(report.segment_type)
        .sum()
    )
    assert totals.tolist() == pytest.approx(
        [logistic_predictions.default_probability.sum()] * 3
    )


def test_objective_gradient_is_zero_at_reported_coefficients(
    spark, small_dir, warehouse
):
    coefficients = dict(
        modelling.logistic_coefficients(spark, small_dir, warehouse).collect()
    )
    scorer = ModelRegistry(warehouse).load()
    scored = scorer.score(Portfolio(spark, small_dir).features()).collect()
    class_sizes = Counter(row.target for row in scored)

    def compute_log_likelihood_gradient(feature_fn):
        weights = {
            target: len(scored) / (2 * size) for target, size in class_sizes.items()
        }
        return sum(
            weights[r.target] * (r.target - r.default_probability) * feature_fn(r)
            for r in scored
        )

    age_stats = {feature.name: feature for feature in scorer.encoding.numbers}[
        "age_years"
    ]
    assert len(coefficients) == 1 + 64 + scorer.encoding.vocabulary.count()
    assert compute_log_likelihood_gradient(lambda row: 1) == pytest.approx(0, abs=1e-3)
    gender_gradient = compute_log_likelihood_gradient(
        lambda row: row.code_gender == "F"
    )
    assert gender_gradient == pytest.approx(
        coefficients["cat__code_gender_F"], abs=1e-3
    )
    age_gradient = compute_log_likelihood_gradient(
        lambda row: (row.age_years - age_stats.mean) / age_stats.scale
    )
    assert age_gradient == pytest.approx(coefficients["num__age_years"], abs=1e-3)


def test_fit_on_all_rows_computes_each_input_once(spark, small_dir):
    inputs = Portfolio(spark, small_dir).feature_inputs()
    udf_calls = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda customer_id: udf_calls.add(1) or customer_id, "long"
    ).asNondeterministic()
    input_dfs = (
        df.withColumn("sk_id_curr", counting_udf("sk_id_curr"))
        for df in (inputs.fact, inputs.customers)
    )
    modelling.fit_on_all_rows(FeatureInputs(*input_dfs, inputs.hot))
    assert udf_calls.value == inputs.fact.count() + inputs.customers.count()


def test_logistic_coefficients_replaces_active_model_only_when_promoted(
    spark, small_dir, warehouse, monkeypatch
):
    scorer = modelling.fit_on_all_rows(Portfolio(spark, small_dir).feature_inputs())
    monkeypatch.setattr(Portfolio, "feature_inputs", lambda _: None)
    monkeypatch.setattr(modelling, "fit_on_all_rows", lambda _: scorer)
    active_versions = []
    for promote in (False, False, True):
        modelling.logistic_coefficients(spark, small_dir, warehouse, promote)
        active_versions.append(ModelRegistry(warehouse).version_in_use())
    assert active_versions == [1, 1, 3]
