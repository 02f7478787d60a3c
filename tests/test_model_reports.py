"""Tests for the comparison reports saved with a trained model."""

from functools import partial

from loanloom.ml import evaluation, experiment, trees, tuning
from loanloom.ml.experiment import FOREST, Experiment
from loanloom.names import SEGMENTS
from loanloom.plans import modelling
from tests.support import assert_same_rows


def test_forest_is_evaluated_once_for_both_comparison_reports(
    spark, warehouse, monkeypatch
):
    segment_exprs = (f"'ANY' AS {name}" for name in SEGMENTS.values())
    numeric_exprs = (
        "id AS sk_id_curr",
        "double(id % 10) AS debt",
        "int(id % 10 + id % 7 > 10) AS target",
    )
    prepared = Experiment.prepare(
        spark.range(200).selectExpr(*numeric_exprs, *segment_exprs)
    )
    evaluated = []
    original_compare = evaluation.compare_models

    def compare_models_spy(predictions_by_model):
        evaluated.extend(predictions_by_model.items())
        return original_compare(predictions_by_model)

    monkeypatch.setattr(evaluation, "compare_models", compare_models_spy)
    monkeypatch.setattr(
        experiment, "fit_forest", partial(trees.fit_forest, trees=3, max_depth=2)
    )
    monkeypatch.setattr(
        experiment,
        "tune_tree",
        partial(tuning.tune_tree, max_depths=[1], class_weights=["none"]),
    )
    modelling.store_model(prepared, warehouse)
    assert [name for name, _ in evaluated].count(FOREST) == 1
    baselines = {
        name: dict(evaluated)[name]
        for name in ("Logistic Regression", "Decision Tree", FOREST)
    }
    assert_same_rows(
        warehouse.audit.read_table("baseline_comparison"),
        original_compare(baselines).drop("place"),
    )
