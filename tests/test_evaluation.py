import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanloom.ml import evaluation
from loanloom.ml.drift import compute_psi
from loanloom.runtime import settings
from tests.support import (
    LARGE_TABLE_CONF,
    pairwise_auc,
    table,
    collect_sorted_tuples,
    values,
)

PREDICTIONS_SCHEMA = "target int, predicted_target int, default_probability double"


def test_roc_auc_counts_ties_as_half(spark):
    null_rows = [(None, 1, 0.0), (1, 0, None)]
    scored_df = table(
        spark,
        PREDICTIONS_SCHEMA,
        (0, 0, 0.1),
        (0, 0, 0.5),
        (1, 0, 0.5),
        (1, 1, 0.9),
        *null_rows,
    )
    assert collect_sorted_tuples(evaluation.roc_auc(scored_df)) == [(2, 2, 87.5)]


def test_roc_auc_matches_pairwise_auc_across_partitions(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 900)
    raw_scores = rng.normal(labels, 1.0)
    scores = {
        "smooth": raw_scores,
        "stretched": np.exp(40 * raw_scores),
        "lumpy": np.maximum(raw_scores.round(1), 0),
    }
    rows = [
        (name, int(y), float(s))
        for name, column in scores.items()
        for y, s in zip(labels, column)
    ]
    with settings(spark, LARGE_TABLE_CONF):
        scored_df = table(spark, "m string, target int, s double", *rows)
        auc_rows = evaluation.roc_auc(scored_df, by=["m"], score="s").collect()
    expected = {name: pairwise_auc(labels, column) for name, column in scores.items()}
    assert {row.m: row.roc_auc_percent for row in auc_rows} == pytest.approx(
        expected, abs=1e-10
    )


def test_undefined_metrics_are_zero_and_confusion_matrix_includes_empty_cells(spark):
    scored_df = table(spark, PREDICTIONS_SCHEMA, (0, 0, 0.1), (1, 0, 0.2))
    assert collect_sorted_tuples(evaluation.classification_metrics(scored_df)) == [
        (1, 0, 1, 0, 50.0, 0.0, 0.0, 0.0)
    ]
    assert collect_sorted_tuples(evaluation.confusion_matrix(scored_df)) == [
        (0, 0, 1),
        (0, 1, 0),
        (1, 0, 1),
        (1, 1, 0),
    ]


def test_select_model_picks_first_model_on_tie(spark):
    perfect_df = table(spark, PREDICTIONS_SCHEMA, (0, 0, 0.1), (1, 1, 0.9))
    models = {
        "no rows": perfect_df.limit(0),
        "one class": perfect_df.limit(1),
        "z": perfect_df,
        "a": perfect_df,
    }
    comparison_df = evaluation.select_model(evaluation.compare_models(models))
    assert values(comparison_df, "roc_auc_percent") == [None, None, 100, 100]
    assert values(comparison_df, "is_selected") == [False, False, True, False]


def test_psi_is_zero_for_identical_data_and_bins_nulls_separately(spark):
    base_df = table(
        spark, "x double, kind string", *((float(x), "a") for x in range(20))
    )
    assert collect_sorted_tuples(compute_psi(base_df, base_df, ["x"], ["kind"])) == [
        ("kind", 1, 0.0),
        ("x", 10, 0.0),
    ]
    psi_df = compute_psi(
        base_df, table(spark, "x double, kind string", (0.0, None)), [], ["kind"]
    )
    assert collect_sorted_tuples(psi_df) == [
        ("kind", 2, pytest.approx(2 * 0.9999 * math.log(10_000)))
    ]


def test_cutoff_table_matches_hand_computed_values(spark):
    df = table(
        spark,
        "target int, default_probability double",
        (1, 1.0),
        (1, 0.29),
        (0, 0.5),
        (0, 0.0),
    )
    metrics = {
        row[0]: row[1:] for row in collect_sorted_tuples(evaluation.cutoff_table(df))
    }
    assert (
        metrics[0] == metrics[28] == pytest.approx((1, 1, 0, 2, 75, 200 / 3, 100, 80))
    )
    assert metrics[29] == metrics[49] == (1, 1, 1, 1, 50, 50, 50, 50)
    assert (
        metrics[50] == metrics[99] == pytest.approx((2, 0, 1, 1, 25, 100, 50, 200 / 3))
    )
    assert metrics[100] == (2, 0, 2, 0, 0, 0, 0, 0)
    assert collect_sorted_tuples(evaluation.cutoff_table(df.limit(0))) == [
        (cutoff, *[0] * 8) for cutoff in range(101)
    ]


def test_compare_models_scores_each_row_once(spark):
    udf_calls = spark.sparkContext.accumulator(0)
    probability_udf = F.udf(
        lambda row_id: udf_calls.add(1) or row_id / 100, "double"
    ).asNondeterministic()
    df = spark.range(0, 100, 1, 1).withColumn(
        "default_probability", probability_udf("id")
    )
    scored_df = df.selectExpr(
        "*",
        "int(id >= 80) AS target",
        "int(default_probability > 0.895) AS predicted_target",
    )
    [metrics] = evaluation.compare_models({"only": scored_df}).collect()
    assert (metrics.roc_auc_percent, metrics.false_negatives, udf_calls.value) == (
        100,
        10,
        100,
    )
