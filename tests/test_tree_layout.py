"""Partitioning, row order and caching of training data during decision tree tuning."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanloom.ml import tuning
from loanloom.ml.training import TrainingData
from loanloom.runtime import materialize


def test_tree_tuning_reuses_cached_shuffle_and_preserves_row_order(
    spark, monkeypatch, capsys
):
    df = spark.range(90).selectExpr(
        "array(double(id)) AS features", "int(id > 60) AS target", "int(id % 3) AS fold"
    )
    training = TrainingData.of(
        materialize(df.withColumn("features", array_to_vector("features")), "encoded")
    )

    def get_layout_and_cache_status():
        weighted_df = training.weighted("balanced", 1)
        weighted_df.explain()
        is_cached = "InMemoryTableScan" in capsys.readouterr().out
        return (
            weighted_df.select(F.spark_partition_id(), "row_hash").collect(),
            is_cached,
        )

    def fit_tree_spy(training, limits, class_weight, fold=None, max_bins=None):
        if fold == 1:
            tuning_snapshots.append(get_layout_and_cache_status())
        return original_fit_tree(training, limits, class_weight, fold, max_bins)

    (baseline_layout, _), tuning_snapshots, original_fit_tree = (
        get_layout_and_cache_status(),
        [],
        tuning.fit_tree,
    )
    monkeypatch.setattr(tuning, "fit_tree", fit_tree_spy)
    tuning.tune_tree(training, [1], [2], ["balanced"])
    assert tuning_snapshots == [(baseline_layout, True)]
    assert get_layout_and_cache_status() == (baseline_layout, False)
