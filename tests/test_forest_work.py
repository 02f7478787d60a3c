"""Tests that random forest training avoids unnecessary reads and checkpoint writes."""

from pathlib import Path

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from loanloom.ml import trees
from loanloom.ml.training import TrainingData
from loanloom.runtime import materialize


@pytest.fixture(scope="module")
def rows(spark):
    features = array_to_vector(
        F.expr("array(double(hash(id)), double(hash(id, 1)), double(id % 4))")
    )
    labelled_df = spark.range(2000).selectExpr(
        "id", "id AS row_hash", "int(id % 5 < 2) AS target"
    )
    return materialize(labelled_df.withColumn("features", features), "encoded")


def test_depth_10_forest_fits_identical_trees_without_checkpointing(
    spark, rows, monkeypatch
):
    training = TrainingData.of(rows)
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def fit_and_detect_checkpoint() -> tuple[list[str], bool]:
        mtime_before = checkpoint_dir.stat().st_mtime_ns
        nodes = trees.fit_forest(training, trees=3).forest.toDebugString.splitlines()[
            1:
        ]
        return nodes, checkpoint_dir.stat().st_mtime_ns != mtime_before

    nodes, checkpointed = fit_and_detect_checkpoint()
    assert not checkpointed
    monkeypatch.setattr(trees, "PASSES_PER_CHECKPOINT", 10)
    assert fit_and_detect_checkpoint() == (nodes, True)


def test_class_sizes_does_not_read_feature_vectors(rows):
    failing_features = array_to_vector(
        F.expr("array(double(raise_error('the vector was read')))")
    )
    assert TrainingData.of(
        rows.withColumn("features", failing_features)
    ).class_sizes() == [1200, 800]
    assert TrainingData.of(rows).usage.tolist() == [2000, 2000, 1500]
