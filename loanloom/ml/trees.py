"""Decision trees and random forests, split by Gini impurity.

Both are trained with MLlib regressors. On a 0/1 label the variance is exactly half the Gini impurity,
so the splits match a classifier's, and a leaf's mean is its weighted default rate. MLlib's
classifiers would merge sibling leaves that predict the same class, which on imbalanced data discards
most of the information needed to rank applicants.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    DecisionTreeRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.ml.encoding import FEATURES_COL
from loanloom.ml.scoring import RiskModel
from loanloom.ml.split import SEED
from loanloom.ml.training import BALANCED, WEIGHT_COL, TrainingData
from loanloom.names import LABEL_COL, PROBABILITY_COL
from loanloom.operators.frames import create_local_df
from loanloom.runtime import scratch_path
from loanloom.sources.files import Location

# Number of bins for finding split thresholds per numeric feature. Shared by single trees, grid search and forests.
MAX_BINS = 32

# A checkpoint stores each row's node ID for every tree. By default MLlib writes one after ten passes over the data,
# just as a depth-10 forest finishes training. Checkpointing only benefits forests that need many more passes.
PASSES_PER_CHECKPOINT = 20

_DEFAULT_RATE_COL = "_default_share"
_LEAF_COL = "_leaf"
_COLUMN_PARAMS = {
    "featuresCol": FEATURES_COL,
    "labelCol": LABEL_COL,
    "weightCol": WEIGHT_COL,
    "predictionCol": _DEFAULT_RATE_COL,
}


class TreeLimits(NamedTuple):
    """Stopping criteria: a node is not split if it is at `max_depth` or has fewer than `min_split_rows` rows."""

    max_depth: int = 8
    min_split_rows: int = 2


class Node(NamedTuple):
    """A tree node with its training row count and default rate. `children` is empty for a leaf."""

    rows: int
    share: float
    feature: int
    impurity_decrease: float
    children: Sequence[int]


@dataclass(frozen=True)
class TreeModel(RiskModel):
    """A fitted decision tree, pruned to its `limits`.

    A split depends only on the rows in its node, so pruning a large tree gives exactly the same tree
    as training with tighter limits. A single fit can therefore be reused for every combination of limits.
    """

    grown: DecisionTreeRegressionModel
    nodes: Sequence[Node]
    limits: TreeLimits
    class_weight: str

    def cut_to(self, limits: TreeLimits) -> TreeModel:
        return replace(self, limits=limits)

    def with_probabilities(
        self, encoded_df: DataFrame, limits_grid: Sequence[TreeLimits], into: str
    ) -> DataFrame:
        """Add an array column with one probability per entry in `limits_grid`, using a single tree traversal."""
        leaf_probabilities = zip(
            *(self.cut_to(limits)._leaf_shares() for limits in limits_grid)
        )
        leaf_lookup_df = create_local_df(
            encoded_df.sparkSession,
            enumerate(leaf_probabilities),
            f"{_LEAF_COL} double, {into} array<double>",
        )
        predictions_df = self.grown.transform(encoded_df)
        return predictions_df.join(F.broadcast(leaf_lookup_df), _LEAF_COL).drop(
            _LEAF_COL, _DEFAULT_RATE_COL
        )

    def with_probability(
        self, encoded_df: DataFrame, into: str = PROBABILITY_COL
    ) -> DataFrame:
        return self.with_probabilities(encoded_df, [self.limits], into).withColumn(
            into, F.col(into)[0]
        )

    def importances(self) -> list[float]:
        impurity_decreases = [0.0] * self.grown.numFeatures
        for node, pruned_leaf in self._walk():
            if pruned_leaf is None:
                impurity_decreases[node.feature] += node.impurity_decrease
        total = sum(impurity_decreases) or 1.0
        return [decrease / total for decrease in impurity_decreases]

    def refit(self, training: TrainingData) -> TreeModel:
        return fit_tree(
            training, self.limits, self.class_weight, max_bins=self.grown.getMaxBins()
        )

    def save(self, folder: Location) -> None:
        self.grown.save(f"{folder}/grown")
        (folder / "tree.json").write_json(
            {"class_weight": self.class_weight, **self.limits._asdict()}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> TreeModel:
        params = (folder / "tree.json").read_json()
        class_weight = params.pop("class_weight")
        path = f"{folder}/grown"
        full_tree = DecisionTreeRegressionModel.load(path)
        return cls(
            full_tree, _load_tree_nodes(spark, path), TreeLimits(**params), class_weight
        )

    def _leaf_shares(self) -> list[float]:
        return [
            pruned_leaf.share for node, pruned_leaf in self._walk() if not node.children
        ]

    def _walk(self) -> Iterator[tuple[Node, Node | None]]:
        """Yield each node of the full tree in preorder with its leaf in the pruned tree, or None if it still splits."""
        stack: list[tuple[int, int, Node | None]] = [(0, 0, None)]
        while stack:
            node_id, depth, pruned_leaf = stack.pop()
            node = self.nodes[node_id]
            can_split = (
                depth < self.limits.max_depth
                and node.rows >= self.limits.min_split_rows
            )
            if pruned_leaf is None and not (node.children and can_split):
                pruned_leaf = node
            yield node, pruned_leaf
            stack.extend(
                (child, depth + 1, pruned_leaf) for child in reversed(node.children)
            )


@dataclass(frozen=True)
class ForestModel(RiskModel):
    """A random forest whose predicted probability is the mean leaf default rate across its trees."""

    forest: RandomForestRegressionModel

    def with_probability(
        self, encoded_df: DataFrame, into: str = PROBABILITY_COL
    ) -> DataFrame:
        clipped_probability = F.least(
            F.greatest(_DEFAULT_RATE_COL, F.lit(0.0)), F.lit(1.0)
        )
        return (
            self.forest.transform(encoded_df)
            .withColumn(into, clipped_probability)
            .drop(_DEFAULT_RATE_COL)
        )

    def importances(self) -> list[float]:
        return self.forest.featureImportances.toArray().tolist()

    def refit(self, training: TrainingData) -> ForestModel:
        forest = self.forest
        return fit_forest(
            training, forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()
        )

    def save(self, folder: Location) -> None:
        self.forest.save(f"{folder}/forest")

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> ForestModel:
        return cls(RandomForestRegressionModel.load(f"{folder}/forest"))


def fit_tree(
    training: TrainingData,
    limits: TreeLimits = TreeLimits(),
    class_weight: str = BALANCED,
    without_fold: int | None = None,
    max_bins: int = MAX_BINS,
) -> TreeModel:
    """Fit a decision tree on the training data, optionally excluding one fold."""
    spark = training.rows.sparkSession
    full_tree = DecisionTreeRegressor(
        **_COLUMN_PARAMS,
        leafCol=_LEAF_COL,
        maxDepth=limits.max_depth,
        maxBins=max_bins,
        seed=SEED,
    ).fit(training.weighted(class_weight, without_fold))
    path = scratch_path(spark, "tree")
    full_tree.save(path)
    return TreeModel(full_tree, _load_tree_nodes(spark, path), limits, class_weight)


def fit_forest(
    training: TrainingData,
    trees: int = 100,
    max_depth: int = 10,
    max_bins: int = MAX_BINS,
) -> ForestModel:
    """Fit a class-balanced random forest on bootstrap samples, sampling sqrt(num features) features per split."""
    estimator = RandomForestRegressor(
        **_COLUMN_PARAMS,
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        checkpointInterval=PASSES_PER_CHECKPOINT,
        seed=SEED,
    )
    return ForestModel(estimator.fit(training.weighted(BALANCED)))


def _load_tree_nodes(spark: SparkSession, path: str) -> list[Node]:
    """Load a saved tree's nodes in preorder. MLlib exposes node row counts only in the saved model data."""
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "id",
        "rawCount",
        "least(greatest(round(prediction, 12), 0), 1)",
        "split.featureIndex",
        "gain * impurityStats[0]",
        "array_remove(array(leftChild, rightChild), -1)",
    )
    return [Node(*row[1:]) for row in sorted(nodes_df.collect())]
