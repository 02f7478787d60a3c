"""Training data preparation and class weights that correct for class imbalance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.ml.encoding import FEATURES_COL
from loanloom.ml.split import FOLD_COL
from loanloom.names import COPIES_COL, LABEL_COL

WEIGHT_COL = "class_weight"
BALANCED = "balanced"
UNWEIGHTED = "none"

# Tree sampling depends on partitioning and row order. For reproducibility, training rows are always
# repartitioned and sorted by a hash, with a partition count that depends only on the row count.
ROW_HASH_COL = "row_hash"
ROWS_PER_PARTITION = 250_000
MIN_PARTITIONS = 8


def with_balanced_weights(df: DataFrame, label_col: str = LABEL_COL) -> DataFrame:
    """Add a `class_weight` column that gives each class equal total weight and sums to the row count."""
    class_counts = df.groupBy(label_col).count().collect()
    weights = _compute_balanced_weights([count for _, count in class_counts])
    weight_exprs = [
        F.when(F.col(label_col).eqNullSafe(label), weight)
        for (label, _), weight in zip(class_counts, weights)
    ]
    return df.withColumn(
        WEIGHT_COL, F.coalesce(*weight_exprs, F.lit(None).cast("double"))
    )


def _compute_balanced_weights(class_sizes: list[int]) -> list[float]:
    return [sum(class_sizes) / (len(class_sizes) * size) for size in class_sizes]


@dataclass(frozen=True)
class TrainingData:
    """Encoded training rows, with row counts per fold and class and nonzero counts per feature.

    Methods that accept `without_fold` exclude that fold.
    """

    rows: DataFrame
    sizes: Mapping[tuple[int, int], int]

    @classmethod
    def of(cls, encoded_df: DataFrame) -> TrainingData:
        """Build training data from the labelled rows of `encoded_df`.

        Missing columns default to a single fold, a frequency of 1 and a hash of the features and label.
        """
        defaults = {
            FOLD_COL: F.lit(0),
            COPIES_COL: F.lit(1),
            ROW_HASH_COL: F.xxhash64(FEATURES_COL, LABEL_COL),
        }
        missing_cols = {
            name: default
            for name, default in defaults.items()
            if name not in encoded_df.columns
        }
        labelled_df = (
            encoded_df.filter(F.isnotnull(LABEL_COL))
            .withColumns(missing_cols)
            .select(FEATURES_COL, LABEL_COL, *defaults)
        )
        counts = (
            labelled_df.groupBy(FOLD_COL, LABEL_COL).agg(F.sum(COPIES_COL)).collect()
        )
        training = cls(
            labelled_df, {(fold, label): count for fold, label, count in counts}
        )
        if not all(training.class_sizes()):
            raise ValueError("Training needs both defaulted and repaid applications")
        return training

    @cached_property
    def usage(self) -> np.ndarray:
        """Nonzero count per feature. Computed lazily, as it scans every vector and tree models do not need it."""
        group_counts = (
            self.rows.groupBy(FOLD_COL, LABEL_COL)
            .agg(Summarizer.numNonZeros(F.col(FEATURES_COL)))
            .collect()
        )
        return sum(nonzero_counts.toArray() for *_, nonzero_counts in group_counts)

    @property
    def width(self) -> int:
        """The number of encoded features."""
        return len(self.usage)

    def class_sizes(self, without_fold: int | None = None) -> list[int]:
        """Return the row counts of the repaid and defaulted classes."""
        label_counts = [
            (label, count)
            for (fold, label), count in self.sizes.items()
            if fold != without_fold
        ]
        return [
            sum(count for label, count in label_counts if label == class_label)
            for class_label in (0, 1)
        ]

    def class_weights(
        self, class_weight: str, without_fold: int | None = None
    ) -> list[float]:
        """Return the weights of the repaid and defaulted classes."""
        if class_weight == BALANCED:
            return _compute_balanced_weights(self.class_sizes(without_fold))
        if class_weight == UNWEIGHTED:
            return [1.0, 1.0]
        raise ValueError(
            f"class_weight must be {BALANCED!r} or {UNWEIGHTED!r}, not {class_weight!r}"
        )

    def weighted(self, class_weight: str, without_fold: int | None = None) -> DataFrame:
        """Return the rows with a `class_weight` column, partitioned and sorted independently of storage layout."""
        repaid_weight, defaulted_weight = self.class_weights(class_weight, without_fold)
        partitioned_df = self._dealt(self._partitions(without_fold))
        train_df = (
            partitioned_df
            if without_fold is None
            else partitioned_df.filter(F.col(FOLD_COL) != without_fold)
        )
        return train_df.withColumn(
            WEIGHT_COL,
            F.when(F.col(LABEL_COL) == 1, defaulted_weight).otherwise(repaid_weight)
            * F.col(COPIES_COL),
        )

    @contextmanager
    def dealt_once(self, folds: Iterable[int]) -> Iterator[None]:
        """Temporarily cache the repartitioned rows so `weighted` calls excluding any of `folds` share a shuffle."""
        cached_dfs = [
            self._dealt(num_partitions).persist()
            for num_partitions in set(map(self._partitions, folds))
        ]
        try:
            for cached_df in cached_dfs:
                cached_df.count()
            yield
        finally:
            for cached_df in cached_dfs:
                cached_df.unpersist()

    def in_fold(self, fold: int) -> DataFrame:
        return self.rows.filter(F.col(FOLD_COL) == fold)

    def _partitions(self, without_fold: int | None) -> int:
        return max(
            MIN_PARTITIONS,
            math.ceil(sum(self.class_sizes(without_fold)) / ROWS_PER_PARTITION),
        )

    def _dealt(self, num_partitions: int) -> DataFrame:
        return self.rows.repartition(num_partitions, ROW_HASH_COL).sortWithinPartitions(
            ROW_HASH_COL
        )
