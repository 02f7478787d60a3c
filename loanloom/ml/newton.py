"""Batched Newton solver for multiple L2-regularized logistic regressions on the same dataset.

Lending features are strongly collinear, so MLlib's L-BFGS needs hundreds of passes over the table for
each fit. Newton's method needs six to ten, and each pass is shared by all grid search candidates and folds.
Each task sums the loss and its derivatives over its sparse rows; the partial sums are aggregated on the cluster.

The full Hessian is never built. Each pass computes a dense block for the most frequent features, the diagonal
for the others, and Hessian-vector products with recent steps; a BFGS update with those products corrects for the
remaining entries. The result size per problem is therefore linear in the number of features.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.ml.encoding import FEATURES_COL
from loanloom.ml.products import accumulate_hessians, batch_matmul
from loanloom.ml.split import FOLD_COL
from loanloom.names import COPIES_COL, LABEL_COL
from loanloom.runtime import materialize, scratch_scope

# A fit has converged when the predicted relative decrease in its objective falls below this value.
TOLERANCE = 1e-7

# The loss of a badly predicted outlier has almost no curvature, so an undamped Newton step would overshoot.
# Each row's curvature is therefore floored at this fraction of its residual. The fraction decays every step.
INITIAL_DAMPING = 0.5
DAMPING_DECAY = 0.3

# Maximum number of features in the dense Hessian block, and of past steps used for Hessian-vector products.
BLOCK_FEATURES = 160
STEP_HISTORY_SIZE = 8

# Maximum number of upstream tasks whose partial sums are merged by a single task.
FAN_IN = 64

# Maximum rows per chunk, so that the chunk's matrix stays in the CPU cache across all problems.
MATRIX_ROWS = 1024


@dataclass(frozen=True)
class OptimizationProblem:
    """Minimize weighted log loss, excluding `without_fold`, plus the L2 term `penalty` / 2 * ||w||^2."""

    penalty: float
    class_weights: Sequence[float]
    without_fold: int | None
    start: Sequence[float]


def solve(
    rows: DataFrame,
    nonzero_counts: np.ndarray,
    problems: Sequence[OptimizationProblem],
    max_iterations: int,
) -> list[np.ndarray]:
    """Return each problem's fitted coefficients, followed by its unregularized intercept.

    `nonzero_counts` holds the number of rows in which each feature is nonzero.
    """
    block = np.append(
        np.argsort(-nonzero_counts, kind="stable")[:BLOCK_FEATURES], len(nonzero_counts)
    )
    states = [_OptimizerState(problem, block) for problem in problems]
    with scratch_scope(rows.sparkSession):
        packed_df = materialize(_pack_vectors(rows), "packed")
        num_partitions = packed_df.rdd.getNumPartitions()
        for _ in range(max_iterations):
            active_states = [state for state in states if not state.finished]
            if not active_states:
                break
            for state, sums in zip(
                active_states,
                _tree_aggregate(
                    _task_sums(packed_df, block, active_states), num_partitions
                ),
            ):
                state.advance(sums)
    return [state.trial if state.finished else state.best for state in states]


def get_vector_entries() -> tuple[Column, Column]:
    """Return the `indices` and `values` columns of the feature vector, whether sparse or dense."""
    vector = F.unwrap_udt(FEATURES_COL)
    indices = F.coalesce(
        vector["indices"], F.sequence(F.lit(0), F.size(vector["values"]) - 1)
    )
    return indices.alias("indices"), vector["values"].alias("values")


def _pack_vectors(rows: DataFrame) -> DataFrame:
    """Serialize vector indices and values to binary columns, so each pass can copy them without decoding."""

    def to_binary(list_array: pa.ListArray) -> pa.Array:
        flat_values = list_array.flatten().to_numpy()
        offsets = (
            list_array.offsets.to_numpy() - list_array.offsets[0].as_py()
        ) * flat_values.itemsize
        return pa.Array.from_buffers(
            pa.binary(),
            len(list_array),
            [None, pa.py_buffer(offsets), pa.py_buffer(flat_values)],
        )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [*map(to_binary, batch.columns[:2]), *batch.columns[2:]],
                batch.schema.names,
            )

    scalar_cols = (
        F.col(LABEL_COL).cast("int"),
        F.col(FOLD_COL).cast("int"),
        F.col(COPIES_COL).cast("double"),
    )
    sparse_df = rows.select(*get_vector_entries(), *scalar_cols)
    return sparse_df.mapInArrow(
        pack_batches,
        f"indices binary, values binary, {LABEL_COL} int, {FOLD_COL} int, {COPIES_COL} double",
    )


class _OptimizerState:
    """Solver state for one problem: the best point so far, the next trial point and the step history."""

    def __init__(self, problem: OptimizationProblem, block: np.ndarray):
        self.problem, self.block = problem, block
        self.best = self.trial = np.array(problem.start, dtype=float)
        self.ridge = np.append(np.full(len(self.trial) - 1, problem.penalty), 0.0)
        self.steps = np.zeros((0, len(self.trial)))
        self.objective = math.inf
        self.damping = INITIAL_DAMPING
        self.finished = False

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step from the trial point, or backtrack halfway to the best if the objective increased."""
        objective = sums[0] + self.ridge @ self.trial**2 / 2
        if objective > self.objective:
            self.trial = (self.best + self.trial) / 2
            return
        vectors, upper_triangle = np.split(
            sums[1:], [(2 + len(self.steps)) * len(self.trial)]
        )
        diagonal, loss_gradient, *hessian_products = vectors.reshape(
            -1, len(self.trial)
        )
        gradient = loss_gradient + self.ridge * self.trial
        step = self._divide_by_hessian(
            gradient, diagonal, upper_triangle, hessian_products
        )
        self.best, self.objective = self.trial, objective
        self.trial = self.best - step
        self.steps = np.vstack([step, self.steps])[:STEP_HISTORY_SIZE]
        self.damping *= DAMPING_DECAY
        self.finished = gradient @ step / 2 <= TOLERANCE * objective

    def _divide_by_hessian(
        self,
        gradient: np.ndarray,
        diagonal: np.ndarray,
        upper_triangle: np.ndarray,
        hessian_products: list[np.ndarray],
    ) -> np.ndarray:
        """Apply the approximate inverse Hessian to `gradient` using the L-BFGS two-loop recursion.

        The dense block and diagonal form the initial approximation. If they are exact, so is the result.
        """
        curvature_pairs = [
            (step, product + self.ridge * step)
            for step, product in zip(self.steps, hessian_products)
        ]
        residual, alphas = gradient, []
        for step, product in curvature_pairs:
            alphas.append(step @ residual / (step @ product))
            residual = residual - alphas[-1] * product
        hessian = np.diag(self.ridge[self.block])
        hessian[np.triu_indices_from(hessian)] += upper_triangle
        result = residual / (diagonal + self.problem.penalty)
        result[self.block] = np.linalg.solve(
            hessian + np.triu(hessian, 1).T, residual[self.block]
        )
        for (step, product), alpha in zip(reversed(curvature_pairs), reversed(alphas)):
            result += (alpha - product @ result / (step @ product)) * step
        return result


def _task_sums(
    sparse: DataFrame, block: np.ndarray, descents: Sequence[_OptimizerState]
) -> DataFrame:
    """Compute one flat array of partial sums per partition and problem.

    Array layout: loss, Hessian diagonal, gradient, Hessian-vector products, upper triangle of the block.
    """
    problem_params = [
        (
            np.vstack([state.trial, state.steps]),
            np.array(state.problem.class_weights),
            state.problem.without_fold,
            state.damping,
        )
        for state in descents
    ]
    num_coefficients = len(descents[0].trial)
    block_index_by_feature = np.full(num_coefficients, -1)
    block_index_by_feature[block] = np.arange(len(block))

    def accumulate_batch(
        batch: pa.RecordBatch,
        fold: int,
        totals: Sequence[list[np.ndarray]],
        hessians: np.ndarray,
    ) -> None:
        index_bytes, value_bytes = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns[:2]
        )
        feature_idx, values = np.frombuffer(
            b"".join(index_bytes), np.int32
        ), np.frombuffer(b"".join(value_bytes))
        y = batch[LABEL_COL].to_numpy()
        frequencies = batch[COPIES_COL].to_numpy()
        row_idx = np.repeat(
            np.arange(len(y)),
            pc.binary_length(batch[0]).to_numpy() // feature_idx.itemsize,
        )
        block_idx = block_index_by_feature.take(feature_idx)
        # Features outside the block map to the last column, which is then overwritten with the intercept term.
        dense_block = np.zeros((len(y), len(block)))
        off_block_idx = np.flatnonzero(block_idx < 0)
        dense_block[row_idx, block_idx], dense_block[:, -1] = values, 1.0
        row_idx, feature_idx, values = (
            row_idx[off_block_idx],
            feature_idx[off_block_idx],
            values[off_block_idx],
        )
        problem_indices = [
            i
            for i, (*_, held_out_fold, _) in enumerate(problem_params)
            if fold != held_out_fold
        ]
        if not problem_indices:
            return
        block_products = batch_matmul(
            [problem_params[i][0][:, block] for i in problem_indices], dense_block.T
        )
        curvatures, all_row_factors = [], []
        for i, block_product in zip(problem_indices, block_products):
            (vectors, class_weights, _, damping), (loss, diagonal, feature_sums) = (
                problem_params[i],
                totals[i],
            )
            row_products = block_product + [
                np.bincount(row_idx, values * v[feature_idx], len(y)) for v in vectors
            ]
            log_odds = row_products[0]
            weight = class_weights[y] * frequencies
            softplus = np.logaddexp(0.0, log_odds)
            p = np.exp(log_odds - softplus)
            curvature = weight * np.maximum(p * (1 - p), damping * np.abs(p - y))
            row_factors = np.vstack([weight * (p - y), curvature * row_products[1:]])
            feature_sums += [
                np.bincount(feature_idx, values * factor[row_idx], num_coefficients)
                for factor in row_factors
            ]
            diagonal += np.bincount(
                feature_idx, values**2 * curvature[row_idx], num_coefficients
            )
            loss += weight @ (softplus - y * log_odds)
            curvatures.append(curvature)
            all_row_factors.append(row_factors)
        for i, block_product in zip(
            problem_indices, batch_matmul(all_row_factors, dense_block)
        ):
            totals[i][-1][:, block] += block_product
        accumulate_hessians(
            hessians, problem_indices, dense_block, np.array(curvatures)
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_size = len(block)
        totals = [
            list(map(np.zeros, (1, num_coefficients, vectors.shape)))
            for vectors, *_ in problem_params
        ]
        hessians = np.zeros((len(problem_params), block_size, block_size))
        for batch in batches:
            folds = batch[FOLD_COL].fill_null(-1).to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                for offset in range(0, len(fold_batch), MATRIX_ROWS):
                    accumulate_batch(
                        fold_batch.slice(offset, MATRIX_ROWS), fold, totals, hessians
                    )
        upper_indices = np.triu_indices(block_size)
        sums = [
            np.concatenate([*map(np.ravel, parts), hessian.T[upper_indices]])
            for parts, hessian in zip(totals, hessians)
        ]
        yield pa.record_batch(
            {"problem": pa.array(range(len(sums)), pa.int32()), "sums": sums}
        )

    return sparse.mapInArrow(aggregate_partition, "problem int, sums array<double>")


def _tree_aggregate(partial_sums_df: DataFrame, num_partitions: int) -> np.ndarray:
    """Merge partial sums by tree aggregation, returning one row of totals per problem."""
    sum_expr = Summarizer.sum(F.col("sums")).alias("sums")
    sums_df = partial_sums_df.select(
        "problem",
        array_to_vector("sums").alias("sums"),
        F.spark_partition_id().alias("part"),
    )
    while num_partitions > FAN_IN:
        num_partitions = math.ceil(num_partitions / FAN_IN)
        sums_df = sums_df.groupBy(
            "problem", (F.col("part") % num_partitions).alias("part")
        ).agg(sum_expr)
    totals_df = (
        sums_df.groupBy("problem")
        .agg(sum_expr)
        .select("problem", vector_to_array("sums").alias("sums"))
    )
    return np.stack(totals_df.toArrow().sort_by("problem")["sums"].to_numpy())
