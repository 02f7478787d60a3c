"""Matrix products batched across optimization problems that share the same rows within a task."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# With at least this many problems, it is faster to select each sparse feature's nonzero rows once for all of them.
MIN_PROBLEMS_TO_BATCH = 4

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def batch_matmul(
    matrices: Sequence[np.ndarray], shared_matrix: np.ndarray
) -> list[np.ndarray]:
    """Multiply each of `matrices` by `shared_matrix`, reading it only once."""
    return np.split(
        np.vstack(matrices) @ shared_matrix,
        np.cumsum([len(matrix) for matrix in matrices])[:-1],
    )


def accumulate_hessians(
    hessians: np.ndarray,
    problem_indices: Sequence[int],
    dense_block: np.ndarray,
    curvatures: np.ndarray,
) -> None:
    """Add the rows' curvature-weighted outer products to the lower triangle of each selected problem's Hessian.

    Features are ordered by descending frequency. The trailing sparse features use only their nonzero rows.
    """
    num_dense = block_size = dense_block.shape[1]
    if len(problem_indices) >= MIN_PROBLEMS_TO_BATCH:
        is_nonzero = np.ascontiguousarray((dense_block != 0).T)
        num_dense = np.count_nonzero(is_nonzero.mean(axis=1) > 0.5)
        for col_idx in range(num_dense, block_size):
            row_idx = np.flatnonzero(is_nonzero[col_idx])
            submatrix = dense_block[row_idx, : col_idx + 1]
            hessians[problem_indices, col_idx, : col_idx + 1] += (
                curvatures[:, row_idx] * submatrix[:, -1]
            ) @ submatrix
    dense_features = np.ascontiguousarray(dense_block[:, :num_dense])
    scaled = np.empty_like(dense_features)
    for i, curvature in zip(problem_indices, curvatures):
        np.multiply(dense_features, np.sqrt(curvature)[:, None], out=scaled)
        hessians[i, :num_dense, :num_dense] += scaled.T @ scaled
