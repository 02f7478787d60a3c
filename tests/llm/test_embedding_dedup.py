import math

import numpy as np
import pytest

from loanloom.llm import jobs, jobs_sql
from loanloom.llm.embedding_dedup import QuantizedVectors, find_near_duplicate_vectors
from tests.llm.corpus import find_connected_components, with_clashing_columns
from tests.support import assert_same_rows, query_duckdb, table, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [1, 2, 64, 1500])
def test_cosine_upper_bound_is_valid_and_tight(width):
    rng = np.random.default_rng(width)
    gaussian = rng.normal(size=(150, width))
    heavy_tailed = rng.standard_cauchy(size=(150, width))
    vectors = np.vstack([gaussian, heavy_tailed])
    quantized = QuantizedVectors.of(vectors)
    bound_gap = quantized.cosine_ceilings(quantized) - compute_cosine_similarities(
        vectors
    )
    assert quantized.codes.dtype == np.int8
    assert bound_gap.min() >= 0 and bound_gap[:150, :150].max() < 0.03


def test_near_threshold_pairs_across_tiles_match_brute_force(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 16))
    vectors = centroids[rng.integers(12, size=500)] + rng.normal(
        scale=0.2, size=(500, 16)
    )
    vectors = np.vstack([vectors, np.tile(vectors[0], (300, 1))])
    labels = (rng.random(800) < 0.05).astype(int)
    adjacency = (
        (compute_cosine_similarities(vectors) >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(800, dtype=bool)
    )
    component_ids = find_connected_components(
        range(800), np.argwhere(adjacency).tolist()
    )
    vectors_df = table(
        spark, VECTORS_SCHEMA, *zip(range(800), vectors.tolist(), labels.tolist())
    )
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(vectors_df, tile_rows=60)
    ) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(800)
    ]


def test_handles_edge_case_vectors_ties_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ] * 2
    rows = [
        *[(0, [1.0, 0.0], 1)] * 2,
        (1, [4.0, 3.0], 1),
        (2, [3.0, -4.0], 1),
        (3, [1.0, 0.0, 0.0], 1),
        *((n, [1.0, 0.0], None) for n in (4, 5)),
        (6, [1e300, 1e300], 2),
        (7, [1e-300, 1e-300], 2),
        (None, [1.0, 0.0], 1),
        *((10 + n, vector, 1) for n, vector in enumerate(invalid_vectors)),
    ]
    vectors_df = with_clashing_columns(
        table(spark, VECTORS_SCHEMA, *rows), "id", "node", "count", "kept"
    )
    component_ids = {0: 0, 1: 0, 6: 6, 7: 6}
    assert collect_sorted_tuples(
        find_near_duplicate_vectors(vectors_df, threshold=0.8)
    ) == [
        (
            n,
            int(n in component_ids),
            component_ids.get(n, n),
            component_ids.get(n, n) == n,
        )
        for n in (*range(8), *range(10, 22))
    ]


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(table(spark, VECTORS_SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, large_dir):
    expected = query_duckdb(large_dir, jobs_sql.EMBEDDING_NEAR_DUPLICATES)
    assert_same_rows(jobs.embedding_near_duplicates(spark, large_dir), expected)
