"""Exact near-duplicate vector search that does almost all of its work on int8-quantized vectors.

Each group's vectors are partitioned into tiles of bounded size, and a task multiplies two quantized tiles.
Each vector stores the norm of its quantization error, which bounds the difference between the approximate
and true cosine similarity. Only pairs whose upper bound reaches the threshold are verified in double
precision, and only their full vectors are fetched. Cost is quadratic in the number of distinct vectors per group.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.components import connected_components
from loanloom.llm.frames import working_tables
from loanloom.operators.skew import salted_join
from loanloom.runtime import materialize

MAX_QUANTIZED_VALUE = 127
# Well above any double-precision rounding error in a cosine similarity or its upper bound.
ROUNDING_TOLERANCE = 1e-9

_TILE_PAIR_KEYS = ["group", "left_tile", "right_tile"]


@dataclass(frozen=True)
class QuantizedVectors:
    """Unit vectors approximated as `scales * codes`, with the L2 quantization error of each in `errors`."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantizedVectors:
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / MAX_QUANTIZED_VALUE
        codes = np.rint(unit_vectors / scales)
        return cls(
            codes.astype(np.int8),
            scales[:, 0],
            np.linalg.norm(unit_vectors - codes * scales, axis=1),
        )

    def cosine_ceilings(self, other: QuantizedVectors) -> np.ndarray:
        """Return an upper bound on the cosine similarity of every pair.

        With u = p + e and v = q + f, dot(u, v) - dot(p, q) = dot(e, v) + dot(p, f) <= |e| + (1 + |e|)|f|.
        """
        # Floats represent these integer sums exactly and, unlike integers, use BLAS for matrix multiplication.
        dtype = (
            np.float32
            if self.codes.shape[1] * MAX_QUANTIZED_VALUE**2 < 2**24
            else np.float64
        )
        upper_bounds = (
            self.codes.astype(dtype) @ other.codes.astype(dtype).T
        ) * self.scales[:, None]
        upper_bounds *= other.scales
        upper_bounds += np.outer(1 + self.errors, 1 + other.errors)
        upper_bounds -= 1 - ROUNDING_TOLERANCE
        return upper_bounds


def find_near_duplicate_vectors(
    df: DataFrame,
    threshold: float = 0.98,
    tile_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str = "label",
) -> DataFrame:
    """Match vectors within each group whose cosine similarity is greater than or equal to `threshold`.

    Returns one row per integer id, with `n_links` (number of direct matches), `component_id` (smallest
    reachable id) and `kept` (whether the id equals `component_id`). Other columns are ignored, regardless of name.

    A vector has no matches if its group is null, if it is null, empty or all zeros, or if it contains a null
    or non-finite value. Vectors of different dimensions never match. Identical vectors are deduplicated
    before comparison. Rows with a null id are dropped, duplicate ids resolve to the first row in
    (group, vector) order, and empty input produces an empty result.
    """
    content = F.struct(
        column(group_column).alias("label"), column(vector_column).alias("vector")
    )
    deduped_df = df.groupBy(column(id_column).cast("long").alias("id")).agg(
        F.min(content).alias("content")
    )
    with working_tables(df.sparkSession) as persist_result:
        vectors_df = materialize(
            deduped_df.dropna(subset="id").select("id", "content.*"), "vectors"
        )
        is_valid = F.col("label").isNotNull() & _is_finite_nonzero(F.col("vector"))
        valid_df = vectors_df.filter(is_valid)
        keys = ["label", "vector"]
        distinct_df = valid_df.groupBy(*keys).agg(
            F.min("id").alias("node"), F.count("*").alias("count")
        )
        nodes_df = materialize(
            _assign_tiles(materialize(distinct_df, "distinct-vectors"), tile_rows),
            "placed",
        )

        candidates_df = _find_candidates(
            materialize(_quantize_tiles(nodes_df), "tiles"), threshold
        )
        matches_df = materialize(
            _verify_candidates(
                candidates_df.join(nodes_df, ["group", "node"]), threshold
            ),
            "links",
        )
        degrees_df = matches_df.groupBy("node").agg(F.sum("links").alias("links"))
        components_df = connected_components(matches_df.select("node", "root"))
        clusters_df = nodes_df.join(degrees_df, "node", "left").join(
            components_df, "node", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.col("count") - 1
        clusters_df = clusters_df.select(
            *keys,
            n_links.alias("n_links"),
            F.coalesce("component", "node").alias("root"),
        )

        clustered_df = salted_join(
            valid_df, clusters_df, keys, ["id"], counts=nodes_df
        ).select("id", "n_links", "root")
        combined_df = clustered_df.union(
            vectors_df.filter(~is_valid).select("id", F.lit(0), "id")
        )
        result_df = combined_df.withColumn("kept", F.col("id") == F.col("root"))
        return persist_result(
            result_df.toDF(id_column, "n_links", "component_id", "kept"),
            "vector-classes",
        )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _assign_tiles(nodes_df: DataFrame, tile_rows: int) -> DataFrame:
    """Add each vector's `group` (same label and dimension), the group's number of `tiles`, and its `tile`."""
    with_width_df = nodes_df.withColumn("width", F.size("vector"))
    group_keys = ["label", "width"]
    groups_df = with_width_df.groupBy(*group_keys).agg(
        F.min("node").alias("group"), F.count("*").alias("count")
    )
    groups_df = materialize(
        groups_df.withColumn("tiles", F.ceil(F.col("count") / tile_rows)), "groups"
    )
    joined_df = salted_join(
        with_width_df, groups_df.drop("count"), group_keys, ["node"], counts=groups_df
    )
    return joined_df.withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")))


def _to_scaled_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to float64 rows, each scaled by a power of two so squaring avoids overflow and underflow."""
    matrix = (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(vectors), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _quantize_tiles(nodes_df: DataFrame) -> DataFrame:
    """Quantize the vectors and pack them into one row per tile."""
    keys = ["group", "tiles", "tile"]

    def pack_tile(tile: pa.Table) -> pa.Table:
        quantized = QuantizedVectors.of(_to_scaled_matrix(tile["vector"]))
        fields = {
            **vars(quantized),
            "codes": quantized.codes.tobytes(),
            "nodes": tile["node"].to_numpy(),
        }
        packed = pa.StructArray.from_arrays(
            [pa.array([value]) for value in fields.values()], list(fields)
        )
        return tile.select(keys).slice(0, 1).append_column("body", packed)

    body_schema = "struct<codes: binary, scales: array<double>, errors: array<double>, nodes: array<long>>"
    grouped = nodes_df.select(*keys, "node", "vector").groupBy(*keys)
    return grouped.applyInArrow(
        pack_tile, f"group long, tiles long, tile long, body {body_schema}"
    )


def _find_candidates(tiles_df: DataFrame, threshold: float) -> DataFrame:
    """For each tile pair within a group, return the vectors that may have a match in the other tile."""

    def unpack_tile(body: pa.StructScalar) -> tuple[np.ndarray, QuantizedVectors]:
        nodes, scales, errors = (
            body[name].values.to_numpy() for name in ("nodes", "scales", "errors")
        )
        codes = np.frombuffer(body["codes"].as_buffer(), np.int8).reshape(
            len(nodes), -1
        )
        return nodes, QuantizedVectors(codes, scales, errors)

    def find_candidate_nodes(
        left_body: pa.StructScalar, right_body: pa.StructScalar
    ) -> np.ndarray:
        (left_nodes, left), (right_nodes, right) = unpack_tile(left_body), unpack_tile(
            right_body
        )
        is_candidate = (left.cosine_ceilings(right) >= threshold) & (
            left_nodes[:, None] != right_nodes
        )
        return np.union1d(
            left_nodes[is_candidate.any(axis=1)], right_nodes[is_candidate.any(axis=0)]
        )

    @F.arrow_udf("array<long>")
    def find_candidates_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            list(map(find_candidate_nodes, left, right)), pa.list_(pa.int64())
        )

    left_df = tiles_df.select(
        "group", "tile", F.explode(F.sequence("tile", F.col("tiles") - 1)), "body"
    )
    right_df = tiles_df.select(
        "group", F.explode(F.sequence(F.lit(0), "tile")), "tile", "body"
    )
    pairs_df = left_df.toDF(*_TILE_PAIR_KEYS, "left").join(
        right_df.toDF(*_TILE_PAIR_KEYS, "right").hint("merge"), _TILE_PAIR_KEYS
    )
    return pairs_df.select(
        *_TILE_PAIR_KEYS, F.explode(find_candidates_udf("left", "right")).alias("node")
    )


def _verify_candidates(candidates_df: DataFrame, threshold: float) -> DataFrame:
    """Return each vector's match count (`links`) and smallest reachable node (`root`) within each tile pair.

    A near-duplicate cluster is therefore emitted as a star graph rather than as all pairwise edges.
    """

    def verify_tile_pair(table: pa.Table) -> pa.Table:
        nodes, row_counts, tile_ids = (
            table[name].to_numpy() for name in ("node", "count", "tile")
        )
        left, right = (
            np.flatnonzero(tile_ids == table[side][0].as_py())
            for side in ("left_tile", "right_tile")
        )
        vectors = _to_scaled_matrix(table["vector"])
        norms = np.linalg.norm(vectors, axis=1)
        is_candidate = (
            QuantizedVectors.of(vectors[left]).cosine_ceilings(
                QuantizedVectors.of(vectors[right])
            )
            >= threshold
        )
        if tile_ids[left[0]] == tile_ids[right[0]]:
            is_candidate = np.triu(is_candidate, 1)
        match_counts = np.zeros_like(nodes)
        roots = nodes.copy()
        for index, candidate_mask in zip(left, is_candidate):
            candidates = right[candidate_mask]
            similarities = (vectors[candidates] * vectors[index]).sum(axis=1) / (
                norms[candidates] * norms[index]
            )
            matches = candidates[similarities >= threshold]
            match_counts[index] += row_counts[matches].sum()
            match_counts[matches] += row_counts[index]
            if (roots[matches] != roots[index]).any():
                roots_to_merge = np.append(roots[matches], roots[index])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"node": nodes, "links": match_counts, "root": roots}).filter(
            match_counts > 0
        )

    grouped = candidates_df.select(
        *_TILE_PAIR_KEYS, "tile", "node", "count", "vector"
    ).groupBy(*_TILE_PAIR_KEYS)
    return grouped.applyInArrow(verify_tile_pair, "node long, links long, root long")
