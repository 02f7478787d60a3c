"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.operators.skew import find_hot_keys, salted_join
from loanloom.runtime import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with its `component`, the smallest node id reachable from it.

    `pairs_df` is an edge list with two integer columns. Each iteration sets every node's parent to its smallest
    neighbor, shortcuts the parent pointers and moves all other edges to the parents (Liu and Tarjan, 2019).
    The edge count never increases, and the components converge to star graphs after about log2(diameter)
    iterations, each of which is materialized in shared storage.
    """
    edges_df = _edges(pairs_df, *map(F.col, pairs_df.columns))
    while True:
        nodes_df = _aggregate_neighbors(edges_df)
        unconverged_count = F.count_if(
            (F.col("parent") < F.col("node")) & (F.col("count") > 1)
        )
        if not nodes_df.agg(unconverged_count).first()[0]:
            return nodes_df.select("node", F.col("parent").alias("component"))
        hot_keys = find_hot_keys(nodes_df, ["node"])
        for key, other_key in (("high", "low"), ("low", "high")):
            edges_df = salted_join(
                edges_df,
                nodes_df.drop("count").toDF(key, f"{key}_parent"),
                [key],
                [other_key],
                hot=hot_keys,
            )
        is_parent_edge = F.col("low") == F.col("high_parent")
        new_high = F.when(is_parent_edge, F.col("high")).otherwise(F.col("high_parent"))
        edges_df = _edges(edges_df, new_high, F.col("low_parent"))


def _edges(pairs_df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return materialize(
        pairs_df.filter(src != dst).select(*endpoints).distinct(), "edges"
    )


def _aggregate_neighbors(edges_df: DataFrame) -> DataFrame:
    """Return each node with its parent (the minimum of itself and its neighbors) and its degree."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, low, low, low) AS (node, parent)"
    )
    agg_exprs = F.min("parent").alias("parent"), F.count("*").alias("count")
    return materialize(endpoints_df.groupBy("node").agg(*agg_exprs), "nodes")
