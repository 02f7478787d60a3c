"""Distributed ranking within a few very large groups, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.runtime import materialize


def rank_within(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's zero-based `position` within its group, and the `group_size`.

    Intended for a small number of groups, such as classes or features, and an `order_by` without ties.
    Rows are range-partitioned, then sorted and numbered within each partition. A table of offsets, with
    one row per partition and group, converts those numbers to positions.
    """
    numbered_df = materialize(
        df.repartitionByRange(group_col, *order_by)
        .sortWithinPartitions(group_col, *order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_number": F.monotonically_increasing_id(),
            }
        ),
        "ranked",
    )
    group_window = Window.partitionBy("_group")
    preceding_row_count = F.sum("_rows").over(
        group_window.orderBy("_of_range")
    ) - F.col("_rows")
    offsets_df = (
        numbered_df.groupBy(
            F.col(group_col).alias("_group"), F.col("_range").alias("_of_range")
        )
        .agg(F.count("*").alias("_rows"), F.min("_number").alias("_first"))
        .withColumn("_shift", preceding_row_count - F.col("_first"))
        .withColumn("group_size", F.sum("_rows").over(group_window))
    )
    join_condition = F.col(group_col).eqNullSafe(F.col("_group")) & (
        F.col("_range") == F.col("_of_range")
    )
    return numbered_df.join(F.broadcast(offsets_df), join_condition).select(
        *df.columns,
        (F.col("_number") + F.col("_shift")).alias("position"),
        "group_size",
    )
