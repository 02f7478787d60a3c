"""Salted joins that distribute hot keys across tasks, regardless of the session configuration."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.operators.frames import create_local_df

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, so there are at most MAX_HOT_KEYS hot keys.
MAX_HOT_KEYS = 10_000
# Lower bound on the target number of rows per salt bucket.
MIN_SALT_BUCKET_ROWS = 256

# In a many-to-many join, a key is hot above MAX_UNSALTED_ROWS rows. The hottest key is split into
# SALT_BUCKETS_PER_TASK buckets per task, so that hash partitioning balances the load across tasks.
MAX_UNSALTED_ROWS = 32
SALT_BUCKETS_PER_TASK = 32

# Approximate row count at which a key is too large for one task, and the sample fraction used to estimate it.
SKEW_THRESHOLD_ROWS = 20_000
SKEW_SAMPLE_FRACTION = 0.001

SALT, _SALTS = "_salt", "_salts"


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: Sequence[str],
    salt_columns: Sequence[Column | str],
    how: str = "inner",
    counts: DataFrame | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the hot keys of `left_df`.

    Left rows with a hot key are assigned to salt buckets by a hash of `salt_columns`, and matching right
    rows are replicated to each bucket. Other keys are joined as usual. If the workload per key is known,
    pass it as `counts`: one row per key, with a `count` column. Otherwise `left_df` is scanned again to
    compute it. Pass the result of `find_hot_keys` as `hot` to reuse it across joins.
    """
    if hot is None:
        hot = find_hot_keys(
            left_df.groupBy(*join_keys).count() if counts is None else counts, join_keys
        )
    salted_df, replicated_df = salt_join_inputs(
        left_df, right_df, hot.toDF(*join_keys, _SALTS), list(join_keys), salt_columns
    )
    return salted_df.join(replicated_df, [*join_keys, SALT], how).drop(SALT)


@dataclass(frozen=True)
class HotKeys:
    """The most frequent values of an integer join key, computed once and reused across joins."""

    key: str
    slices: DataFrame | None = None
    tasks: int = 0

    @classmethod
    def of(cls, df: DataFrame, key: str) -> HotKeys:
        spark = df.sparkSession
        num_tasks = max(
            int(spark.conf.get("spark.sql.shuffle.partitions")),
            spark.sparkContext.defaultParallelism,
        )
        counts_df = df.groupBy(key).count().filter(F.col("count") > MAX_UNSALTED_ROWS)
        hot_key_counts = counts_df.orderBy(F.desc("count"), key).take(MAX_HOT_KEYS)
        if not hot_key_counts:
            return cls(key)
        buckets_per_row = min(
            SALT_BUCKETS_PER_TASK * num_tasks / hot_key_counts[0]["count"],
            SALT_BUCKETS_PER_TASK,
        )
        bucket_counts = [
            (value, math.ceil(buckets_per_row * count))
            for value, count in hot_key_counts
        ]
        return cls(
            key,
            create_local_df(spark, bucket_counts, f"{key} long, {_SALTS} long"),
            num_tasks,
        )

    def join(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str = "inner",
        multiplies: bool = False,
    ) -> DataFrame:
        """Perform an inner or left join on `key`, salting the hot keys.

        Spark sizes tasks by their input, so it cannot anticipate a small input producing a huge output.
        Set `multiplies` for a join that fans out on hot keys, to repartition it across all tasks.
        """
        if self.slices is None:
            return left_df.join(right_df, self.key, how)
        salted_df, replicated_df = salt_join_inputs(
            left_df,
            right_df,
            self.slices,
            [self.key],
            list(map(column, left_df.columns)),
        )
        if multiplies:
            salted_df = salted_df.repartition(self.tasks, self.key, SALT)
        return salted_df.join(replicated_df, [self.key, SALT], how).drop(SALT)


def salt_join_inputs(
    left_df: DataFrame,
    right_df: DataFrame,
    hot: DataFrame,
    join_keys: list[str],
    salt_columns: Sequence[Column | str],
) -> tuple[DataFrame, DataFrame]:
    """Assign each left row a salt bucket in `SALT`, and replicate each right row across its key's buckets."""
    hot = F.broadcast(hot)
    num_buckets = F.coalesce(_SALTS, F.lit(1))
    salted_df = left_df.join(hot, join_keys, "left").withColumn(
        SALT, F.pmod(F.xxhash64(*salt_columns), num_buckets)
    )
    replicated_df = right_df.join(hot, join_keys, "left").withColumn(
        SALT, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_df.drop(_SALTS), replicated_df.drop(_SALTS)


def is_skewed_key(df: DataFrame, key: str) -> Column:
    """Return whether a row's `key` is too frequent for one task. Based on a sample, so use only for partitioning."""
    sample_counts_df = (
        df.select(key).sample(SKEW_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    skewed_df = sample_counts_df.filter(
        F.col("count") > SKEW_THRESHOLD_ROWS * SKEW_SAMPLE_FRACTION
    ).orderBy(F.desc("count"), key)
    skewed_keys = [value for value, _ in skewed_df.take(MAX_HOT_KEYS)]
    if not skewed_keys:
        return F.lit(False)
    return column(key).isNull() | column(key).isin(
        [value for value in skewed_keys if value is not None]
    )


def find_hot_keys(counts: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Return keys that need multiple salt buckets, with their bucket counts. The small result is computed eagerly."""
    rows_per_bucket = counts.agg(
        F.greatest(F.sum("count") / MAX_HOT_KEYS, F.lit(MIN_SALT_BUCKET_ROWS))
    ).scalar()
    candidates_df = counts.filter(F.col("count") > MIN_SALT_BUCKET_ROWS)
    hot_keys_df = candidates_df.select(
        *join_keys, F.ceil(F.col("count") / rows_per_bucket).alias(_SALTS)
    ).filter(F.col(_SALTS) > 1)
    return counts.sparkSession.createDataFrame(
        hot_keys_df.toArrow(), hot_keys_df.schema
    )
