"""Stable sharding with jump consistent hashing (Lamping and Veach, 2014), using native Spark expressions.

A row's shard depends only on its key and the number of shards, so no hash ring or lookup table is needed.
Going from n to n + 1 shards moves 1 / (n + 1) of the keys, all of them to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.frames import (
    make_unique_column_name,
    with_exclusive_prefix_sum,
    with_struct_fields,
)
from loanloom.sources.files import escape_glob

# The multiplier of the published algorithm's 64-bit linear congruential generator.
LCG_MULTIPLIER = 2862933555777941757
# A key jumps about ln(num_shards) times. Even with 2^31 shards, the chance of hitting this limit is below 1e-50.
MAX_JUMPS = 128
# Approximate total number of buckets used to number rows, so that no task has to sort an entire shard.
NUM_SORT_BUCKETS = 1 << 16
MAX_SHARDS = 1 << 20


def jump_hash(key: Column, num_shards: int) -> Column:
    """Return the 0-based shard for a 64-bit integer key. Negative keys are treated as unsigned."""
    if num_shards < 1:
        raise ValueError("There must be at least one shard")

    def make_state(rng_state: Column, shard: Column, target: Column) -> Column:
        return F.struct(
            rng_state.alias("random"), shard.alias("shard"), target.alias("target")
        )

    def jump(state: Column, _: Column) -> Column:
        jump_factor = 2.0**31 / (F.shiftrightunsigned(state["random"], 33) + 1)
        next_state = make_state(
            _next_random(state["random"]),
            state["target"],
            F.floor((state["target"] + 1) * jump_factor),
        )
        return F.when(state["target"] < num_shards, next_state).otherwise(state)

    zero = F.lit(0).cast("long")
    iterations = F.array_repeat(zero, min(num_shards, MAX_JUMPS))
    return F.aggregate(iterations, make_state(_next_random(key), zero, zero), jump)[
        "shard"
    ].cast("int")


def _next_random(value: Column) -> Column:
    """Compute `value * LCG_MULTIPLIER + 1` modulo 2^64, using 32-bit halves to avoid overflow in ANSI mode."""
    mask = 2**32 - 1
    # Treat both halves of the multiplier as signed to keep each product within 63 bits.
    factor_high = (LCG_MULTIPLIER + 2**31) >> 32
    factor_low = LCG_MULTIPLIER - (factor_high << 32)
    low = value.bitwiseAND(mask)
    high = F.shiftrightunsigned(value, 32)
    result_low = low * factor_low + 1
    result_high = (
        F.shiftright(result_low, 32)
        + (low * factor_high).bitwiseAND(mask)
        + (high * factor_low).bitwiseAND(mask)
    )
    return F.shiftleft(result_high, 32).bitwiseOR(result_low.bitwiseAND(mask))


def compute_shard(key: Column, num_shards: int) -> Column:
    """Return the shard for a key of any type. Keys are hashed as strings, so widening an id's type moves no rows."""
    return jump_hash(F.xxhash64(key.cast("string")), num_shards)


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Add `shard`, derived from the row's key, and `slot`, a contiguous 0-based index within the shard.

    Slots are ordered by a hash of the id, which randomizes row order within a shard and spreads the
    numbering of a hot key across tasks. All null keys go to one shard. Rows with the same key and id,
    whether exact duplicates or not, get adjacent slots in unspecified order. Texts pass through unchanged
    and do not affect the assignment, even if null or empty. Existing `shard` and `slot` columns are
    overwritten, and empty input stays empty.
    """
    if num_shards > MAX_SHARDS:
        raise ValueError(f"At most {MAX_SHARDS} shards are supported")
    temp_columns = shard, bucket, sort_key, slot = [
        make_unique_column_name(df, name)
        for name in ("shard", "section", "ticket", "slot")
    ]
    id_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit("slot"), column(id_column).cast("string")), 1
    )
    sharded = df.withColumns(
        {shard: compute_shard(column(key_column), num_shards), sort_key: id_hash}
    )
    sharded = sharded.withColumn(
        bucket,
        F.floor(F.col(sort_key) / 2.0**63 * max(NUM_SORT_BUCKETS // num_shards, 1)),
    )
    numbered = with_exclusive_prefix_sum(
        sharded, shard, bucket, [sort_key], F.lit(1), slot
    )
    return with_struct_fields(
        numbered, F.struct(F.col(shard).alias("shard"), F.col(slot).alias("slot"))
    ).drop(*temp_columns)


def write_shards(
    df: DataFrame,
    output_dir: str,
    num_shards: int,
    key_column: str = "doc_id",
    id_column: str = "doc_id",
) -> DataFrame:
    """Write the output of `assign_shards` as Parquet partitioned by `shard`, and read it back.

    `output_dir` must not exist yet. Each file holds consecutive slots in order.
    """
    sharded = assign_shards(df, num_shards, key_column, id_column)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(escape_glob(output_dir))
