"""Mix sources to target weights, and split the mixture into shards that are each an unbiased sample of it.

Each source is read in a seeded order for as many epochs as it takes to reach its target, and that stream is
split into blocks. A binary tree over the shards then splits the sources' exact block quotas: each node
samples its left child's share from the multivariate hypergeometric distribution. This matches the
distribution of a global shuffle of all blocks, but lets each task compute its own shards from the seed. Each
shard takes its own range of each source's permuted blocks, and shuffles its documents locally.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.functions.columns import column
from loanloom.llm.batches import sizes_to_offsets
from loanloom.llm.frames import (
    make_unique_column_name,
    with_exclusive_prefix_sum,
    with_struct_fields,
    split_words,
)
from loanloom.operators.frames import create_local_df
from loanloom.runtime import materialize

Source = str | None
Weights = Mapping[Source, float]

# Limit on the number of sources, since one row per source is collected and broadcast.
MAX_SOURCES = 100_000
# Approximate number of sort buckets per epoch across all sources, so that no task sorts a whole source.
NUM_SORT_BUCKETS = 1 << 14
# NumPy's hypergeometric sampler needs a population under one billion. The block size grows to fit this limit.
MAX_BLOCKS = 1 << 29
MIN_SHARDS = 64
WORDS_PER_SHARD = 1 << 24


@dataclass(frozen=True)
class Mixture:
    """The result of mixing sources.

    `rows` holds the mixed rows, `sizes` each input row's `id`, `source` and `size`, and `targets` the
    `source_size` and `target` of each `source`.
    """

    rows: DataFrame
    sizes: DataFrame
    targets: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[Source]], Weights],
    total_words: int | None = None,
    max_epochs: int = 3,
    shards: int | None = None,
    block_words: int = 2048,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> Mixture:
    """Sample about `total_words` words (by default the total in `docs`), allocated across sources by weight.

    `weights` may be a function of the distinct sources, passed in code point order with null last. See
    `compute_source_targets` for the allocation. Documents are never split, so a source misses its target by
    at most half a document. Sampling is without replacement within each epoch of a source, for at most
    `max_epochs` epochs. By default there are enough `shards` for `WORDS_PER_SHARD` words each.

    Each output row has the columns of `docs` plus `size` in words, `epoch`, `shard` and `position` within
    the shard, replacing any columns with those names. The result is deterministic given the rows and seed.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled. Ids may be
    null or duplicated; rows with the same id, source and text are all counted and are sampled together. No
    other ties arise, since rows are ordered by a hash of id and text. Empty input produces an empty mixture.
    """
    spark = docs.sparkSession
    source = column(source_column).cast("string")
    text = column(text_column).cast("string")
    doc_hash = F.xxhash64(column(id_column), text)
    word_counts = docs.select(
        column(id_column), source, F.size(split_words(text)).cast("long"), doc_hash
    )
    sizes = materialize(word_counts.toDF("id", "source", "size", "identity"), "sizes")

    source_sizes = _collect_source_sizes(sizes)
    weights = weights(list(source_sizes)) if callable(weights) else weights
    targets = compute_source_targets(source_sizes, weights, total_words, max_epochs)
    source_rows = [
        (index, name, source_sizes[name], targets[name])
        for index, name in enumerate(source_sizes)
    ]
    sources = create_local_df(
        spark,
        source_rows,
        "number long, source string, source_size long, target double",
    )

    total_target = sum(targets.values())
    block_words = max(block_words, math.ceil(total_target / MAX_BLOCKS))
    quotas = np.array(
        [math.ceil(target / block_words) for target in targets.values()], np.int64
    )
    blocks = assign_blocks_to_shards(
        spark,
        quotas,
        shards or max(MIN_SHARDS, math.ceil(total_target / WORDS_PER_SHARD)),
        seed,
    )
    samples = _sample_to_target(sizes, sources, sum(source_sizes.values()), seed)
    assignments = samples.withColumn("block", F.expr(f"start div {block_words}")).join(
        blocks, ["number", "block"]
    )

    rows = _build_shuffled_shards(
        docs,
        F.struct(doc_hash.alias("identity"), source.alias("source")),
        assignments,
        seed,
    )
    return Mixture(rows, sizes.drop("identity"), sources.drop("number"))


def compute_source_targets(
    sizes: Mapping[Source, int],
    weights: Weights,
    total_words: int | None = None,
    max_epochs: int = 3,
) -> dict[Source, float]:
    """Allocate words by weight, capping each source at `max_epochs` times its size and redistributing the excess.

    A source without a weight gets a target of 0. If every source is capped, the targets fall short of the total.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("A source's weight cannot be negative")
    active_weights = {
        name: Fraction(weights[name]) for name in sizes if weights.get(name)
    }
    remaining_words = Fraction(
        sum(sizes.values()) if total_words is None else total_words
    )
    remaining_weight = sum(active_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for name in sorted(
        active_weights, key=lambda name: sizes[name] / active_weights[name]
    ):
        target = min(
            remaining_words * active_weights[name] / remaining_weight,
            max_epochs * sizes[name],
        )
        targets[name] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - active_weights[name]
    return targets


def _collect_source_sizes(sizes: DataFrame) -> dict[Source, int]:
    totals = (
        sizes.groupBy("source")
        .sum("size")
        .orderBy(F.asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(totals) > MAX_SOURCES:
        raise ValueError(
            f"At most {MAX_SOURCES} sources can be mixed; group them first"
        )
    return dict(totals)


def _sample_to_target(
    sizes: DataFrame, sources: DataFrame, corpus_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled document and epoch, with its word offset in the source's stream."""
    unique_docs = (
        sizes.filter("size > 0")
        .groupBy("source", "identity", "size")
        .agg(F.sum("size").alias("words"))
    )
    active_sources = F.broadcast(
        sources.filter("target > 0").withColumnRenamed("source", "name")
    )
    epochs = F.sequence(
        F.lit(0), F.ceil(F.col("target") / F.col("source_size")).cast("int") - 1
    )
    num_buckets = F.ceil(F.col("source_size") / max(corpus_words, 1) * NUM_SORT_BUCKETS)
    stream = (
        unique_docs.join(active_sources, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("ticket", F.xxhash64(F.lit(seed), "identity", "epoch"))
        .withColumn(
            "section", F.col("epoch") * num_buckets + F.pmod("ticket", num_buckets)
        )
    )
    with_offsets = with_exclusive_prefix_sum(
        stream,
        "number",
        "section",
        ["ticket", "identity", "size"],
        F.col("words"),
        "start",
    )
    return with_offsets.filter(F.col("start") + F.col("words") / 2 <= F.col("target"))


def _build_shuffled_shards(
    docs: DataFrame, join_key: Column, assignments: DataFrame, seed: int
) -> DataFrame:
    """Emit each row of `docs` once per assignment matching its `join_key`, in a seeded order within its shard."""
    key_column = make_unique_column_name(docs, "key")
    sample_column = make_unique_column_name(docs, "draw")
    lookup = assignments.select(
        F.struct("identity", "source"), F.struct("size", "epoch", "shard")
    ).toDF(key_column, sample_column)
    sort_key = F.xxhash64(
        F.lit(seed), F.lit("position"), key_column, f"{sample_column}.epoch"
    )
    position = (
        F.row_number()
        .over(Window.partitionBy(f"{sample_column}.shard").orderBy(sort_key))
        .cast("long")
        - 1
    )
    joined = docs.withColumn(key_column, join_key).join(lookup, key_column)
    return with_struct_fields(
        joined, F.col(sample_column).withField("position", position)
    ).drop(key_column, sample_column)


def assign_blocks_to_shards(
    spark: SparkSession, quotas: np.ndarray, shards: int, seed: int
) -> DataFrame:
    """Assign a `shard` to every `block` of every source `number`. Shard sizes differ by at most one block."""
    strides = np.array([_find_coprime_stride(quota) for quota in quotas], np.int64)
    shifts = np.random.default_rng(seed).integers(np.maximum(quotas, 1))

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard_range = range(batch["id"][0].as_py(), batch["id"][-1].as_py() + 1)
            for shard, offsets, counts in split_quotas(
                quotas, shards, seed, shard_range
            ):
                source_ids = np.repeat(np.arange(len(quotas)), counts)
                sample_indices = (
                    np.arange(len(source_ids))
                    + (offsets - sizes_to_offsets(counts)[:-1])[source_ids]
                )
                block_ids = (
                    sample_indices * strides[source_ids] + shifts[source_ids]
                ) % quotas[source_ids]
                yield pa.record_batch(
                    {
                        "number": source_ids,
                        "block": block_ids,
                        "shard": np.full(len(block_ids), shard, "i4"),
                    }
                )

    return spark.range(shards).mapInArrow(
        assign_blocks, "number long, block long, shard int"
    )


def split_quotas(
    quotas: np.ndarray, shards: int, seed: int, shard_range: range
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each non-empty shard in `shard_range` with its per-source block offsets and block counts.

    An offset is the number of blocks assigned to all earlier shards. Each node's split is seeded by its
    range of shards, so every task that visits the node computes the same split.
    """
    total_blocks = int(quotas.sum())
    stack = [(0, shards, np.zeros_like(quotas), quotas)]
    while stack:
        low, high, offsets, counts = stack.pop()
        if high <= shard_range.start or low >= shard_range.stop or not counts.any():
            continue
        if high - low == 1:
            yield low, offsets, counts
            continue
        middle = (low + high) // 2
        left_size = total_blocks * middle // shards - total_blocks * low // shards
        left_counts = np.random.default_rng(
            [seed, low, high]
        ).multivariate_hypergeometric(counts, left_size)
        stack += [
            (middle, high, offsets + left_counts, counts - left_counts),
            (low, middle, offsets, left_counts),
        ]


def _find_coprime_stride(num_blocks: int) -> int:
    """Return a stride that visits every block once, near the golden section to spread consecutive samples evenly."""
    golden_stride = round(num_blocks * (math.sqrt(5) - 1) / 2)
    return next(
        stride for stride in count(golden_stride) if math.gcd(stride, num_blocks) == 1
    )
