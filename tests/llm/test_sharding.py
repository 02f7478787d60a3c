import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from loanloom.llm import jobs
from loanloom.llm.sharding import assign_shards, jump_hash, compute_shard, write_shards
from loanloom.runtime import settings
from tests.llm.corpus import DOCS_SCHEMA, uses_python_udf, with_clashing_columns
from tests.support import LARGE_TABLE_CONF, table, collect_sorted_tuples


def reference_jump_hash(key: int, num_buckets: int) -> int:
    bucket, next_bucket = -1, 0
    while next_bucket < num_buckets:
        bucket = next_bucket
        key = (key * 2862933555777941757 + 1) % 2**64
        next_bucket = int((bucket + 1) * (2**31 / ((key >> 33) + 1)))
    return bucket


def assert_contiguous_slots(rows) -> None:
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(shard_sizes) for n in range(shard_sizes[s])
    ]


def test_jump_hash_matches_reference_implementation(spark):
    rng = random.Random(0)
    keys = [
        0,
        1,
        -1,
        2**32 - 1,
        2**63 - 1,
        -(2**63),
        *(rng.getrandbits(64) - 2**63 for _ in range(500)),
    ]
    bucket_counts = (1, 2, 40, 1000, 2**31 - 1)
    result_df = table(spark, "key long", *keys).select(
        "key", *(jump_hash(F.col("key"), n) for n in bucket_counts)
    )
    assert collect_sorted_tuples(result_df) == [
        (key, *(reference_jump_hash(key, n) for n in bucket_counts))
        for key in sorted(keys)
    ]


def test_shards_are_balanced_and_adding_a_shard_moves_minimal_rows(spark):
    moves = (
        spark.range(41_000)
        .groupBy(compute_shard(F.col("id"), 40), compute_shard(F.col("id"), 41))
        .count()
        .collect()
    )
    assert all(new_shard in (old_shard, 40) for old_shard, new_shard, _ in moves)
    assert all(
        880 < row_count < 1120
        for old_shard, new_shard, row_count in moves
        if old_shard == new_shard
    )
    assert (
        880
        < sum(row_count for _, new_shard, row_count in moves if new_shard == 40)
        < 1120
    )


def test_slot_assignment_for_skewed_key_is_parallel_and_independent_of_partitioning(
    spark,
):
    skewed_df = spark.range(6000).selectExpr(
        "id AS doc_id", "if(id < 5000, 'hot', string(id)) AS host"
    )
    with settings(spark, LARGE_TABLE_CONF):
        sharded_rows = (
            assign_shards(skewed_df, 5, "host")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_contiguous_slots(sharded_rows)
    assert max(Counter(row.task for row in sharded_rows).values()) < 1500
    assert sorted(row[:4] for row in sharded_rows) == collect_sorted_tuples(
        assign_shards(skewed_df.repartition(3), 5, "host")
    )


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "b"),
        (2, "b"),
        (3, "long " * 500_000),
    ]
    result_df = assign_shards(
        with_clashing_columns(
            table(spark, DOCS_SCHEMA, *rows), "shard", "_slot", "_ticket"
        ),
        3,
    )
    sharded_rows = result_df.collect()
    assert_contiguous_slots(sharded_rows)
    assert collect_sorted_tuples(result_df.select("doc_id", "text", "_slot")) == [
        (*row, "_slot") for row in rows
    ]
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 4


def test_handles_empty_input(spark, tmp_path):
    assert write_shards(
        table(spark, DOCS_SCHEMA), str(tmp_path / "shards"), 3
    ).isEmpty()


def test_job_manifest_describes_shard_files(spark, medium_dir, tmp_path):
    docs_df = jobs.read_table(spark, medium_dir)
    texts = {
        doc_id: text.encode()
        for doc_id, text in docs_df.select("doc_id", "text").collect()
    }
    manifest_rows = jobs.jump_hash_shards(
        spark, medium_dir, str(tmp_path / "shards")
    ).collect()
    assert_contiguous_slots(manifest_rows)
    assert sorted(row.doc_id for row in manifest_rows) == sorted(texts)
    for row in manifest_rows:
        key = xxh64_intdigest(str(row.doc_id).encode(), seed=42)
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(key, 40),
            reference_jump_hash(key, 41),
        )
        assert (row.size, row.text_crc32) == (
            len(texts[row.doc_id]) + 16,
            zlib.crc32(texts[row.doc_id]),
        )
    for file in tmp_path.glob("shards/shard=*/*.parquet"):
        slots = pq.ParquetFile(file).read()["slot"].to_pylist()
        assert slots == list(range(slots[0], slots[-1] + 1))
    assert not uses_python_udf(assign_shards(docs_df, 40))
