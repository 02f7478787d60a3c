import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from loanloom.llm import jobs
from loanloom.llm.mixing import (
    assign_blocks_to_shards,
    mix_sources,
    compute_source_targets,
    split_quotas,
)
from tests.llm.corpus import split_words, with_clashing_columns
from tests.support import table, collect_sorted_tuples

SOURCE_DOCS_SCHEMA = "doc_id long, source string, text string"


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "empty": 0, "unweighted": 0}
    weights = {"a": 5, "b": 2, "c": 3, "empty": 1}
    assert compute_source_targets(sizes, weights) == {
        "a": 30,
        "b": 300,
        "c": 670,
        "empty": 0,
        "unweighted": 0,
    }
    assert (
        sum(compute_source_targets(sizes, weights, total_words=10**6).values()) == 3000
    )


def test_quota_split_is_exact_and_consistent_across_tasks():
    quotas = np.array([500, 0, 37, 1])
    full_split = list(split_quotas(quotas, 7, 3, range(7)))
    counts = np.array([shard_counts for _, _, shard_counts in full_split])
    assert (
        counts.sum(axis=0).tolist() == quotas.tolist()
        and np.ptp(counts.sum(axis=1)) <= 1
    )
    for shard, offsets, shard_counts in full_split:
        [(_, task_offsets, task_counts)] = split_quotas(
            quotas, 7, 3, range(shard, shard + 1)
        )
        assert (
            offsets.tolist()
            == task_offsets.tolist()
            == counts[:shard].sum(axis=0).tolist()
        )
        assert shard_counts.tolist() == task_counts.tolist()


def test_shard_counts_have_hypergeometric_mean_and_variance():
    samples = [
        next(split_quotas(np.array([30, 70]), 4, seed, range(2, 3)))[2][0]
        for seed in range(3000)
    ]
    assert np.mean(samples) == pytest.approx(7.5, abs=0.15)
    assert np.var(samples) == pytest.approx(25 * 0.3 * 0.7 * 75 / 99, rel=0.1)


def test_assigns_every_block_exactly_once(spark):
    quotas = [360, 0, 1, 97]
    assignments_df = assign_blocks_to_shards(spark, np.array(quotas), 20, seed=1)
    assert collect_sorted_tuples(assignments_df.drop("shard")) == [
        (n, block) for n, quota in enumerate(quotas) for block in range(quota)
    ]


def test_mix_meets_targets_in_every_shard_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 2400 + ["mid"] * 500 + [None] * 100
    docs_df = table(
        spark,
        SOURCE_DOCS_SCHEMA,
        *((n, source, "w " * rng.randint(1, 40)) for n, source in enumerate(sources)),
    )
    settings = {
        "weights": {"hot": 1, "mid": 1, None: 1},
        "shards": 4,
        "block_words": 30,
    }
    mix = mix_sources(docs_df, **settings)
    rows = mix.rows.collect()
    doc_counts = Counter(row.doc_id for row in rows)
    for source, size, target in mix.targets.collect():
        assert sum(row.size for row in rows if row.source == source) == pytest.approx(
            target, abs=20
        )
        sample_counts = {
            doc_counts[n]
            for n, doc_source in enumerate(sources)
            if doc_source == source
        }
        assert sample_counts == {np.floor(target / size), np.ceil(target / size)}
    for shard in range(4):
        shard_rows = sorted(
            (row for row in rows if row.shard == shard), key=lambda row: row.position
        )
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert np.mean(
            [row.source == "hot" for row in shard_rows[:300]]
        ) == pytest.approx(0.45, abs=0.1)
        assert {row.epoch for row in shard_rows} == {0, 1, 2}
    assert collect_sorted_tuples(
        mix_sources(docs_df.repartition(3), **settings).rows
    ) == collect_sorted_tuples(mix.rows)
    assert collect_sorted_tuples(
        mix_sources(docs_df, **settings, seed=1).rows
    ) != collect_sorted_tuples(mix.rows)


def test_handles_edge_case_rows_and_column_collisions(spark):
    sampled_rows = [
        (None, None, "one two"),
        (1, None, "three"),
        (1, None, "three"),
        (2, None, "long " * 300_000),
    ]
    docs_df = table(
        spark, SOURCE_DOCS_SCHEMA, *sampled_rows, (3, None, None), (4, "blank", "")
    )
    mix = mix_sources(
        with_clashing_columns(docs_df, "size", "number", "_draw", "_source"),
        jobs.cyclic_weights,
    )
    assert collect_sorted_tuples(
        mix.rows.select("doc_id", "source", "text", "size", "_draw")
    ) == [(*row, len(split_words(row[2])), "_draw") for row in sampled_rows]
    assert collect_sorted_tuples(mix.targets) == [
        (None, 300_004, 300_004.0),
        ("blank", 0, 0.0),
    ]


def test_handles_empty_input(spark):
    assert mix_sources(
        table(spark, SOURCE_DOCS_SCHEMA), jobs.cyclic_weights
    ).rows.isEmpty()


def test_job_meets_each_source_target_within_half_a_document(spark, medium_dir):
    docs_by_id = {
        row.doc_id: row for row in jobs.read_table(spark, medium_dir).collect()
    }
    by_source = defaultdict(list)
    for row in jobs.source_mix(spark, medium_dir).collect():
        assert row.size == len(split_words(docs_by_id[row.doc_id].text))
        assert row.taken in [row.size * epochs for epochs in range(4)]
        by_source[docs_by_id.pop(row.doc_id).source].append(row)
    assert not docs_by_id
    weights = {source: index % 3 + 1 for index, source in enumerate(sorted(by_source))}
    total_words = sum(row.size for rows in by_source.values() for row in rows)
    for source, rows in by_source.items():
        assert {row.source_size for row in rows} == {sum(row.size for row in rows)}
        assert rows[0].target == pytest.approx(
            total_words * weights[source] / sum(weights.values())
        )
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
