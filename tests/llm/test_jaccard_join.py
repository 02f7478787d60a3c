import random
from fractions import Fraction
from itertools import combinations

import pytest

from loanloom.llm import jobs, jobs_sql
from loanloom.llm.jaccard_join import JaccardJoin
from loanloom.llm.prefix_filter import PrefixFilter
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    prose,
    find_connected_components,
    split_words,
    with_clashing_columns,
    make_words,
)
from tests.support import assert_same_rows, query_duckdb, table, collect_sorted_tuples


def make_shingles(text: str | None, width: int = 5) -> set:
    tokens = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def make_near_duplicate_texts() -> list[str]:
    """Generate clusters of near-duplicates by slightly editing earlier texts, so many pairs lie near any threshold."""
    rng = random.Random(0)
    texts = [
        make_words(cluster_id, rng.choice([3, 8, 30, 90])) for cluster_id in range(20)
    ]
    for edit in range(260):
        text = list(rng.choice(texts))
        start = rng.choice([0, len(text) - 1, rng.randrange(len(text))])
        text[start : start + rng.randint(0, 2)] = make_words(
            1000 + edit, rng.randint(1, 3)
        )
        texts.append(text)
    return list(dict.fromkeys(map(" ".join, texts)))


def brute_force_similar_pairs(
    texts: list[str], threshold: float, width: int
) -> list[tuple]:
    sets = [make_shingles(text, width) for text in texts]
    overlaps = [
        (b, a, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    ]
    return sorted(
        pair for pair in overlaps if Fraction(*pair[2:]) >= Fraction(str(threshold))
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.3, 2)])
def test_pairs_match_brute_force(spark, threshold, width):
    texts = make_near_duplicate_texts()
    pairs_df, members_df = JaccardJoin(threshold, width).pairs(
        make_documents(spark, [*texts, texts[3]])
    )
    assert collect_sorted_tuples(pairs_df) == brute_force_similar_pairs(
        texts, threshold, width
    )
    assert collect_sorted_tuples(members_df.filter("doc_id != node")) == [
        (len(texts), len(make_shingles(texts[3], width)), 3)
    ]


def test_classes_match_brute_force(spark):
    texts = make_near_duplicate_texts()
    component_ids = find_connected_components(
        range(len(texts)),
        (pair[:2] for pair in brute_force_similar_pairs(texts, 0.75, 5)),
    )
    assert collect_sorted_tuples(
        JaccardJoin().classes(make_documents(spark, texts))
    ) == [
        (n, len(make_shingles(text)), component_ids[n]) for n, text in enumerate(texts)
    ]


def test_prefix_is_extended_while_next_tokens_are_rare(spark):
    all_rare = [(node, 20, list(range(100, 120))) for node in (0, 1)]
    partly_common = [(node, 20, [*range(200, 206), *range(14)]) for node in (2, 3)]
    all_common = [(node, 14, list(range(14))) for node in range(4, 100)]
    sets_df = table(
        spark,
        "node long, size long, shingles array<long>",
        *all_rare,
        *partly_common,
        *all_common,
    )
    prefixes_df = (
        PrefixFilter(Fraction(3, 4), 8)
        .postings(sets_df)
        .groupBy("entry.node", "entry.level")
        .count()
    )
    assert collect_sorted_tuples(prefixes_df.filter("node IN (0, 2)")) == [
        (0, 3, 8),
        (2, 1, 6),
    ]


def test_longer_prefix_requires_more_shared_tokens(spark):
    entry_type = "struct<size: long, node: long, place: long, level: long>"
    shared_counts = {(1, 3): 2, (2, 3): 3, (3, 1): 1}
    rows = [
        ((20, 0, n, 3), (20, node, n, level))
        for (node, level), count in shared_counts.items()
        for n in range(count)
    ]
    token_matches_df = table(spark, f"entry {entry_type}, other {entry_type}", *rows)
    assert collect_sorted_tuples(
        PrefixFilter(Fraction(3, 4), 8).candidates(token_matches_df)
    ) == [(2, 0), (3, 0)]


def test_verification_count_is_linear_for_large_duplicate_clusters(spark, monkeypatch):
    candidate_counts = []
    original_verify = PrefixFilter.verify

    def verify_spy(self, candidates, sets):
        candidate_counts.append(candidates.count())
        return original_verify(self, candidates, sets)

    monkeypatch.setattr(PrefixFilter, "verify", verify_spy)
    base_words = make_words(1, 120)
    edit_positions = [random.Random(n).sample(range(120), n % 4) for n in range(900)]
    near_duplicates = [
        " ".join(
            f"edit{n}" if i in edit_positions[n] else word
            for i, word in enumerate(base_words)
        )
        for n in range(900)
    ]
    classes_df = JaccardJoin().classes(
        make_documents(spark, [*near_duplicates, *[prose(2)] * 900])
    )
    assert collect_sorted_tuples(classes_df.groupBy("component_id").count()) == [
        (0, 900),
        (900, 900),
    ]
    assert sum(candidate_counts) < 5 * 900


def test_handles_edge_case_rows_ties_and_column_collisions(spark):
    long_text = prose(1, 10_000)
    retained_rows = [
        (None, "a b"),
        (1, None),
        (2, None),
        (3, ""),
        (4, " "),
        (5, "a b"),
        (7, "a b c"),
        (8, "É b"),
        (9, "é b"),
    ]
    retained_rows += [(10, "1 2 3 4 5 6 7"), (12, "1 2 3 4 5 6"), (13, long_text)]
    duplicate_rows = [
        (5, "a b"),
        (6, " A\n\tB "),
        (11, "1 2 3 4 5 6 7 8"),
        (14, f"New start. {long_text}"),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOCS_SCHEMA, *retained_rows, *duplicate_rows),
        "id",
        "node",
        "digest",
        "_digest",
    )
    result_df = JaccardJoin().deduplicate(docs_df)
    assert result_df.columns == docs_df.columns
    assert collect_sorted_tuples(result_df.select("doc_id", "text", "_digest")) == [
        (*row, "_digest") for row in retained_rows
    ]


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(table(spark, DOCS_SCHEMA)).isEmpty()


def test_job_matches_reference_sql(spark, medium_dir):
    assert_same_rows(
        jobs.jaccard_classes(spark, medium_dir),
        query_duckdb(medium_dir, jobs_sql.JACCARD_CLASSES),
    )
