import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm.line_dedup import remove_aligned_blocks
from loanloom.llm.patience import patience_diff
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents,
    prose,
    make_sentence,
    with_clashing_columns,
)
from tests.support import table, collect_sorted_tuples

items = st.lists(st.integers(0, 6), max_size=14)


@given(items, items)
def test_alignment_pairs_equal_items_in_order_and_is_maximal(left, right):
    matches = patience_diff(left, right)
    assert all(left[i] == right[j] for i, j in matches)
    for (a, b), (c, d) in pairwise([(-1, -1), *matches, (len(left), len(right))]):
        assert a < c and b < d
        assert not set(left[a + 1 : c]) & set(right[b + 1 : d])


@given(st.permutations(range(7)))
def test_unique_items_yield_longest_common_subsequence(shuffled):
    lcs_length = max(
        n
        for n in range(8)
        if any(list(c) == sorted(c) for c in combinations(shuffled, n))
    )
    assert len(patience_diff(shuffled, list(range(7)))) == lcs_length


def test_alignment_prefers_unique_anchor_over_repeated_lines():
    assert patience_diff("a}}}Ub", "cU}}}d") == [(4, 1)]


def make_multiline_text(*parts) -> str:
    return "\n".join(
        make_sentence(part) if isinstance(part, int) else part for part in parts
    )


CASES = {
    "original": (
        make_multiline_text(1, 2, "Yes.", 3, 4, 5),
        make_multiline_text(1, 2, "Yes.", 3, 4, 5),
    ),
    "full copy": (make_multiline_text(1, 2, "Yes.", 3, 4, 5), ""),
    "short line inside a block": (
        make_multiline_text(10, 2, "Yes.", 3, 11),
        make_multiline_text(10, 11),
    ),
    "short line alone": (
        make_multiline_text(12, "Yes.", 13),
        make_multiline_text(12, "Yes.", 13),
    ),
    "edited copy": (
        make_multiline_text(1, 14, "Yes.", 3, 15, 5),
        make_multiline_text(14, 15),
    ),
    "swapped blocks": (
        make_multiline_text(5, 16, 2, "Yes.", 3),
        make_multiline_text(16),
    ),
    "reversed copy": (make_multiline_text(5, 4, 3, "Yes.", 2, 1), "Yes."),
    "block pasted twice": (
        make_multiline_text(2, "Yes.", 21, 2, "Yes.", 2, "Yes."),
        make_multiline_text(21),
    ),
    "two sources": (make_multiline_text(12, 17, 4), make_multiline_text(17)),
    "blank lines and padding": (
        make_multiline_text("", f"  {make_sentence(3)}\r", "", 4, "", 18),
        make_multiline_text("", "", 18),
    ),
    "repeats within one document": (
        make_multiline_text(19, 19),
        make_multiline_text(19, 19),
    ),
    "null": (None, None),
    "empty": ("", ""),
    "very long": (prose(7, 20_000), prose(7, 20_000)),
    "very long copy": (
        make_multiline_text(20, prose(7, 20_000)),
        make_multiline_text(20),
    ),
}


@pytest.fixture(scope="module")
def cleaned(spark):
    rows_by_id = collect_by_id(
        remove_aligned_blocks(
            make_documents(spark, (text for text, _ in CASES.values()))
        )
    )
    return {name: rows_by_id[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_removes_expected_lines(cleaned, case):
    original, expected = CASES[case]
    assert cleaned[case].text == expected
    assert cleaned[case].removed_chars == len(original or "") - len(expected or "")


def test_blocks_report_position_in_source_document(cleaned):
    row = cleaned["short line inside a block"]
    assert (row.removed_lines, [tuple(block) for block in row.blocks]) == (
        3,
        [(1, 3, 0, 1)],
    )


def test_deduplicates_large_group_without_rare_shared_lines(spark):
    shared_block = make_multiline_text(*(make_sentence(line, 3) for line in range(6)))
    result_df = remove_aligned_blocks(
        make_documents(
            spark, (make_multiline_text(shared_block, 100 + n) for n in range(700))
        )
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == [
        (
            n,
            (
                make_multiline_text(100 + n)
                if n
                else make_multiline_text(shared_block, 100)
            ),
        )
        for n in range(700)
    ]


def make_short_lines(topic: str) -> list[str]:
    return [f"Line {n} of the {topic} short passage" for n in range(12)]


@pytest.mark.parametrize("copies", [31, 32, 1000])
def test_removes_adjacent_passages_from_different_sources_for_any_copy_count(
    spark, copies
):
    first = make_multiline_text(*make_short_lines("first"))
    second = make_multiline_text(*make_short_lines("other"))
    result_df = remove_aligned_blocks(
        make_documents(
            spark, [first, second, *[make_multiline_text(first, second)] * copies]
        )
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == list(
        enumerate([first, second, *[""] * copies])
    )


def test_removes_duplicates_whose_short_lines_first_appear_non_contiguously(spark):
    passage = make_short_lines("copied")
    interleaved = make_multiline_text(
        *(make_multiline_text(line, n) for n, line in enumerate(passage))
    )
    contiguous = make_multiline_text(*passage)
    result_df = remove_aligned_blocks(
        make_documents(spark, [interleaved, *[contiguous] * 5])
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == list(
        enumerate([interleaved, contiguous, "", "", "", ""])
    )


def test_removes_overlapping_blocks_that_are_disjoint_in_source_document(spark):
    texts = [
        make_multiline_text("Yes.", 1, 2, 1, "No."),
        make_multiline_text("Yes.", 1, "No."),
    ]
    row = collect_by_id(remove_aligned_blocks(make_documents(spark, texts)))[1]
    assert (row.text, row.removed_lines) == ("", 3)
    assert [tuple(block) for block in row.blocks] == [(0, 1, 0, 0), (1, 2, 0, 3)]


@pytest.mark.parametrize("min_chars", [20, 50, 120])
def test_short_line_removal_matches_brute_force(spark, min_chars):
    rng = random.Random(min_chars)
    line_pool = [
        letter * length
        for letter, length in zip("abcdefgh", (1, 4, 9, 16, 25, 25, 49, 50))
    ]
    texts = [rng.choices(line_pool, k=rng.randint(1, 25)) for _ in range(200)]
    rows_by_id = collect_by_id(
        remove_aligned_blocks(
            make_documents(spark, (make_multiline_text(*text) for text in texts)),
            min_chars,
        )
    )
    seen = set()
    for doc_id, text in enumerate(texts):
        runs = {
            (a, b): make_multiline_text(*text[a:b])
            for a, b in combinations(range(len(text) + 1), 2)
        }
        duplicate_ranges = [
            range(a, b)
            for (a, b), run in runs.items()
            if run in seen and len("".join(text[a:b])) >= min_chars
        ]
        removed_indices = set().union(*duplicate_ranges)
        assert rows_by_id[doc_id].text == make_multiline_text(
            *(line for n, line in enumerate(text) if n not in removed_indices)
        )
        assert rows_by_id[doc_id].removed_lines == len(removed_indices)
        for first, last, source_id, source_start in rows_by_id[doc_id].blocks:
            assert source_id < doc_id
            assert (
                text[first : last + 1]
                == texts[source_id][source_start : source_start + last + 1 - first]
            )
        seen.update(runs.values())


def test_removes_long_lines_in_any_order_iff_seen_in_earlier_document(spark):
    rng = random.Random(0)
    long_lines = [make_sentence(n, 20) for n in range(6000)]
    texts = [rng.choices(long_lines[: 5 * n + 5], k=12) for n in range(60)]
    texts += [long_lines, long_lines[::-1], long_lines[-1:] * 6000]
    seen, expected = set(), []
    for text in texts:
        expected.append(
            make_multiline_text(*(line for line in text if line not in seen))
        )
        seen.update(text)
    result_df = remove_aligned_blocks(
        make_documents(spark, (make_multiline_text(*text) for text in texts))
    )
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_handles_null_ids_duplicate_rows_and_column_collisions(spark):
    rows = [
        (None, make_multiline_text(1)),
        (1, make_multiline_text(1)),
        (1, make_multiline_text(1)),
        (1, make_multiline_text(1, 2)),
        (2, make_multiline_text(2, 3)),
        (2, make_multiline_text(2, 3)),
    ]
    docs_df = with_clashing_columns(
        table(spark, DOCS_SCHEMA, *rows), "doc", "version", "_doc", "_result", "blocks"
    )
    result_df = remove_aligned_blocks(docs_df)
    assert collect_sorted_tuples(result_df.select("doc_id", "text")) == [
        *rows[:4],
        (2, make_multiline_text(3)),
        (2, make_multiline_text(3)),
    ]
    assert collect_sorted_tuples(
        result_df.select("doc", "_doc", "_result").distinct()
    ) == [("doc", "_doc", "_result")]
    assert result_df.columns.count("blocks") == 1


def test_handles_empty_input(spark):
    assert remove_aligned_blocks(table(spark, DOCS_SCHEMA)).isEmpty()
