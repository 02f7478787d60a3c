from itertools import product

import pytest
from hypothesis import given
from hypothesis import strategies as st

from loanloom.llm import jobs, jobs_sql
from loanloom.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from loanloom.llm.licenses import scan_licenses
from loanloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_documents,
    prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, query_duckdb, table, collect_sorted_tuples

tokens = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@given(
    st.lists(tokens, min_size=1, max_size=3), st.lists(st.integers(0, 3), max_size=16)
)
def test_suffix_automaton_matches_brute_force(templates, text):
    longest_lengths = [0] * len(text)
    maximal_matches = []
    for template_id, template in enumerate(templates):
        for end, template_end in product(
            range(1, len(text) + 1), range(1, len(template) + 1)
        ):
            length = 0
            while (
                length < min(end, template_end)
                and text[end - 1 - length] == template[template_end - 1 - length]
            ):
                length += 1
            longest_lengths[end - 1] = max(longest_lengths[end - 1], length)
            is_right_maximal = (
                end == len(text)
                or text[end : end + 1] != template[template_end : template_end + 1]
            )
            if is_right_maximal and length >= min(3, len(template)):
                maximal_matches.append((template_id, end, template_end, length))
    automaton = SuffixAutomaton(templates)
    assert [
        length for _, length in automaton.matching_statistics(text)
    ] == longest_lengths
    assert sorted(automaton.maximal_matches(text, 3)) == sorted(maximal_matches)


def get_notice_text(label: str) -> str:
    return next(
        template.text for template in NOTICE_TEMPLATES if template.label == label
    )


CASES = {
    "commented out": (
        "".join(f"// {word.upper()}\n" for word in get_notice_text("bsd").split()),
        ["bsd"],
    ),
    "reworded": (
        get_notice_text("mit")
        .replace("any person", "anyone at all who is")
        .replace("merge, ", ""),
        ["mit"],
    ),
    "a fragment only": (get_notice_text("mit")[:200], []),
    "halves far apart": (
        get_notice_text("mit")[:260] + prose(1) + get_notice_text("mit")[260:],
        [],
    ),
    "the closest of similar notices": (get_notice_text("lgpl"), ["lgpl"]),
    "the shorter of similar notices": (
        get_notice_text("gpl").replace("version 3", "version 2"),
        ["gpl"],
    ),
    "twice in a row": (
        get_notice_text("isc") + " " + get_notice_text("isc"),
        ["isc", "isc"],
    ),
    "short notices": (
        "Licensed under CC BY-NC-SA 4.0. SPDX-License-Identifier: MPL-2.0",
        ["cc-by-nc-sa", "mpl"],
    ),
    "at the end of a long text": (
        prose(2, 30_000) + " " + get_notice_text("unlicense"),
        ["unlicense"],
    ),
    "no licence": (prose(3), []),
}


@pytest.fixture(scope="module")
def scanned(spark):
    rows_by_id = collect_by_id(
        scan_licenses(make_documents(spark, (text for text, _ in CASES.values())))
    )
    return {name: rows_by_id[doc_id].license_spans for doc_id, name in enumerate(CASES)}


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_notices(scanned, case):
    assert [span.label for span in scanned[case] if not span.is_name] == CASES[case][1]


def test_span_reports_coverage_and_breaks_ties_by_template_order(spark):
    words = [f"w{n}" for n in range(30)]
    text = " ".join(["x", "x", *words[2:12], "y", *words[14:29], "z"])
    templates = [
        LicenseTemplate(label, " ".join(words)) for label in ("first", "second")
    ]
    [span] = (
        scan_licenses(make_documents(spark, [text]), templates).first().license_spans
    )
    assert tuple(span) == (2, 27, "first", False, 0, 2, 28, 25, 25 / 30)


def test_handles_edge_case_rows_and_column_collisions(spark):
    rows = [
        (None, "mit"),
        (1, "license"),
        (2, None),
        (3, ""),
        *[(4, "é MIT_license, mit\nLicense É")] * 2,
    ]
    result_df = scan_licenses(
        with_clashing_columns(
            table(spark, DOCS_SCHEMA, *rows).coalesce(1), "n_words", "_result"
        )
    )
    assert collect_sorted_tuples(
        result_df.select("doc_id", "n_words", "license_spans.first_word")
    ) == [
        (None, 1, []),
        (1, 1, []),
        (2, 0, []),
        (3, 0, []),
        *[(4, 6, [1, 3])] * 2,
    ]


def test_handles_empty_input_and_batch_without_words(spark):
    assert scan_licenses(table(spark, DOCS_SCHEMA)).isEmpty()
    assert collect_sorted_tuples(scan_licenses(make_documents(spark, [None]))) == [
        (0, None, 0, [])
    ]


def test_job_matches_reference_sql_and_only_adds_labels(spark, medium_dir):
    result_df = jobs.license_scan(spark, medium_dir)
    expected = query_duckdb(medium_dir, jobs_sql.NAMED_LICENSES)
    assert_same_rows(result_df.select(expected.column_names), expected)
    rows = result_df.filter("labels != ''").collect()
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert any(row.labels != row.base_labels for row in rows) and all(
        0 < row.score <= 1 for row in rows
    )
