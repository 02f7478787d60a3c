import random
from collections import Counter

from pyspark.sql import functions as F

from loanloom.llm import jobs, jobs_sql
from loanloom.llm.line_rules import LineRules, clean_lines
from loanloom.llm.text_statistics import with_text_statistics
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents,
    prose,
    uses_python_udf,
    split_words,
    with_clashing_columns,
)
from tests.support import assert_same_rows, query_duckdb, table, collect_sorted_tuples

# Synthetic web page lines, each mapped to the first rule it fails (None if it passes).
LINE_CASES = {
    "The bridge opened in May.": None,
    'She asked, "Is it safe?"': None,
    "It held. See note 4": None,
    "橋は五月に開通した。": None,
    "It cost $5, or 3% of the fund.": None,
    " \t": None,
    "Home | News | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    " Read more... ": "navigation",
    "We use COOKIES to improve this site.": "boilerplate",
    "The privacy policy came up in court. " * 10: None,
    "A heading without an end": "punctuation",
    "version 1.2": "punctuation",
    "buy### now$$$ cheap***.": "punctuation",
    "WIN!! BIG!! NOW!!": "punctuation",
}


def test_first_failure_returns_expected_rule(spark):
    result_df = make_documents(spark, LINE_CASES).select(
        "text", LineRules().first_failure(F.col("text"))
    )
    assert dict(result_df.collect()) == LINE_CASES


def test_flags_documents_by_fraction_of_text_removed(spark):
    rows = [
        (0, "Good one.\n\nMenu\nFine."),
        (1, "Yes.\nMenu"),
        (2, "No.\nMenu"),
        (3, None),
        (4, ""),
        (5, " \n"),
    ]
    long_text = prose(1, 30_000)
    docs_df = table(
        spark, DOCS_SCHEMA, (None, "Yes."), *rows, (6, long_text + "\nHome"), rows[1]
    )
    cleaned_df = clean_lines(with_clashing_columns(docs_df, "kept", "_result"))
    assert collect_sorted_tuples(
        cleaned_df.select(
            "doc_id", "clean_text", "navigation_lines", "lost_share", "kept"
        )
    ) == [
        (None, "Yes.", 0, 0.0, True),
        (0, "Good one.\n\nFine.", 1, 4 / 18, True),
        *[(1, "Yes.", 1, 0.5, True)] * 2,
        (2, "No.", 1, 4 / 7, False),
        (3, None, 0, 0.0, False),
        (4, "", 0, 0.0, False),
        (5, " \n", 0, 0.0, False),
        (6, long_text, 1, 4 / (len(long_text) - 29_999 + 4), True),
    ]
    assert cleaned_df.first()["_result"] == "_result"


def compute_text_stats(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "a\n", "é😀#\t", " \x0b", "\r\n"]
    texts = [None, "", "a " * 8, "a " * 9, prose(1, 4000) * 2]
    texts += ["".join(rng.choices(parts, k=rng.randrange(70))) for _ in range(200)]
    assert collect_sorted_tuples(
        with_text_statistics(make_documents(spark, texts)).drop("text")
    ) == [(doc_id, *compute_text_stats(text)) for doc_id, text in enumerate(texts)]


def test_handles_empty_input(spark):
    assert with_text_statistics(clean_lines(table(spark, DOCS_SCHEMA))).isEmpty()


def test_job_matches_reference_sql_and_keeps_clean_documents_without_python_udfs(
    spark, medium_dir
):
    result_df = jobs.line_quality_rules(spark, medium_dir)
    expected = query_duckdb(medium_dir, jobs_sql.TEXT_STATISTICS)
    assert_same_rows(result_df.select(expected.column_names), expected)
    assert not uses_python_udf(result_df)
    labeled_df = result_df.join(jobs.read_table(spark, medium_dir, "labels"), "doc_id")
    assert (
        labeled_df.filter("kept != (quality = 1 AND NOT base_failed)").count()
        <= 0.01 * labeled_df.count()
    )
