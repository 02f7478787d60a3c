"""Pre-checking labels for irregular whitespace before evaluating any regex."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from loanloom.functions.validity import has_repeated_whitespace
from loanloom.operators import cleaning, quality
from tests.support import table, collect_sorted_tuples, values

# Synthetic test data: each kind of whitespace, plus an invalid UTF-8 byte.
BYTE_FRAGMENTS = [
    b"",
    b"a",
    b" ",
    b"\t",
    b"\n",
    b"\v",
    b"\f",
    b"\r",
    b"\x1c",
    b"\xc2\xa0",
    b"\xff",
]


@pytest.mark.parametrize("other_columns", [0, 8])
def test_whitespace_normalization_and_detection_match_regex_results(
    spark, other_columns
):
    raw_df = table(
        spark,
        "raw binary",
        None,
        *map(b"".join, product(BYTE_FRAGMENTS, repeat=3)),
        b"a  b",
        b" a b ",
    )
    labels_df = raw_df.selectExpr(
        "raw", "string(raw) AS label", *(f"'x' AS c{n}" for n in range(other_columns))
    )
    expected_df = labels_df.select(
        "raw", F.hex(F.trim(F.regexp_replace("label", r"\s+", " ")))
    )
    assert collect_sorted_tuples(
        cleaning.normalize_whitespace(labels_df).select("raw", F.hex("label"))
    ) == collect_sorted_tuples(expected_df)
    assert labels_df.filter(
        ~has_repeated_whitespace(labels_df.label).eqNullSafe(
            labels_df.label.rlike(r"\s\s")
        )
    ).isEmpty()


def test_skips_regex_for_labels_without_irregular_whitespace(spark, monkeypatch):
    labels_df = table(spark, "label string", "Cash loans", " Active ", "")
    monkeypatch.setattr(
        F, "regexp_replace", lambda text, *_: F.raise_error(text).cast("string")
    )
    monkeypatch.setattr(
        type(labels_df.label),
        "rlike",
        lambda text, _: F.raise_error(text).cast("boolean"),
    )
    assert values(cleaning.normalize_whitespace(labels_df), "label") == [
        "Cash loans",
        "Active",
        "",
    ]
    assert collect_sorted_tuples(quality.check_whitespace(labels_df)) == [
        ("label", 1, 0, False)
    ]
