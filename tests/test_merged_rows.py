"""Tests for collapsing duplicate feature rows into distinct rows with counts."""

import pytest
from pyspark.sql import functions as F

from loanloom.operators import frames, star
from loanloom.operators.history import NO_HOT_CUSTOMERS
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def inputs(spark):
    """Build 40 rows with unique IDs and 10 with a duplicate or null ID, some of which are exact duplicates."""
    features = [
        f"{'string' if name in star.TEXT_FEATURES else 'double'}(id % 3) AS {name}"
        for name in star.FEATURES
    ]
    customer_id_expr = (
        "CASE WHEN id >= 10 THEN id WHEN id >= 3 THEN 0 END AS sk_id_curr"
    )
    df = spark.range(50).selectExpr(
        customer_id_expr, *features, "nullif(int(id % 3), 2) AS target"
    )
    return star.FeatureInputs(df, df, NO_HOT_CUSTOMERS).stored()


@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_merged_rows_returns_distinct_rows_with_counts(
    inputs, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(frames, "BROADCAST_KEYS", broadcast_keys)
    df = inputs.rows().filter("sk_id_curr IS NOT NULL")
    assert_same_rows(
        inputs.merged_rows(), df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    )


def test_deduplication_only_compares_rows_with_duplicate_ids(inputs, monkeypatch):
    grouped_row_counts = []
    original_group_by = type(inputs.fact).groupBy

    def group_by_spy(df, *columns):
        if len(columns) > 1:
            grouped_row_counts.append(df.count())
        return original_group_by(df, *columns)

    monkeypatch.setattr(type(inputs.fact), "groupBy", group_by_spy)
    inputs.merged_rows()
    assert grouped_row_counts == [7, 7]
