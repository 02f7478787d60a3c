"""Tests for the error bounds of approximate profiles and the pass and fail cases of data quality checks."""

import bisect
import logging
import shutil
import statistics
from collections import Counter

import pytest

from loanloom.operators import profiling, quality
from loanloom.plans import profiles
from loanloom.specs import BUREAU, SPECS
from tests.support import query_duckdb, table, collect_sorted_tuples, values


def collect_column_values(data_dir, select_clause):
    """Return the sorted non-null values and the null count for each selected column of the source tables."""
    columns = {}
    for table_name in SPECS:
        result = query_duckdb(data_dir, f"{select_clause} FROM {table_name}")
        for column in result.column_names:
            columns[table_name, column] = (
                sorted(result[column].drop_null().to_pylist()),
                result[column].null_count,
            )
    return columns


def assert_near_rank(sorted_values, value, quantile, relative_error):
    min_rank = bisect.bisect_left(sorted_values, value) + 1
    max_rank = bisect.bisect_right(sorted_values, value)
    tolerance = relative_error * len(sorted_values) + 1
    assert min_rank <= max_rank, "the value must occur"
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


@pytest.fixture(scope="module")
def raw_columns(large_dir):
    return collect_column_values(large_dir, "SELECT COLUMNS('^(amt|sk_id)_')")


def test_approximate_fill_values(spark, medium_dir):
    columns = collect_column_values(medium_dir, "SELECT DISTINCT *")
    rows = profiles.fill_values_approx(spark, medium_dir).collect()
    partially_null_columns = [
        key
        for key, (sorted_values, null_count) in columns.items()
        if sorted_values and null_count
    ]
    assert sorted(row[:2] for row in rows) == sorted(partially_null_columns)
    for row in rows:
        sorted_values, null_count = columns[row.table_name, row.column_name]
        assert row.null_count == null_count
        if isinstance(sorted_values[0], str):
            assert row[3:] == (
                "MODE",
                None,
                Counter(sorted_values).most_common(1)[0][0],
            )
        else:
            assert (row.fill_method, row.text_value) == ("MEDIAN", None)
            assert_near_rank(sorted_values, row.numeric_value, 0.5, 0.01)


def test_amount_profile(spark, large_dir, raw_columns):
    rows = profiles.amount_profile(spark, large_dir).collect()
    assert len(rows) == 26
    for row in rows:
        sorted_values, _ = raw_columns[row.table_name, row.column_name]
        assert (row.min_value, row.max_value) == (sorted_values[0], sorted_values[-1])
        assert row.mean_value == pytest.approx(statistics.fmean(sorted_values))
        assert (row.negative_count, row.zero_count) == (
            bisect.bisect_left(sorted_values, 0),
            sorted_values.count(0),
        )
        assert_near_rank(sorted_values, row.median_value, 0.5, 0.0001)


def test_tail_outliers(spark, large_dir, raw_columns):
    rows = profiles.tail_outliers(spark, large_dir).collect()
    assert len(rows) == 26
    for row in rows:
        sorted_values, _ = raw_columns[row.table_name, row.column_name]
        assert row.value_count == len(sorted_values)
        assert row.extreme_count == len(sorted_values) - bisect.bisect_right(
            sorted_values, row.p999_value
        )
        assert_near_rank(sorted_values, row.p999_value, 0.999, 0.0001)


def test_profiles_handle_all_null_column(spark):
    df = table(spark, "amt_x double", None)
    assert collect_sorted_tuples(profiling.amount_profile(df)) == [
        ("amt_x", None, None, None, None, 0, 0)
    ]
    assert collect_sorted_tuples(profiling.tail_outliers(df)) == [("amt_x", 0, None, 0)]
    assert collect_sorted_tuples(profiling.schema_profile(df)) == [("amt_x", "double")]


@pytest.mark.parametrize(
    "profile",
    [
        profiling.offset_profile,
        profiling.tail_outliers,
        profiling.case_variants,
        quality.check_whitespace,
    ],
)
def test_profile_is_empty_without_matching_columns(spark, profile):
    assert profile(table(spark, "x int", 1)).collect() == []


def test_catalog_logs_missing_tables_and_lists_existing_tables(
    spark, small_dir, tmp_path, caplog
):
    shutil.copy(f"{small_dir}/bureau.parquet", tmp_path)
    assert set(values(profiles.column_catalog(spark, str(tmp_path)), "table_name")) == {
        "bureau"
    }
    assert len([message for message in caplog.messages if "is missing" in message]) == 6


CHECK_CASES = {
    "white space": (
        quality.check_whitespace,
        "x string",
        ["a b", "a\t", None],
        ["a\t\nb"],
    ),
    "outer space": (quality.check_whitespace, "x string", [""], [" "]),
    "placeholder date": (quality.check_offsets, "days_x int", [0, None], [365243]),
    "negative offset": (quality.check_offsets, "months_x int", [1], [-1]),
    "amounts": (
        lambda df: quality.check_amounts(df, BUREAU.amount_rules),
        "amt_credit_sum double",
        [2e9],
        [1e9],
    ),
    "repeated key": (
        lambda df: quality.check_unique_key(df, "k"),
        "k int",
        [1, 2],
        [1, 1],
    ),
    "null key": (lambda df: quality.check_unique_key(df, "k"), "k int", [], [1, None]),
    "missing label": (
        lambda df: quality.check_gold_grain(df, "target"),
        "sk_id_curr int, target int",
        [(1, 0)],
        [(1, None)],
    ),
    "utilization": (
        quality.check_utilization,
        "cc_avg_utilization double, cc_max_utilization double",
        [(0.0, 0.0)],
        [(0.0, None)],
    ),
}


@pytest.mark.parametrize("name", CHECK_CASES)
def test_check_passes_valid_rows_and_fails_invalid_rows(spark, name):
    check, ddl, valid_rows, invalid_rows = CHECK_CASES[name]
    assert values(check(table(spark, ddl, *valid_rows)), "passed") == [True]
    assert values(check(table(spark, ddl, *invalid_rows)), "passed") == [False]


def test_mostly_null_key_fails_missing_value_check(spark):
    df = table(spark, "sk_id_curr int, x int", (1, 1), (None, 1), (None, None))
    assert collect_sorted_tuples(quality.check_missing_values(df)) == [
        (3, 2, 3, 1, 1, False, False)
    ]


def test_join_grain_check_detects_dropped_rows(spark):
    base_df = table(spark, "sk_id_curr int", 1, 2)
    assert values(quality.check_join_grain(base_df, base_df), "passed") == [True]
    assert collect_sorted_tuples(
        quality.check_join_grain(base_df.limit(1), base_df)
    ) == [(2, 1, 1, 0, 0, False)]
