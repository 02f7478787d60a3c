"""Edge-case tests for imputation, sparse column removal and data cleaning rules."""

from decimal import Decimal

import pytest

from loanloom.operators import cleaning, imputation
from loanloom.operators.imputation import ImputationModel, fit_imputation
from loanloom.operators.table_cleaning import (
    clean_incremental_rows,
    clean_table,
    standardize_source,
)
from loanloom.specs import BUREAU, BUREAU_BALANCE, INSTALLMENTS_PAYMENTS
from tests.support import table, collect_sorted_tuples, values

BALANCE_SCHEMA = "sk_id_bureau bigint, months_balance int, status string"


@pytest.mark.parametrize("relative_error", [0.0, 0.01])
def test_impute_median_fills_null_and_nan_with_observed_value(spark, relative_error):
    df = table(spark, "x double", 1.0, 2.0, 3.0, 4.0, None, float("nan"))
    assert values(imputation.impute_median(df, ["x"], relative_error), "x") == [
        1,
        2,
        3,
        4,
        2,
        2,
    ]


def test_impute_mode_breaks_ties_by_lowest_code_point(spark):
    df = table(spark, "x string", "b", "a", "B", "b", "B", None, None, None)
    assert values(imputation.impute_mode(df, ["x"]), "x")[-3:] == ["B"] * 3


def test_imputation_preserves_dtypes_and_skips_unsupported_types(spark):
    rows = [
        (1, Decimal("1.25"), 0.5, True),
        (2, Decimal("2.50"), 1.5, True),
        (None,) * 4,
    ]
    df = table(spark, "a smallint, b decimal(5,2), c float, d boolean", *rows)
    imputed_df = imputation.impute_missing(df)
    assert imputed_df.dtypes == df.dtypes
    assert tuple(imputed_df.collect()[-1]) == (1, Decimal("1.25"), 0.5, None)


def test_columns_are_imputed_below_null_threshold_and_dropped_at_threshold(spark):
    rows = [
        (None if i < 49 else i, None if i < 50 else i, None if i < 60 else i)
        for i in range(100)
    ]
    df = table(spark, "under int, half int, sk_id_prev bigint", *rows)
    imputed_df = imputation.impute_missing(df)
    assert [values(imputed_df, name).count(None) for name in df.columns] == [0, 50, 60]
    assert imputation.drop_sparse_columns(imputed_df).columns == ["under", "sk_id_prev"]


def test_key_column_is_imputed_unless_protected(spark):
    df = table(spark, "sk_id_curr bigint", 1, 2, 3, None)
    assert values(imputation.impute_missing(df), "sk_id_curr")[-1] == 2
    assert (
        values(imputation.impute_missing(df, protect=["sk_id_curr"]), "sk_id_curr")[-1]
        is None
    )


def test_impute_remaining_fills_and_reports_sparse_columns(spark):
    df = table(
        spark,
        "sk_id_curr bigint, x int, y string, z int",
        (1, 7, "a", None),
        *[(None,) * 4] * 3
    )
    imputed_df, report = imputation.impute_remaining(df)
    assert tuple(imputed_df.collect()[-1]) == (None, 7, "a", None)
    assert collect_sorted_tuples(report) == [
        ("x", 3, "MEDIAN", 7.0, None),
        ("y", 3, "MODE", None, "a"),
    ]


def test_imputation_model_round_trips_through_report(spark):
    df = table(
        spark, "x int, y string, z int", (1, "", None), (3, None, None), (5, "", 1)
    )
    model = fit_imputation(df, for_later_rows=True)
    assert (model.fills, model.dropped) == ({"x": 3, "y": ""}, ["z"])
    assert ImputationModel.from_report(model.report(spark)) == model


def test_counts_are_truncated_toward_zero(spark):
    df = table(spark, "n double", 2.7, -2.7, 3e9, None)
    assert values(cleaning.cast_counts(df, ["n", "absent"]), "n") == [2, -2, None, None]


def test_normalize_whitespace_trims_collapses_and_is_idempotent(spark):
    df = table(
        spark, "x string", " Term \t\r\n loan\t", "  ", "a\x0b\x0cB", "keeps\xa0", None
    )
    normalized_df = cleaning.normalize_whitespace(df)
    assert values(normalized_df, "x") == ["Term loan", "", "a B", "keeps\xa0", None]
    assert values(cleaning.normalize_whitespace(normalized_df), "x") == values(
        normalized_df, "x"
    )


def test_offset_cleaning_nulls_sentinels_and_takes_absolute_values(spark):
    df = table(spark, "days int", -30, 30, 365243, -365243, -(2**31), None)
    cleaned_df = cleaning.absolute_offsets(
        cleaning.null_sentinels(df, ["days"]), ["days"]
    )
    assert values(cleaned_df, "days") == [30, 30, None, 365243, None, None]
    assert cleaned_df.dtypes == df.dtypes


def test_only_invalid_amounts_are_set_to_null(spark):
    rows = [(1e9, 0.0), (2e9, -0.01), (-1.0, 1e9)]
    df = table(spark, "amt_credit_sum double, amt_credit_sum_debt double", *rows)
    cleaned_df = cleaning.null_invalid_amounts(df, BUREAU.amount_rules)
    assert collect_sorted_tuples(cleaned_df) == [(None, 0.0), (-1.0, 1e9), (2e9, None)]


def test_deduplication_runs_before_whitespace_normalization(spark):
    raw_df = table(spark, BALANCE_SCHEMA, (1, -1, "OK"), (1, -1, "OK"), (1, -1, "OK "))
    assert (
        collect_sorted_tuples(clean_table(raw_df, BUREAU_BALANCE).rows)
        == [(1, 1, "OK")] * 2
    )


def test_imputation_runs_before_sentinels_are_set_to_null(spark):
    raw_df = table(
        spark,
        BALANCE_SCHEMA,
        (1, 365243, "a"),
        (2, 365243, "a"),
        (3, -5, "a"),
        (4, None, "a"),
    )
    assert [
        row[1]
        for row in collect_sorted_tuples(clean_table(raw_df, BUREAU_BALANCE).rows)
    ] == [None, None, 5, None]


def test_deduplication_uses_all_columns_when_selecting_a_subset(spark):
    raw_df = table(spark, BALANCE_SCHEMA, (1, -1, "OK"), (1, -1, "L1"))
    assert (
        collect_sorted_tuples(
            clean_table(raw_df, BUREAU_BALANCE, ["months_balance"]).rows
        )
        == [(1, 1)] * 2
    )


def test_dropped_column_is_omitted_and_its_derived_columns_are_null(spark):
    rows = [(1, 5.0, None), (2, 5.0, 1.0)]
    raw_df = table(
        spark, "sk_id_curr bigint, amt_instalment double, amt_payment double", *rows
    )
    cleaned = clean_table(raw_df, INSTALLMENTS_PAYMENTS)
    assert cleaned.rows.columns == [
        "sk_id_curr",
        "amt_instalment",
        "payment_difference",
        "payment_ratio",
    ]
    assert (
        collect_sorted_tuples(cleaned.conformed.select("amt_payment", "payment_ratio"))
        == [(None, None)] * 2
    )


def test_incremental_rows_are_imputed_when_initial_load_had_no_nulls(spark):
    initial = clean_table(
        table(spark, BALANCE_SCHEMA, (1, -4, " OK")),
        BUREAU_BALANCE,
        for_later_rows=True,
    )
    batch_df = clean_incremental_rows(
        table(spark, BALANCE_SCHEMA, (9, None, None)),
        BUREAU_BALANCE,
        initial.imputation,
    )
    assert collect_sorted_tuples(batch_df) == [(9, 4, "OK")]


def test_standardize_source_lowercases_names_and_casts_known_columns(spark):
    source_df = table(
        spark,
        "SK_ID_BUREAU int, MONTHS_BALANCE string, `Extra.Note` string",
        (1, None, "x"),
    )
    assert standardize_source(source_df, BUREAU_BALANCE).dtypes == [
        ("sk_id_bureau", "bigint"),
        ("months_balance", "int"),
        ("extra.note", "string"),
    ]
