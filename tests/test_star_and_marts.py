"""Tests for star schema joins and data marts on small hand-written datasets."""

import pytest
from pyspark.sql import functions as F

from loanloom.functions.numeric import rounded_percent
from loanloom.names import RISK_FLAGS
from loanloom.operators import history, marts, star
from loanloom.operators.frames import pad, preview, to_ddl
from loanloom.operators.history import HISTORY_MEASURES, SUMMARIES
from loanloom.plans.portfolio import build_fact_table, build_feature_table
from loanloom.specs import APPLICATION, SPECS
from tests.support import table, collect_sorted_tuples, values


@pytest.fixture(scope="module")
def no_history(spark):
    empty_tables = {
        name: table(spark, to_ddl(spec.cleaned_columns)) for name, spec in SPECS.items()
    }
    return history.customer_history(
        s.roll_up(*map(empty_tables.get, s.reads)) for s in SUMMARIES.values()
    )


def applications(spark, *rows):
    ddl = "sk_id_curr bigint, target int, amt_income_total double, code_gender string"
    return pad(table(spark, ddl, *rows), APPLICATION.cleaned_columns)


def test_attach_customer_key_emits_each_balance_once_per_customer(spark):
    bureau_df = table(
        spark,
        "sk_id_bureau bigint, sk_id_curr bigint",
        (1, 10),
        (1, 10),
        (2, 10),
        (2, 20),
    )
    balance_df = table(spark, "sk_id_bureau bigint", 1, 2, 3)
    assert collect_sorted_tuples(
        history.attach_customer_key(balance_df, bureau_df)
    ) == [(1, 10), (2, 10), (2, 20)]


def test_customer_without_history_has_null_measures_and_no_flags(spark, no_history):
    [row] = build_fact_table(
        applications(spark, (1, 0, 5e4, "F")), no_history
    ).collect()
    assert [row[name] for name in HISTORY_MEASURES] == [None] * 41
    assert [row[flag] for flag in RISK_FLAGS] == [0] * 4


def test_conflicting_applications_fan_out_and_copy_counts_match_join_cardinality(
    spark, no_history
):
    conflicting_df = applications(
        spark, (1, 0, 5e4, "F"), (1, 1, 5e5, "M"), (2, 0, 5e4, "F")
    )
    fact_df = build_fact_table(conflicting_df, no_history)
    features_df = build_feature_table(conflicting_df, no_history)
    assert (fact_df.count(), features_df.count(), len(features_df.columns)) == (
        5,
        9,
        79,
    )
    for build_join_side in (star.fact_side, star.customer_side):
        assert (
            sum(
                values(
                    build_join_side(fact_df, star.dim_customer(conflicting_df)),
                    star.COPIES_COL,
                )
            )
            == 9
        )


def test_empty_portfolio_has_zero_count_and_null_metrics(spark):
    assert collect_sorted_tuples(marts.application_metrics(applications(spark))) == [
        (0, None, None, None, None, None)
    ]


def test_percentages_round_half_up(spark):
    rows = [(201, 20_000), (1, 32), (2, 3), (10**12, 3 * 10**12), (0, 0)]
    df = table(spark, "part bigint, whole bigint", *rows)
    percent = rounded_percent(F.col("part"), F.col("whole")).alias("percent")
    assert values(df.select(percent), "percent") == [1.01, 3.13, 66.67, 33.33, None]


def test_review_list_ranks_each_high_risk_customer_once(spark):
    predictions_df = table(
        spark,
        "sk_id_curr bigint, default_probability double, risk_level string",
        *[
            (customer_id, p, "HIGH_RISK")
            for customer_id, p in ((3, 0.9), (3, 0.6), (2, 0.9), (1, 0.7), (5, 0.51))
        ],
        (4, 0.5, "LOW_RISK"),
    )
    flags = dict.fromkeys(RISK_FLAGS, F.lit(1))
    fact_df = table(spark, "sk_id_curr bigint", 1, 2, 3, 3, 4, 5).withColumns(flags)
    high_risk_df = marts.high_risk_applications(predictions_df, fact_df, k=3)
    assert collect_sorted_tuples(high_risk_df.drop(*RISK_FLAGS)) == [
        (1, 3, 0.7),
        (2, 1, 0.9),
        (3, 2, 0.9),
    ]
    assert marts.high_risk_applications(predictions_df, fact_df).count() == 4


def test_preview_sorts_nulls_last(spark):
    assert values(preview(table(spark, "x int", 3, None, 1, 2), ["x"], n=3), "x") == [
        1,
        2,
        3,
    ]
