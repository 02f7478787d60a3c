"""Boundary tests for derived columns, segments and risk flags."""

from loanloom.operators import features, history, risk
from loanloom.operators.frames import pad
from loanloom.specs import CREDIT_CARD_BALANCE
from tests.support import table, collect_sorted_tuples, values


def test_age_is_rounded_before_segmentation(spark):
    df = table(
        spark,
        "days_birth int, days_employed int",
        (8948, 18),
        (8949, 19),
        (18080, 0),
        (None, None),
    )
    segmented_df = risk.age_segment(features.tenure_years(df))
    assert values(segmented_df, "age_years") == [24, 25, 50, None]
    assert values(segmented_df, "employment_years") == [0.0, 0.1, 0.0, None]
    assert values(segmented_df, "age_segment") == ["YOUNG", "ADULT", "SENIOR", "SENIOR"]


def test_ratio_is_null_unless_denominator_is_positive(spark):
    rows = [(10.0, 1.0, income) for income in (4.0, 0.0, -1.0, None)]
    df = table(
        spark, "amt_credit double, amt_annuity double, amt_income_total double", *rows
    )
    assert values(features.income_ratios(df), "credit_income_ratio") == [
        2.5,
        None,
        None,
        None,
    ]


def test_installment_remaining_counts_past_installments(spark):
    df = table(spark, "cnt_instalment int, cnt_instalment_future int", (12, 9), (3, 9))
    assert values(features.pos_features(df), "installment_remaining") == [3, -6]


def test_utilization_defaults_to_zero_for_months_with_zero_credit_limit(spark):
    schema = "sk_id_curr bigint, amt_balance double, amt_credit_limit_actual int"
    balances_df = table(spark, schema, (1, 80.0, 100), (1, 50.0, 0))
    card_df = features.card_ratios(pad(balances_df, CREDIT_CARD_BALANCE.columns))
    summary_df = risk.high_utilization_flag(history.card_summary(card_df))
    metrics_df = summary_df.select(
        "cc_avg_utilization", "cc_max_utilization", "high_credit_utilization_flag"
    )
    assert collect_sorted_tuples(metrics_df) == [(0.4, 0.8, 1)]
    assert values(
        features.card_utilization(card_df, default=None), "credit_utilization_ratio"
    ) == [0.8, None]


def test_income_segment_boundaries(spark):
    df = table(spark, "amt_income_total double", 99_999.0, 100_000.0, 300_000.0, None)
    expected = ["LOW_INCOME", "MEDIUM_INCOME", "HIGH_INCOME", "HIGH_INCOME"]
    assert values(risk.income_segment(df), "income_segment") == expected


def test_exposure_segment_boundaries(spark):
    cases = {
        (199, 100): "LOW_EXPOSURE",
        (200, 100): "MEDIUM_EXPOSURE",
        (500, 100): "HIGH_EXPOSURE",
        (1, -1): "LOW_EXPOSURE",
        (1, 0): "UNKNOWN",
        (1, None): "UNKNOWN",
        (None, 1): "UNKNOWN",
    }
    df = table(spark, "amt_credit double, amt_income_total double", *cases)
    assert values(risk.exposure_segment(df), "credit_exposure_segment") == list(
        cases.values()
    )


def test_payment_delay_flag_uses_overpayment_unless_on_underpayment_is_set(spark):
    df = table(
        spark,
        "pos_max_dpd int, pos_max_dpd_def int, min_payment_difference double, max_payment_difference double",
        (0, 0, -10.0, -10.0),
        (0, 0, 10.0, 10.0),
        (None, 1, None, None),
        (None, None, None, None),
    )
    assert values(risk.payment_delay_flag(df), "payment_delay_flag") == [0, 1, 1, 0]
    assert values(
        risk.payment_delay_flag(df, on_underpayment=True), "payment_delay_flag"
    ) == [1, 0, 1, 0]


def test_high_debt_flag_starts_at_70_percent_of_positive_credit(spark):
    rows = [(70, 100), (69, 100), (5, 0), (-70, -100), (None, None)]
    df = table(spark, "bureau_total_debt double, bureau_total_credit double", *rows)
    assert values(risk.high_debt_flag(df), "high_debt_flag") == [1, 0, 0, 0, 0]
