"""Customer segments, exposure measures and risk flags. All are row-wise and support streaming.

Measures and flags treat missing history as zero, so a flag is always 0 or 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import bucketize, zero_if_null, safe_divide

EXPOSURE_MEASURES = (
    "total_credit_exposure",
    "total_debt_exposure",
    "gold_debt_credit_ratio",
    "gold_overdue_credit_ratio",
    "gold_max_credit_utilization",
    "gold_max_payment_difference",
    "gold_previous_credit_exposure",
)

# Source columns required by the segments, and summary tables required by the flags.
SEGMENT_INPUTS = ("amt_income_total", "amt_credit", "days_birth")
FLAG_SUMMARIES = (
    "bureau_summary",
    "card_summary",
    "installments_summary",
    "pos_summary",
)


def income_segment(
    df: DataFrame, cuts: Sequence[float] = (100_000, 300_000)
) -> DataFrame:
    """Bucket customers by income. A null income falls in the highest bucket."""
    labels = ("LOW_INCOME", "MEDIUM_INCOME", "HIGH_INCOME")
    return df.withColumn(
        "income_segment", bucketize(F.col("amt_income_total"), cuts, labels)
    )


def age_segment(df: DataFrame, cuts: Sequence[float] = (25, 50)) -> DataFrame:
    """Bucket customers by age in whole years. A null age falls in the highest bucket."""
    return df.withColumn(
        "age_segment", bucketize(F.col("age_years"), cuts, ("YOUNG", "ADULT", "SENIOR"))
    )


def exposure_segment(df: DataFrame, cuts: Sequence[float] = (2, 5)) -> DataFrame:
    """Bucket customers by credit-to-income ratio, using 'UNKNOWN' when the ratio is null."""
    credit_income_ratio = F.try_divide("amt_credit", "amt_income_total")
    segment = bucketize(
        credit_income_ratio, cuts, ("LOW_EXPOSURE", "MEDIUM_EXPOSURE", "HIGH_EXPOSURE")
    )
    return df.withColumn(
        "credit_exposure_segment",
        F.when(credit_income_ratio.isNull(), "UNKNOWN").otherwise(segment),
    )


def with_segments(df: DataFrame) -> DataFrame:
    """Add the income, age and exposure segments, computed independently for each row."""
    return (
        df.transform(income_segment).transform(age_segment).transform(exposure_segment)
    )


def exposure_totals(df: DataFrame) -> DataFrame:
    """Add total credit exposure (application plus bureau credit) and total bureau debt."""
    return df.withColumns(
        {
            "total_credit_exposure": zero_if_null("amt_credit")
            + zero_if_null("bureau_total_credit"),
            "total_debt_exposure": zero_if_null("bureau_total_debt"),
        }
    )


def exposure_ratios(df: DataFrame) -> DataFrame:
    """Add the ratios of outstanding debt and overdue amount to total bureau credit."""
    return df.withColumns(
        {
            "gold_debt_credit_ratio": _bureau_credit_ratio("bureau_total_debt"),
            "gold_overdue_credit_ratio": _bureau_credit_ratio("bureau_total_overdue"),
        }
    )


def zero_filled_measures(df: DataFrame) -> DataFrame:
    """Add copies of three history measures, defaulting to 0 for customers without that history."""
    return df.withColumns(
        {
            "gold_max_credit_utilization": zero_if_null("cc_max_utilization"),
            "gold_max_payment_difference": zero_if_null("max_payment_difference"),
            "gold_previous_credit_exposure": zero_if_null("previous_total_credit"),
        }
    )


def with_exposure(df: DataFrame) -> DataFrame:
    """Add all seven exposure measures."""
    return (
        df.transform(exposure_totals)
        .transform(exposure_ratios)
        .transform(zero_filled_measures)
    )


def overdue_flag(df: DataFrame) -> DataFrame:
    """Flag customers with an amount overdue at another lender."""
    return _with_flag(df, "overdue_flag", zero_if_null("bureau_total_overdue") > 0)


def payment_delay_flag(df: DataFrame, on_underpayment: bool = False) -> DataFrame:
    """Flag customers who have ever been past due on a loan or overpaid an installment.

    Set `on_underpayment` to flag underpayments instead of overpayments.
    """
    payment_difference = (
        -zero_if_null("min_payment_difference")
        if on_underpayment
        else zero_if_null("max_payment_difference")
    )
    return _with_flag(
        df,
        "payment_delay_flag",
        F.greatest("pos_max_dpd", "pos_max_dpd_def", payment_difference) > 0,
    )


def high_utilization_flag(df: DataFrame, cut: float = 0.8) -> DataFrame:
    """Flag customers whose maximum credit card utilization is at least `cut`."""
    return _with_flag(
        df, "high_credit_utilization_flag", zero_if_null("cc_max_utilization") >= cut
    )


def high_debt_flag(df: DataFrame, cut: float = 0.7) -> DataFrame:
    """Flag customers whose bureau debt-to-credit ratio is at least `cut`."""
    return _with_flag(
        df, "high_debt_flag", _bureau_credit_ratio("bureau_total_debt") >= cut
    )


def with_flags(df: DataFrame) -> DataFrame:
    """Add all four risk flags."""
    return (
        df.transform(overdue_flag)
        .transform(payment_delay_flag)
        .transform(high_utilization_flag)
        .transform(high_debt_flag)
    )


def _bureau_credit_ratio(numerator_col: str) -> Column:
    return safe_divide(
        zero_if_null(numerator_col), F.col("bureau_total_credit"), default=0.0
    )


def _with_flag(df: DataFrame, name: str, condition: Column) -> DataFrame:
    return df.withColumn(name, condition.cast("int"))
