"""Row-level features for cleaned tables. Ratios require a positive denominator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import safe_divide

DAYS_PER_YEAR = 365.25


def tenure_years(application: DataFrame) -> DataFrame:
    """Add age rounded to whole years and current employment tenure rounded to a tenth of a year."""
    return application.withColumns(
        {
            "age_years": F.round(F.col("days_birth") / DAYS_PER_YEAR),
            "employment_years": F.round(F.col("days_employed") / DAYS_PER_YEAR, 1),
        }
    )


def income_ratios(application: DataFrame) -> DataFrame:
    """Add the credit-to-income and annuity-to-income ratios."""
    return _with_ratios(
        application,
        credit_income_ratio=("amt_credit", "amt_income_total"),
        annuity_income_ratio=("amt_annuity", "amt_income_total"),
    )


def bureau_ratios(bureau: DataFrame) -> DataFrame:
    """Add the debt-to-credit and overdue-to-credit ratios for each bureau account."""
    return _with_ratios(
        bureau,
        debt_credit_ratio=("amt_credit_sum_debt", "amt_credit_sum"),
        overdue_credit_ratio=("amt_credit_sum_overdue", "amt_credit_sum"),
    )


def card_utilization(card: DataFrame, default: float | None = 0.0) -> DataFrame:
    """Add the credit utilization ratio, using `default` for months without a positive limit."""
    utilization = safe_divide(
        F.col("amt_balance"), F.col("amt_credit_limit_actual"), default
    )
    return card.withColumn("credit_utilization_ratio", utilization)


def card_ratios(card: DataFrame, default_utilization: float | None = 0.0) -> DataFrame:
    """Add the utilization and payment-to-balance ratios to each monthly card record."""
    return _with_ratios(
        card_utilization(card, default_utilization),
        payment_to_balance_ratio=("amt_payment_total_current", "amt_balance"),
    )


def payment_features(installments: DataFrame) -> DataFrame:
    """Add the difference and ratio of amount paid to amount due. A positive difference is an overpayment."""
    difference = F.col("amt_payment") - F.col("amt_instalment")
    return _with_ratios(
        installments.withColumn("payment_difference", difference),
        payment_ratio=("amt_payment", "amt_instalment"),
    )


def pos_features(pos: DataFrame) -> DataFrame:
    """Add `installment_remaining`: total minus future installments. Despite its name, it counts elapsed ones."""
    return pos.withColumn(
        "installment_remaining",
        F.try_subtract("cnt_instalment", "cnt_instalment_future"),
    )


def previous_ratios(previous: DataFrame) -> DataFrame:
    """Add the ratios of offered credit to the requested amount and to the goods price."""
    return _with_ratios(
        previous,
        credit_application_ratio=("amt_credit", "amt_application"),
        credit_goods_ratio=("amt_credit", "amt_goods_price"),
    )


def _with_ratios(df: DataFrame, **ratios: tuple[str, str]) -> DataFrame:
    return df.withColumns(
        {
            name: safe_divide(F.col(numerator), F.col(denominator))
            for name, (numerator, denominator) in ratios.items()
        }
    )
