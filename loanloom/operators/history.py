"""Aggregate credit history to one row per customer and join it to the applications.

Every measure is partially aggregated before the shuffle, so even a heavily skewed customer key
shuffles one row per task rather than its full history.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.names import BUREAU_KEY, CUSTOMER_KEY
from loanloom.operators.skew import HotKeys
from loanloom.runtime import materialize

NO_HOT_CUSTOMERS = HotKeys(CUSTOMER_KEY)

BUREAU_MEASURES = {
    "bureau_account_count": "count(sk_id_bureau)",
    "bureau_total_credit": "sum(amt_credit_sum)",
    "bureau_total_debt": "sum(amt_credit_sum_debt)",
    "bureau_total_overdue": "sum(amt_credit_sum_overdue)",
    "bureau_avg_credit": "avg(amt_credit_sum)",
    "bureau_avg_debt": "avg(amt_credit_sum_debt)",
    "bureau_max_credit": "max(amt_credit_sum)",
    "bureau_max_days_overdue": "max(credit_day_overdue)",
}
# Computed over each customer's subtotals by account, by status and by 64-month span (a bitmap, one bit per month).
BUREAU_BALANCE_MEASURES = {
    "bureau_balance_record_count": "sum(records) FILTER (WHERE sk_id_bureau IS NOT NULL)",
    "bureau_balance_account_count": "count(sk_id_bureau)",
    "bureau_balance_month_count": "sum(if(span IS NULL, 0, bit_count(months)))",
    "bureau_balance_status_count": "count(status)",
}
CARD_MEASURES = {
    "credit_card_record_count": "count(sk_id_prev)",
    "cc_avg_balance": "avg(amt_balance)",
    "cc_max_balance": "max(amt_balance)",
    "cc_avg_credit_limit": "avg(amt_credit_limit_actual)",
    "cc_max_credit_limit": "max(amt_credit_limit_actual)",
    "cc_avg_utilization": "avg(credit_utilization_ratio)",
    "cc_max_utilization": "max(credit_utilization_ratio)",
    "cc_total_payment": "sum(amt_payment_total_current)",
}
INSTALLMENT_MEASURES = {
    "installment_record_count": "count(sk_id_prev)",
    "total_installment_amount": "sum(amt_instalment)",
    "total_payment_amount": "sum(amt_payment)",
    "avg_payment_amount": "avg(amt_payment)",
    "avg_payment_ratio": "avg(payment_ratio)",
    "min_payment_difference": "min(payment_difference)",
    "max_payment_difference": "max(payment_difference)",
}
POS_MEASURES = {
    "pos_record_count": "count(sk_id_prev)",
    "pos_avg_installments": "avg(cnt_instalment)",
    "pos_max_installments": "max(cnt_instalment)",
    "pos_avg_future_installments": "avg(cnt_instalment_future)",
    "pos_max_dpd": "max(sk_dpd)",
    "pos_max_dpd_def": "max(sk_dpd_def)",
    "pos_max_installment_remaining": "max(installment_remaining)",
}
PREVIOUS_MEASURES = {
    "previous_application_count": "count(sk_id_prev)",
    "previous_total_application": "sum(amt_application)",
    "previous_total_credit": "sum(amt_credit)",
    "previous_avg_credit": "avg(amt_credit)",
    "previous_max_credit": "max(amt_credit)",
    "previous_avg_credit_application_ratio": "avg(credit_application_ratio)",
    "previous_avg_credit_goods_ratio": "avg(credit_goods_ratio)",
}


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """Aggregate each customer's credit, outstanding debt and overdue amounts with other lenders."""
    return _aggregate_by_customer(bureau, BUREAU_MEASURES)


def attach_customer_key(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Join each monthly balance record to every customer who holds the account.

    Joint accounts count for each holder, restated accounts are deduplicated, and records for unknown
    accounts are dropped. The holders are materialized first, so the planner picks the join strategy
    from their actual size and, in a shuffle join, can split a skewed account's records across tasks.
    """
    holders_df = materialize(
        bureau.select(BUREAU_KEY, CUSTOMER_KEY).distinct(), "credit-holders"
    )
    return balance.join(holders_df, BUREAU_KEY)


def bureau_balance_summary(balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Count each customer's monthly balance records and distinct accounts, months and statuses.

    Records are pre-aggregated by account before the join, so they do not fan out to every holder.
    """
    aggs = F.sum("records").alias("records"), F.bit_or("months").alias("months")
    bitmap_exprs = (
        "shiftright(months_balance, 6) AS span",
        "shiftleft(1L, int(months_balance & 63)) AS months",
    )
    keys = [BUREAU_KEY, "status", "span"]
    account_df = (
        balance.selectExpr(BUREAU_KEY, "status", *bitmap_exprs, "1 AS records")
        .groupBy(*keys)
        .agg(*aggs)
    )
    joined_df = attach_customer_key(account_df, bureau)
    subtotals_df = joined_df.groupingSets(
        [[CUSTOMER_KEY, key] for key in keys], CUSTOMER_KEY, *keys
    ).agg(*aggs)
    return _aggregate_by_customer(subtotals_df, BUREAU_BALANCE_MEASURES)


def card_summary(card: DataFrame) -> DataFrame:
    """Aggregate each customer's card balances, limits, utilization and payments."""
    return _aggregate_by_customer(card, CARD_MEASURES)


def installments_summary(installments: DataFrame) -> DataFrame:
    """Aggregate each customer's installment amounts due and paid."""
    return _aggregate_by_customer(installments, INSTALLMENT_MEASURES)


def pos_summary(pos: DataFrame) -> DataFrame:
    """Aggregate each customer's point-of-sale and cash loan terms and maximum days past due."""
    return _aggregate_by_customer(pos, POS_MEASURES)


def previous_summary(previous: DataFrame) -> DataFrame:
    """Aggregate each customer's previously requested and offered amounts, regardless of approval status."""
    return _aggregate_by_customer(previous, PREVIOUS_MEASURES)


def customer_history(summaries: Iterable[DataFrame]) -> DataFrame:
    """Merge the summaries into one row per customer present in any of them.

    After the union, each measure comes from at most one row per customer, so a single shuffle
    replaces a chain of full outer joins.
    """
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return _aggregate_by_customer(
        union_df,
        {name: f"max({name})" for name in union_df.columns if name != CUSTOMER_KEY},
    )


def customer_profile(
    application: DataFrame, history: DataFrame, hot: HotKeys = NO_HOT_CUSTOMERS
) -> DataFrame:
    """Left join applications to customer history. Measures are null where there is no matching history."""
    return hot.join(application, history, "left")


def _aggregate_by_customer(rows: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    return rows.groupBy(CUSTOMER_KEY).agg(
        *(F.expr(f"{sql} AS {name}") for name, sql in measures.items())
    )


@dataclass(frozen=True)
class SummarySpec:
    """A summary's aggregation function, output measures and required columns per source table."""

    roll_up: Callable[..., DataFrame]
    measures: Mapping[str, str]
    reads: Mapping[str, tuple[str, ...]]


SUMMARIES = {
    "bureau_summary": SummarySpec(
        bureau_summary,
        BUREAU_MEASURES,
        {
            "bureau": (
                "amt_credit_sum",
                "amt_credit_sum_debt",
                "amt_credit_sum_overdue",
                "credit_day_overdue",
            )
        },
    ),
    "bureau_balance_summary": SummarySpec(
        bureau_balance_summary,
        BUREAU_BALANCE_MEASURES,
        {"bureau_balance": ("months_balance", "status"), "bureau": ()},
    ),
    "card_summary": SummarySpec(
        card_summary,
        CARD_MEASURES,
        {
            "credit_card_balance": (
                "amt_balance",
                "amt_credit_limit_actual",
                "amt_payment_total_current",
            )
        },
    ),
    "installments_summary": SummarySpec(
        installments_summary,
        INSTALLMENT_MEASURES,
        {"installments_payments": ("amt_instalment", "amt_payment")},
    ),
    "pos_summary": SummarySpec(
        pos_summary,
        POS_MEASURES,
        {
            "pos_cash_balance": (
                "cnt_instalment",
                "cnt_instalment_future",
                "sk_dpd",
                "sk_dpd_def",
            )
        },
    ),
    "previous_summary": SummarySpec(
        previous_summary,
        PREVIOUS_MEASURES,
        {"previous_application": ("amt_application", "amt_credit", "amt_goods_price")},
    ),
}

HISTORY_MEASURES = tuple(
    name for summary in SUMMARIES.values() for name in summary.measures
)
