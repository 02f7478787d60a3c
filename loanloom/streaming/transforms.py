"""Transformations for the streaming jobs. They produce the same results on static DataFrames.

Deduplication uses no watermark: duplicates are dropped however late they arrive, and new events
are never discarded for being late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.numeric import to_utc_date
from loanloom.names import CUSTOMER_KEY, EVENT_KEY, RISK_FLAGS
from loanloom.operators import features, history, risk
from loanloom.operators.frames import prefilter_for_join


def deduplicate_messages(feed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by event ID, selecting the ID and `columns` (default: all). State stores only IDs."""
    return (feed.select(EVENT_KEY, *columns) if columns else feed).dropDuplicates(
        [EVENT_KEY]
    )


def aggregate_daily_intake(feed: DataFrame) -> DataFrame:
    """Aggregate message count, requested credit and mean income by UTC submission date and income segment."""
    messages = deduplicate_messages(
        feed, "submitted_ts", "amt_income_total", "amt_credit"
    )
    return (
        risk.income_segment(messages)
        .groupBy(to_utc_date("submitted_ts").alias("submitted_day"), "income_segment")
        .agg(
            F.count("*").alias("event_count"),
            F.sum("amt_credit").alias("total_credit"),
            F.avg("amt_income_total").alias("average_income"),
        )
    )


def compute_repayment_metrics(payments: DataFrame) -> DataFrame:
    """Compute per-customer metrics from deduplicated payments. Null amounts are ignored, not imputed."""
    # The state store compares rows byte by byte, so add zero to normalize -0.0 to 0.0.
    normalized_columns = {
        name: F.col(name) + 0.0 for name, dtype in payments.dtypes if dtype == "double"
    }
    deduped_df = payments.withColumns(normalized_columns).dropDuplicates()
    return history.installments_summary(features.payment_features(deduped_df))


def get_flagged_customers(history_df: DataFrame) -> DataFrame:
    """Return customers whose history sets at least one risk flag, with their flags and flag count."""
    flags_df = risk.with_flags(history_df).select(CUSTOMER_KEY, *RISK_FLAGS)
    return flags_df.withColumn("flag_count", F.expr(" + ".join(RISK_FLAGS))).filter(
        "flag_count > 0"
    )


def build_risk_alerts(messages: DataFrame, history_df: DataFrame) -> DataFrame:
    """Return one alert for each message in the batch whose customer's history sets a risk flag."""
    flagged_df = get_flagged_customers(
        prefilter_for_join(history_df, messages, CUSTOMER_KEY)
    )
    return messages.join(flagged_df, CUSTOMER_KEY).select(
        EVENT_KEY, *flagged_df.columns
    )
