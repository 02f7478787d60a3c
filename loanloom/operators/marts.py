"""Default-rate marts and dashboard datasets built from the risk fact table.

Each uses partial aggregation, so shuffle size scales with the number of groups rather than the size
of the fact table. Counts are of fact rows: a customer with several rows is counted once per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from loanloom.functions.numeric import safe_divide, rounded_percent, sum_or_zero
from loanloom.names import (
    CUSTOMER_KEY,
    LABEL_COL,
    PROBABILITY_COL,
    RISK_FLAGS,
    SEGMENTS,
)
from loanloom.operators.frames import unpivot_as_strings
from loanloom.operators.star import CUSTOMER_CATEGORICAL_COLUMNS

_FLAG_COUNT_COLUMNS = (
    "overdue_customers",
    "payment_delay_customers",
    "high_utilization_customers",
    "high_debt_customers",
)


def application_metrics(fact: DataFrame) -> DataFrame:
    """Aggregate portfolio-wide application, default, credit and income metrics into one row."""
    return fact.agg(
        *_outcome_aggs("application_count"),
        F.sum("amt_credit").alias("total_credit"),
        F.avg("amt_credit").alias("average_credit"),
        F.avg("amt_income_total").alias("average_income"),
    )


def segment_risk(fact: DataFrame) -> DataFrame:
    """Compute default rate, average income and average credit per income, age and exposure segment in one scan."""
    return _group_by_segment(fact, LABEL_COL, "amt_income_total", "amt_credit").agg(
        *_outcome_aggs("customer_count"),
        F.avg("amt_income_total").alias("average_income"),
        F.avg("amt_credit").alias("average_credit"),
    )


def contract_type_risk(fact: DataFrame) -> DataFrame:
    """Compute default rate and average credit per contract type. Null types form their own group."""
    return fact.groupBy(F.col("name_contract_type").alias("contract_type")).agg(
        *_outcome_aggs("customer_count"), F.avg("amt_credit").alias("average_credit")
    )


def target_distribution(
    df: DataFrame, label_col: str = LABEL_COL, weight: str | None = None
) -> DataFrame:
    """Compute each class's row count and percentage, optionally weighted by the `weight` column."""
    count = F.col("customer_count")
    counts_df = df.groupBy(label_col).agg(
        F.sum(weight or F.lit(1)).alias("customer_count")
    )
    return counts_df.withColumn(
        "percentage", rounded_percent(count, F.sum(count).over(Window.partitionBy()))
    )


def risk_flag_summary(fact: DataFrame) -> DataFrame:
    """Count the rows with each risk flag set."""
    return fact.agg(
        *(
            sum_or_zero(F.col(flag)).alias(name)
            for flag, name in zip(RISK_FLAGS, _FLAG_COUNT_COLUMNS)
        )
    )


def risk_flag_patterns(fact: DataFrame) -> DataFrame:
    """Compute default rate and credit exposure for each observed combination of risk flags."""
    return fact.groupBy(*RISK_FLAGS).agg(
        *_outcome_aggs("application_count"), *_sum_aggs("total_credit_exposure")
    )


def portfolio_kpis(fact: DataFrame) -> DataFrame:
    """Compute the portfolio-level KPIs for the dashboard."""
    return fact.agg(
        F.count_distinct(CUSTOMER_KEY).alias("customer_count"),
        *_outcome_aggs("application_count"),
        *_sum_aggs("total_credit_exposure", "total_debt_exposure"),
    )


def exposure_by_segments(fact: DataFrame) -> DataFrame:
    """Compute default rate and exposure for every combination of segments, with 'ALL' marking subtotals.

    The cube runs on at most 36 pre-aggregated groups, which avoids expanding the fact table eightfold.
    """
    segment_cols = list(SEGMENTS.values())
    exposure_aggs = _sum_aggs("total_credit_exposure", "total_debt_exposure")
    preaggregated_df = fact.groupBy(segment_cols).agg(
        *_partial_count_aggs(), *exposure_aggs
    )
    cube_df = preaggregated_df.cube(segment_cols).agg(
        *_rollup_outcome_aggs("application_count"), *exposure_aggs
    )
    return cube_df.fillna("ALL", segment_cols)


def attribute_risk(
    fact: DataFrame,
    customers: DataFrame,
    attributes: Sequence[str] = CUSTOMER_CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute the default rate per customer attribute value and its lift over the portfolio rate.

    Outcomes are aggregated per customer first, so duplicate ids cannot make the dimension join many-to-many.
    """
    joined_df = customers.join(
        fact.groupBy(CUSTOMER_KEY).agg(*_partial_count_aggs()), CUSTOMER_KEY
    )
    rates_df = (
        unpivot_as_strings(
            joined_df,
            attributes,
            "attribute_name",
            "attribute_value",
            keep=("rows", "defaults"),
        )
        .groupBy("attribute_name", "attribute_value")
        .agg(*_rollup_outcome_aggs("application_count"))
    )
    baseline_df = rates_df.groupBy("attribute_name").agg(
        (F.sum("default_count") / F.sum("application_count")).alias("overall")
    )
    lift = safe_divide(
        F.col("default_count") / F.col("application_count"), F.col("overall")
    )
    return (
        rates_df.join(F.broadcast(baseline_df), "attribute_name")
        .withColumn("lift", lift)
        .drop("overall")
    )


def prediction_summary(predictions: DataFrame) -> DataFrame:
    """Count scored applications by predicted class and risk level."""
    return predictions.groupBy("predicted_target", "risk_level").agg(
        F.count("*").alias("application_count")
    )


def high_risk_applications(
    predictions: DataFrame, fact: DataFrame, k: int = 100
) -> DataFrame:
    """Return the top `k` high-risk customers ranked by default probability, with their risk flags."""
    sort_order = (F.desc(PROBABILITY_COL), F.asc(CUSTOMER_KEY))
    top_k_df = (
        predictions.filter(F.col("risk_level") == "HIGH_RISK")
        .groupBy(CUSTOMER_KEY)
        .agg(F.max(PROBABILITY_COL).alias(PROBABILITY_COL))
        .orderBy(*sort_order)
        .limit(k)
        .withColumn("risk_rank", F.row_number().over(Window.orderBy(*sort_order)))
    )
    high_risk_df = fact.join(F.broadcast(top_k_df), CUSTOMER_KEY)
    return high_risk_df.select(
        CUSTOMER_KEY, "risk_rank", PROBABILITY_COL, *RISK_FLAGS
    ).distinct()


def predicted_risk_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute the mean predicted probability and the observed default rate per segment."""
    return _group_by_segment(scored_df, LABEL_COL, PROBABILITY_COL).agg(
        *_outcome_aggs("application_count"),
        F.avg(PROBABILITY_COL).alias("mean_probability"),
    )


def _group_by_segment(df: DataFrame, *measure_cols: str) -> GroupedData:
    segment_cols = [
        F.col(name).alias(segment_type) for segment_type, name in SEGMENTS.items()
    ]
    unpivoted_df = df.unpivot(
        list(measure_cols), segment_cols, "segment_type", "segment"
    )
    return unpivoted_df.groupBy("segment_type", "segment")


def _outcome_aggs(count_alias: str) -> list[Column]:
    return _default_rate_columns(F.count("*"), F.sum(LABEL_COL), count_alias)


def _partial_count_aggs() -> list[Column]:
    return [F.count("*").alias("rows"), F.sum(LABEL_COL).alias("defaults")]


def _rollup_outcome_aggs(count_alias: str) -> list[Column]:
    """Build the equivalent of `_outcome_aggs` for rows pre-aggregated with `_partial_count_aggs`."""
    return _default_rate_columns(F.sum("rows"), F.sum("defaults"), count_alias)


def _default_rate_columns(
    row_count: Column, default_count: Column, count_alias: str
) -> list[Column]:
    return [
        row_count.alias(count_alias),
        default_count.alias("default_count"),
        rounded_percent(default_count, row_count).alias("default_rate_percent"),
    ]


def _sum_aggs(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
