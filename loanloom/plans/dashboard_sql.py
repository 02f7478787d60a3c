"""DuckDB queries for the dashboard datasets."""

from loanloom.operators.star import CUSTOMER_CATEGORICAL_COLUMNS
from loanloom.plans.gold_sql import RELATIONS, outcome_aggs_sql
from loanloom.plans.statements import percent, build_query, union_all

_EXPOSURE_AGGS = """sum(total_credit_exposure) AS total_credit_exposure,
    sum(total_debt_exposure) AS total_debt_exposure"""

PORTFOLIO_KPIS = build_query(
    f"""
    SELECT count(DISTINCT sk_id_curr) AS customer_count, {outcome_aggs_sql("application_count")}, {_EXPOSURE_AGGS}
    FROM risk_fact""",
    RELATIONS,
)

EXPOSURE_BY_SEGMENTS = build_query(
    f"""
    SELECT income AS income_segment, age AS age_segment, exposure AS credit_exposure_segment,
           {outcome_aggs_sql("application_count")}, {_EXPOSURE_AGGS}
    FROM risk_fact f, unnest([f.income_segment, 'ALL']) i(income), unnest([f.age_segment, 'ALL']) a(age),
         unnest([f.credit_exposure_segment, 'ALL']) e(exposure)
    GROUP BY ALL""",
    RELATIONS,
)

RISK_FLAG_SUMMARY = build_query(
    """
    SELECT count(*) FILTER (overdue_flag = 1) AS overdue_customers,
           count(*) FILTER (payment_delay_flag = 1) AS payment_delay_customers,
           count(*) FILTER (high_credit_utilization_flag = 1) AS high_utilization_customers,
           count(*) FILTER (high_debt_flag = 1) AS high_debt_customers
    FROM risk_fact""",
    RELATIONS,
)

RISK_FLAG_PATTERNS = build_query(
    f"""
    SELECT overdue_flag, payment_delay_flag, high_credit_utilization_flag, high_debt_flag,
           {outcome_aggs_sql("application_count")}, sum(total_credit_exposure) AS total_credit_exposure
    FROM risk_fact GROUP BY ALL""",
    RELATIONS,
)

ATTRIBUTE_RISK = build_query(
    union_all(f"""
        SELECT '{name}' AS attribute_name, {name} AS attribute_value, {outcome_aggs_sql("application_count")},
               avg(target) / (SELECT nullif(avg(target), 0) FROM ml_features) AS lift
        FROM ml_features GROUP BY {name}""" for name in CUSTOMER_CATEGORICAL_COLUMNS),
    RELATIONS,
)

TARGET_DISTRIBUTION = build_query(
    f"""
    SELECT target, count(*) AS customer_count,
           {percent("count(*)", "(SELECT count(*) FROM ml_features)")} AS percentage
    FROM ml_features GROUP BY target""",
    RELATIONS,
)
