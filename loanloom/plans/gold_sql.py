"""DuckDB queries for the gold tables."""

from __future__ import annotations

from loanloom.operators.history import HISTORY_MEASURES
from loanloom.operators.star import (
    CUSTOMER_ATTRIBUTES,
    FEATURES,
    NUMERIC_FEATURES,
    REGION_ATTRIBUTES,
)
from loanloom.plans import silver_sql
from loanloom.plans.statements import (
    comma_join,
    pack_columns,
    percent,
    ratio,
    build_query,
    union_all,
)
from loanloom.specs import APPLICATION

INCOME_SEGMENT = """if(amt_income_total < 100000, 'LOW_INCOME',
    if(amt_income_total < 300000, 'MEDIUM_INCOME', 'HIGH_INCOME')) AS income_segment"""

SEGMENT_COLUMNS = f"""{INCOME_SEGMENT},
    if(age_years < 25, 'YOUNG', if(age_years < 50, 'ADULT', 'SENIOR')) AS age_segment,
    CASE WHEN amt_credit / nullif(amt_income_total, 0) < 2 THEN 'LOW_EXPOSURE'
         WHEN amt_credit / nullif(amt_income_total, 0) < 5 THEN 'MEDIUM_EXPOSURE'
         WHEN amt_credit / nullif(amt_income_total, 0) >= 5 THEN 'HIGH_EXPOSURE'
         ELSE 'UNKNOWN' END AS credit_exposure_segment"""

FLAG_COLUMNS = f"""
    ((bureau_total_overdue > 0) IS TRUE)::INTEGER AS overdue_flag,
    ((pos_max_dpd > 0 OR pos_max_dpd_def > 0 OR max_payment_difference > 0) IS TRUE)::INTEGER
        AS payment_delay_flag,
    ((cc_max_utilization >= 0.8) IS TRUE)::INTEGER AS high_credit_utilization_flag,
    (({ratio("bureau_total_debt", "bureau_total_credit")} >= 0.7) IS TRUE)::INTEGER AS high_debt_flag"""

_ZERO_IF_NULL = {
    "total_credit_exposure": "list_sum([amt_credit, bureau_total_credit])",
    "total_debt_exposure": "bureau_total_debt",
    "gold_debt_credit_ratio": ratio("bureau_total_debt", "bureau_total_credit"),
    "gold_overdue_credit_ratio": ratio("bureau_total_overdue", "bureau_total_credit"),
    "gold_max_credit_utilization": "cc_max_utilization",
    "gold_max_payment_difference": "max_payment_difference",
    "gold_previous_credit_exposure": "previous_total_credit",
}
EXPOSURE_COLUMNS = comma_join(
    f"ifnull({sql}, 0) AS {name}" for name, sql in _ZERO_IF_NULL.items()
)

_FEATURE_COLUMNS = comma_join(
    f"c.{name}" if name in CUSTOMER_ATTRIBUTES else f"f.{name}" for name in FEATURES
)


def outcome_aggs_sql(count_alias: str) -> str:
    """Return SQL aggregates for a group's row count, default count and default rate."""
    return f"""count(*) AS {count_alias}, sum(target)::BIGINT AS default_count,
        {percent("sum(target)", "count(*)")} AS default_rate_percent"""


RELATIONS = {
    **silver_sql.RELATIONS,
    "dim_customer": f"""
        SELECT DISTINCT sk_id_curr, {comma_join(CUSTOMER_ATTRIBUTES)}, {comma_join(REGION_ATTRIBUTES)}
        FROM silver_application""",
    "dim_contract_type": """
        SELECT name_contract_type AS contract_type FROM silver_application EXCEPT SELECT NULL""",
    "dim_customer_segment": f"SELECT DISTINCT sk_id_curr, {SEGMENT_COLUMNS} FROM silver_application",
    "risk_fact": f"""
        SELECT *, {EXPOSURE_COLUMNS}, {FLAG_COLUMNS}
        FROM customer_profile JOIN dim_customer_segment USING (sk_id_curr)""",
    "application_metrics": f"""
        SELECT {outcome_aggs_sql("application_count")}, sum(amt_credit) AS total_credit,
               avg(amt_credit) AS average_credit, avg(amt_income_total) AS average_income
        FROM risk_fact""",
    "segment_risk": f"""
        SELECT segment_type, segment, {outcome_aggs_sql("customer_count")},
               avg(amt_income_total) AS average_income, avg(amt_credit) AS average_credit
        FROM (SELECT *, unnest(['INCOME', 'AGE', 'CREDIT_EXPOSURE']) AS segment_type,
                     unnest([income_segment, age_segment, credit_exposure_segment]) AS segment
              FROM risk_fact)
        GROUP BY ALL""",
    "contract_type_risk": f"""
        SELECT name_contract_type AS contract_type, {outcome_aggs_sql("customer_count")},
               avg(amt_credit) AS average_credit
        FROM risk_fact GROUP BY ALL""",
    "ml_features": f"""
        SELECT sk_id_curr, {_FEATURE_COLUMNS}, target
        FROM risk_fact f JOIN dim_customer c USING (sk_id_curr)""",
}

_PROFILE_NUMERIC_COLUMNS = [
    *(
        name
        for name, dtype in APPLICATION.cleaned_columns.items()
        if dtype != "string" and name not in ("sk_id_curr", "target")
    ),
    *HISTORY_MEASURES,
]

DIM_CUSTOMER = build_query("FROM dim_customer", RELATIONS)
DIM_CONTRACT_TYPE = build_query("FROM dim_contract_type", RELATIONS)
DIM_CUSTOMER_SEGMENT = build_query("FROM dim_customer_segment", RELATIONS)
RISK_FACT = build_query(
    pack_columns("risk_fact", _PROFILE_NUMERIC_COLUMNS, "profile_numbers"), RELATIONS
)
APPLICATION_METRICS = build_query("FROM application_metrics", RELATIONS)
SEGMENT_RISK = build_query("FROM segment_risk", RELATIONS)
CONTRACT_TYPE_RISK = build_query("FROM contract_type_risk", RELATIONS)
ML_FEATURES = build_query(
    pack_columns("ml_features", NUMERIC_FEATURES, "numeric_features"), RELATIONS
)

GOLD_TABLE_SIZES = build_query(
    union_all(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in RELATIONS
        if name == "customer_profile" or name not in silver_sql.RELATIONS
    ),
    RELATIONS,
)
