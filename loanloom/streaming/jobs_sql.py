"""DuckDB reference queries for the streaming jobs' expected output after all input is processed."""

from loanloom.plans.gold_sql import FLAG_COLUMNS, INCOME_SEGMENT
from loanloom.plans.silver_sql import RELATIONS, join_history_sql
from loanloom.plans.statements import ratio, build_query

DISTINCT_MESSAGES = "SELECT DISTINCT * FROM application_feed"

DAILY_INTAKE = f"""
    SELECT make_timestamp(epoch_us(submitted_ts))::DATE AS submitted_day, {INCOME_SEGMENT},
           count(*) AS event_count, sum(amt_credit) AS total_credit,
           avg(amt_income_total) AS average_income
    FROM ({DISTINCT_MESSAGES}) GROUP BY ALL"""

REPAYMENT_MEASURES = build_query(
    "FROM installments_summary",
    {
        **RELATIONS,
        "silver_installments_payments": f"""
            SELECT *, amt_payment - amt_instalment AS payment_difference,
                   {ratio("amt_payment", "amt_instalment")} AS payment_ratio
            FROM distinct_installments_payments""",
    },
)

RISK_ALERTS = build_query(
    f"""
    SELECT *, overdue_flag + payment_delay_flag + high_credit_utilization_flag + high_debt_flag
                  AS flag_count
    FROM (SELECT DISTINCT event_id, sk_id_curr, {FLAG_COLUMNS} FROM ({join_history_sql("application_feed")}))
    WHERE flag_count > 0""",
    RELATIONS,
)
