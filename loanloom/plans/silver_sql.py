"""DuckDB reference queries for the silver tables."""

from __future__ import annotations

from loanloom.operators.history import HISTORY_MEASURES
from loanloom.plans.statements import comma_join, pack_columns, ratio, build_query
from loanloom.specs import SPECS

# Conditions that mark an amount as invalid, keyed by (table, column).
INVALID_AMOUNTS = {
    ("bureau", "amt_credit_sum"): "= 1000000000",
    ("bureau", "amt_credit_sum_debt"): "< 0",
    ("bureau", "amt_credit_sum_limit"): "< 0",
    ("credit_card_balance", "amt_drawings_atm_current"): "< 0",
    ("credit_card_balance", "amt_drawings_current"): "< 0",
}

DERIVED = {
    "application": {
        "age_years": "round(days_birth::DOUBLE / 365.25)",
        "employment_years": "round(days_employed::DOUBLE / 365.25, 1)",
        "credit_income_ratio": ratio("amt_credit", "amt_income_total"),
        "annuity_income_ratio": ratio("amt_annuity", "amt_income_total"),
    },
    "bureau": {
        "debt_credit_ratio": ratio("amt_credit_sum_debt", "amt_credit_sum"),
        "overdue_credit_ratio": ratio("amt_credit_sum_overdue", "amt_credit_sum"),
    },
    "bureau_balance": {},
    "previous_application": {
        "credit_application_ratio": ratio("amt_credit", "amt_application"),
        "credit_goods_ratio": ratio("amt_credit", "amt_goods_price"),
    },
    "pos_cash_balance": {
        "installment_remaining": "TRY_CAST(cnt_instalment::BIGINT - cnt_instalment_future AS INTEGER)"
    },
    "credit_card_balance": {
        "credit_utilization_ratio": ratio(
            "amt_balance", "amt_credit_limit_actual", default="0"
        ),
        "payment_to_balance_ratio": ratio("amt_payment_total_current", "amt_balance"),
    },
    "installments_payments": {
        "payment_difference": "amt_payment - amt_instalment",
        "payment_ratio": ratio("amt_payment", "amt_instalment"),
    },
}


def is_kept(table: str, column: str) -> str:
    """Return SQL testing whether cleaning retains a column: it must be under 50% null after deduplication."""
    return (
        f"(SELECT count(*) = 0 OR 2 * count({column}) > count(*) FROM distinct_{table})"
    )


def cleaned_value_sql(table: str, column: str) -> str:
    """Return SQL that imputes a source column of row `r` from the deduplicated table, then cleans the value."""
    from_clause = f"FROM distinct_{table} d WHERE d.{column} IS NOT NULL"
    is_string = SPECS[table].columns[column] == "string"
    if is_string:
        fill_query = f"SELECT d.{column} {from_clause} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1"
    else:
        fill_query = f"SELECT quantile_disc(d.{column}, 0.5) {from_clause}"
    value = f"(CASE WHEN {is_kept(table, column)} THEN coalesce(r.{column}, ({fill_query})) END)"
    if is_string:
        return rf"trim(regexp_replace({value}, '[ \t-\r]+', ' ', 'g'), ' ')"
    if column.startswith(("cnt_", "nflag_")):
        return f"TRY_CAST(trunc({value}) AS INTEGER)"
    if column.startswith(("days_", "months_")):
        return f"abs(nullif({value}, 365243))"
    if (table, column) in INVALID_AMOUNTS:
        return (
            f"CASE WHEN NOT {value} {INVALID_AMOUNTS[table, column]} THEN {value} END"
        )
    return value


def cleaned(table: str, relation: str, *passthrough_cols: str) -> str:
    """Return SQL that cleans `relation` using statistics from the deduplicated rows of `table`."""
    spec = SPECS[table]
    columns = [
        (
            name
            if name.startswith("sk_id_")
            else f"{cleaned_value_sql(table, name)} AS {name}"
        )
        for name in spec.columns
        if name not in spec.optional
    ]
    derived = [f"{sql} AS {name}" for name, sql in DERIVED[table].items()]
    return f"SELECT {comma_join(['*', *derived])} FROM (SELECT {comma_join([*passthrough_cols, *columns])} FROM {relation} r)"


RELATIONS = {
    **{f"distinct_{table}": f"SELECT DISTINCT * FROM {table}" for table in SPECS},
    **{f"silver_{table}": cleaned(table, f"distinct_{table}") for table in SPECS},
    "bureau_summary": """
        SELECT sk_id_curr, count(*) AS bureau_account_count,
               sum(amt_credit_sum) AS bureau_total_credit,
               sum(amt_credit_sum_debt) AS bureau_total_debt,
               sum(amt_credit_sum_overdue) AS bureau_total_overdue,
               avg(amt_credit_sum) AS bureau_avg_credit, avg(amt_credit_sum_debt) AS bureau_avg_debt,
               max(amt_credit_sum) AS bureau_max_credit,
               max(credit_day_overdue) AS bureau_max_days_overdue
        FROM silver_bureau GROUP BY ALL""",
    "bureau_balance_summary": """
        SELECT sk_id_curr, count(*) AS bureau_balance_record_count,
               count(DISTINCT sk_id_bureau) AS bureau_balance_account_count,
               count(DISTINCT months_balance) AS bureau_balance_month_count,
               count(DISTINCT status) AS bureau_balance_status_count
        FROM silver_bureau_balance
        JOIN (SELECT DISTINCT sk_id_bureau, sk_id_curr FROM bureau) USING (sk_id_bureau)
        GROUP BY ALL""",
    "card_summary": """
        SELECT sk_id_curr, count(*) AS credit_card_record_count,
               avg(amt_balance) AS cc_avg_balance, max(amt_balance) AS cc_max_balance,
               avg(amt_credit_limit_actual) AS cc_avg_credit_limit,
               max(amt_credit_limit_actual) AS cc_max_credit_limit,
               avg(credit_utilization_ratio) AS cc_avg_utilization,
               max(credit_utilization_ratio) AS cc_max_utilization,
               sum(amt_payment_total_current) AS cc_total_payment
        FROM silver_credit_card_balance GROUP BY ALL""",
    "installments_summary": """
        SELECT sk_id_curr, count(*) AS installment_record_count,
               sum(amt_instalment) AS total_installment_amount,
               sum(amt_payment) AS total_payment_amount, avg(amt_payment) AS avg_payment_amount,
               avg(payment_ratio) AS avg_payment_ratio,
               min(payment_difference) AS min_payment_difference,
               max(payment_difference) AS max_payment_difference
        FROM silver_installments_payments GROUP BY ALL""",
    "pos_summary": """
        SELECT sk_id_curr, count(*) AS pos_record_count,
               avg(cnt_instalment) AS pos_avg_installments, max(cnt_instalment) AS pos_max_installments,
               avg(cnt_instalment_future) AS pos_avg_future_installments,
               max(sk_dpd) AS pos_max_dpd, max(sk_dpd_def) AS pos_max_dpd_def,
               max(installment_remaining) AS pos_max_installment_remaining
        FROM silver_pos_cash_balance GROUP BY ALL""",
    "previous_summary": """
        SELECT sk_id_curr, count(*) AS previous_application_count,
               sum(amt_application) AS previous_total_application,
               sum(amt_credit) AS previous_total_credit, avg(amt_credit) AS previous_avg_credit,
               max(amt_credit) AS previous_max_credit,
               avg(credit_application_ratio) AS previous_avg_credit_application_ratio,
               avg(credit_goods_ratio) AS previous_avg_credit_goods_ratio
        FROM silver_previous_application GROUP BY ALL""",
}


def join_history_sql(applications: str) -> str:
    """Return SQL that left joins the `applications` relation to all six summaries."""
    joins = (
        f"LEFT JOIN {name} USING (sk_id_curr)"
        for name in RELATIONS
        if name.endswith("_summary")
    )
    return f"SELECT * FROM {applications} {' '.join(joins)}"


RELATIONS["customer_profile"] = join_history_sql("silver_application")

SILVER_APPLICATION = build_query("FROM silver_application", RELATIONS)
SILVER_BUREAU = build_query("FROM silver_bureau", RELATIONS)
SILVER_BUREAU_BALANCE = build_query("FROM silver_bureau_balance", RELATIONS)
SILVER_PREVIOUS_APPLICATION = build_query("FROM silver_previous_application", RELATIONS)
SILVER_POS_CASH_BALANCE = build_query("FROM silver_pos_cash_balance", RELATIONS)
SILVER_CREDIT_CARD_BALANCE = build_query("FROM silver_credit_card_balance", RELATIONS)
SILVER_INSTALLMENTS_PAYMENTS = build_query(
    "FROM silver_installments_payments", RELATIONS
)
BUREAU_SUMMARY = build_query("FROM bureau_summary", RELATIONS)
BUREAU_BALANCE_SUMMARY = build_query("FROM bureau_balance_summary", RELATIONS)
CARD_SUMMARY = build_query("FROM card_summary", RELATIONS)
INSTALLMENTS_SUMMARY = build_query("FROM installments_summary", RELATIONS)
POS_SUMMARY = build_query("FROM pos_summary", RELATIONS)
PREVIOUS_SUMMARY = build_query("FROM previous_summary", RELATIONS)
CUSTOMER_PROFILE = build_query(
    pack_columns("customer_profile", HISTORY_MEASURES, "history_measures"), RELATIONS
)

PROFILE_PREVIEW = build_query(
    """
    SELECT sk_id_curr, target, bureau_account_count, bureau_total_debt, credit_card_record_count,
           installment_record_count, pos_record_count, previous_application_count
    FROM customer_profile ORDER BY sk_id_curr, target LIMIT 10""",
    RELATIONS,
)


def _cleaned_column_count_sql(table: str) -> str:
    retained_flags = (
        f"{is_kept(table, column)}::INTEGER" for column in SPECS[table].columns
    )
    return " + ".join([*retained_flags, str(len(DERIVED[table]))])


_COLUMN_COUNTS = {
    **{f"silver_{table}": _cleaned_column_count_sql(table) for table in SPECS},
    "bureau_summary": 9,
    "bureau_balance_summary": 5,
    "card_summary": 9,
    "installments_summary": 8,
    "pos_summary": 8,
    "previous_summary": 8,
    "customer_profile": f"{_cleaned_column_count_sql('application')} + 41",
}

SILVER_TABLE_SIZES = build_query(
    "\nUNION ALL ".join(
        f"""SELECT '{name}' AS table_name, count(*) AS row_count, ({column_count})::INTEGER AS column_count,
                   {"NULL" if name == "silver_bureau_balance" else "count(DISTINCT sk_id_curr)"}
                       AS customer_count
            FROM {name}"""
        for name, column_count in _COLUMN_COUNTS.items()
    ),
    RELATIONS,
)
