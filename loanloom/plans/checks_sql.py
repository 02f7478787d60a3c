"""DuckDB queries for the data quality checks."""

from __future__ import annotations

from collections.abc import Mapping

from loanloom.plans import gold_sql, profiles_sql
from loanloom.plans.profiles_sql import (
    DERIVED_COLUMNS,
    SOURCE_COLUMNS,
    name_literals_sql,
)
from loanloom.plans.silver_sql import INVALID_AMOUNTS, cleaned_value_sql, is_kept
from loanloom.plans.statements import comma_join, ratio, build_query, union_all

RELATIONS = {**gold_sql.RELATIONS, **profiles_sql.RELATIONS}


def _counts_by_stage_sql(table: str, column: str, conditions: Mapping[str, str]) -> str:
    """Build SQL counting a column's values (aliased `v`) per condition, in raw and, unless dropped, in silver."""
    counts = comma_join(
        f"count(*) FILTER ({condition}) AS {name}"
        for name, condition in conditions.items()
    )
    return f"""
        SELECT 'raw' AS stage, {name_literals_sql(table, column)}, {counts} FROM (SELECT {column} AS v FROM {table})
        UNION ALL
        SELECT 'silver', {name_literals_sql(table, column)}, {counts}
        FROM (SELECT {cleaned_value_sql(table, column)} AS v FROM distinct_{table} r)
        HAVING {is_kept(table, column)}"""


def _build_check_query(pass_condition: str, metrics_sql: str) -> str:
    return build_query(
        f"SELECT *, {pass_condition} AS passed FROM ({metrics_sql})", RELATIONS
    )


MISSING_VALUE_CHECK = build_query(
    union_all(
        f"""SELECT table_name, '{stage}' AS stage, max(total_rows) AS row_count,
                   count(*)::INTEGER AS column_count, sum(n)::BIGINT AS null_cells,
                   (count(*) FILTER (sparse))::INTEGER AS sparse_columns,
                   (count(*) FILTER (n > 0 AND NOT sparse))::INTEGER AS review_columns,
                   sparse_columns = 0 AS no_sparse_passed, null_cells = 0 AS no_nulls_passed
            FROM (SELECT *, {null_count_expr} AS n FROM column_nulls WHERE {column_filter}) GROUP BY table_name"""
        for stage, null_count_expr, column_filter in (
            ("deduplicated", "null_count", "true"),
            ("filled", "if(sparse, null_count, 0)", "true"),
            ("pruned", "0", "NOT sparse"),
        )
    ),
    RELATIONS,
)

SCHEMA_CHECK = _build_check_query(
    "actual_type IS NOT NULL AND requirement IN ('present', actual_type)",
    union_all(
        [
            *(
                f"""SELECT unnest(['raw', 'silver']) AS stage, {name_literals_sql(table, column)},
                           'int' AS requirement,
                           unnest(['double', if({is_kept(table, column)}, 'int', NULL)]) AS actual_type"""
                for table, column, dtype in SOURCE_COLUMNS
                if dtype == "double" and column.startswith(("cnt_", "nflag_"))
            ),
            *(
                f"""SELECT unnest(['raw', 'silver']), {name_literals_sql(table, column)}, 'present',
                           unnest([NULL, '{dtype}'])"""
                for table, column, dtype in DERIVED_COLUMNS
            ),
        ]
    ),
)

_WHITESPACE_CONDITIONS = {
    "outer_space_rows": "starts_with(v, ' ') OR ends_with(v, ' ')",
    "repeated_space_rows": r"regexp_matches(v, '[ \t-\r]{2}')",
}
WHITESPACE_CHECK = _build_check_query(
    "outer_space_rows + repeated_space_rows = 0",
    union_all(
        _counts_by_stage_sql(t, c, _WHITESPACE_CONDITIONS)
        for t, c, dtype in SOURCE_COLUMNS
        if dtype == "string"
    ),
)

_OFFSET_CONDITIONS = {
    "sentinel_count": "v = 365243",
    "negative_count": "v < 0",
    "null_count": "v IS NULL",
}
OFFSET_CHECK = _build_check_query(
    "sentinel_count + negative_count = 0",
    union_all(
        _counts_by_stage_sql(table, column, _OFFSET_CONDITIONS)
        for table, column, _ in SOURCE_COLUMNS
        if column.startswith(("days_", "months_"))
    ),
)

AMOUNT_CHECK = _build_check_query(
    "invalid_count = 0",
    union_all(
        _counts_by_stage_sql(
            table, column, {"invalid_count": f"v {rule}", "null_count": "v IS NULL"}
        )
        for (table, column), rule in INVALID_AMOUNTS.items()
    ),
)

_KEYS = {
    **{name: "sk_id_curr" for name in RELATIONS if name.endswith("_summary")},
    "silver_application": "sk_id_curr",
    "silver_bureau": "sk_id_bureau",
    "silver_previous_application": "sk_id_prev",
}
UNIQUE_KEY_CHECK = _build_check_query(
    "duplicate_ids + null_ids = 0",
    union_all(
        f"""SELECT '{name}' AS table_name, '{key}' AS key_column, ifnull(sum(n), 0)::BIGINT AS total_rows,
                   count(*) AS unique_ids, count(*) FILTER (n > 1) AS duplicate_ids,
                   ifnull(max(n) FILTER (id IS NULL), 0) AS null_ids
            FROM (SELECT {key} AS id, count(*) AS n FROM {name} GROUP BY 1)"""
        for name, key in _KEYS.items()
    ),
)

UTILIZATION_CHECK = _build_check_query(
    "avg_utilization_nulls + max_utilization_nulls = 0",
    union_all(
        f"""SELECT '{fallback}' AS fallback, count(*) AS total_rows,
                   count(*) - count(mean) AS avg_utilization_nulls,
                   count(*) - count(highest) AS max_utilization_nulls
            FROM (SELECT avg(used) AS mean, max(used) AS highest
                  FROM (SELECT *, {ratio("amt_balance", "amt_credit_limit_actual", default)} AS used
                        FROM silver_credit_card_balance)
                  GROUP BY sk_id_curr)"""
        for fallback, default in (("zero", "0"), ("none", "NULL"))
    ),
)

JOIN_GRAIN_CHECK = _build_check_query(
    "total_rows = expected_rows AND total_rows = unique_customers AND null_customer_ids = 0",
    """
    SELECT (SELECT count(*) FROM distinct_application) AS expected_rows,
           ifnull(sum(n), 0)::BIGINT AS total_rows, count(*) AS unique_customers,
           count(*) FILTER (n > 1) AS duplicate_customers,
           ifnull(max(n) FILTER (sk_id_curr IS NULL), 0) AS null_customer_ids
    FROM (SELECT sk_id_curr, count(*) AS n FROM customer_profile GROUP BY 1)""",
)

GOLD_GRAIN_CHECK = _build_check_query(
    "total_rows = unique_customers AND ifnull(null_target, 0) = 0",
    union_all(
        f"""SELECT '{name}' AS table_name, count(*) AS total_rows,
                   count(DISTINCT sk_id_curr) AS unique_customers, {null_target_expr} AS null_target
            FROM {name}"""
        for name, null_target_expr in (
            ("dim_customer", "NULL::BIGINT"),
            ("risk_fact", "NULL::BIGINT"),
            ("ml_features", "count(*) - count(target)"),
        )
    ),
)
