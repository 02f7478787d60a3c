"""DuckDB queries for the source profiling reports that have exact results."""

from __future__ import annotations

from loanloom.plans import silver_sql
from loanloom.plans.silver_sql import DERIVED
from loanloom.plans.statements import percent, build_query, union_all
from loanloom.specs import SPECS

SOURCE_COLUMNS = [
    (table, column, dtype)
    for table, spec in SPECS.items()
    for column, dtype in spec.columns.items()
]
DERIVED_COLUMNS = [
    (table, column, "int" if column == "installment_remaining" else "double")
    for table, columns in DERIVED.items()
    for column in columns
]
_HISTORY_KEYS = {
    table: "sk_id_bureau" if table == "bureau_balance" else "sk_id_curr"
    for table in SPECS
    if table != "application"
}


def name_literals_sql(table: str, column: str) -> str:
    return f"'{table}' AS table_name, '{column}' AS column_name"


def _range_stats_sql(column: str) -> str:
    return f"""min({column})::DOUBLE AS min_value, max({column})::DOUBLE AS max_value,
        avg({column}) AS mean_value"""


def _fill_value_sql(table: str, column: str, dtype: str) -> str:
    non_null_rows_sql = f"FROM distinct_{table} WHERE {column} IS NOT NULL"
    if dtype == "string":
        return f"SELECT 'MODE', NULL::DOUBLE, {column} {non_null_rows_sql} GROUP BY 3 ORDER BY -count(*), 3 LIMIT 1"
    return f"SELECT 'MEDIAN', quantile_disc({column}, 0.5)::DOUBLE, NULL::VARCHAR {non_null_rows_sql}"


RELATIONS = {
    **silver_sql.RELATIONS,
    "text_values": union_all(
        f"SELECT {name_literals_sql(table, column)}, {column} AS text FROM {table} WHERE {column} IS NOT NULL"
        for table, column, dtype in SOURCE_COLUMNS
        if dtype == "string"
    ),
    "column_nulls": union_all(
        f"""SELECT {name_literals_sql(table, column)}, '{dtype}' AS data_type, count(*) AS total_rows,
                   count(*) - count({column}) AS null_count,
                   null_count > 0 AND 2 * null_count >= total_rows AS sparse
            FROM distinct_{table}"""
        for table, column, dtype in SOURCE_COLUMNS
    ),
}

TABLE_SHAPES = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count, {len(spec.columns)} AS column_count,
               {"NULL" if table == "bureau_balance" else "count(DISTINCT sk_id_curr)"} AS customer_count,
               {list(spec.columns)} AS column_names
        FROM {table}"""
    for table, spec in SPECS.items()
)

DEDUP_AUDIT = build_query(
    union_all(
        f"""SELECT *, bronze_rows - silver_rows AS duplicates_removed
            FROM (SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS bronze_rows,
                         (SELECT count(*) FROM distinct_{table}) AS silver_rows)"""
        for table in SPECS
    ),
    RELATIONS,
)

NULL_PROFILE = build_query(
    f"""
    SELECT * EXCLUDE sparse, {percent("null_count", "total_rows")} AS null_percentage,
           if(sparse, 'T3 - Highly Missing', 'Needs Review') AS status
    FROM column_nulls WHERE null_count > 0""",
    RELATIONS,
)

_FILLS = union_all(
    f"""SELECT {name_literals_sql(table, column)}, false AS sparse, *
        FROM ({_fill_value_sql(table, column, dtype)}) AS fill(fill_method, numeric_value, text_value)"""
    for table, column, dtype in SOURCE_COLUMNS
)
CLEANING_DECISIONS = build_query(
    f"""
    SELECT table_name, column_name, null_count, sparse AS dropped, fill_method, numeric_value, text_value
    FROM column_nulls LEFT JOIN ({_FILLS}) USING (table_name, column_name, sparse)
    WHERE null_count > 0""",
    RELATIONS,
)

_DERIVED_TYPES = union_all(
    f"SELECT {name_literals_sql(table, column)}, NULL, '{dtype}'"
    for table, column, dtype in DERIVED_COLUMNS
)
COLUMN_CATALOG = build_query(
    f"""
    SELECT *, nullif(regexp_extract(column_name, '^(amt|days|months|cnt|flag|nflag|rate)_'), '')
                  AS name_prefix,
           regexp_matches(column_name, 'date|year') AS date_like
    FROM (SELECT table_name, column_name, data_type AS raw_type,
                 CASE WHEN sparse THEN NULL
                      WHEN regexp_matches(column_name, '^(cnt|nflag)_') THEN 'int'
                      ELSE data_type END AS silver_type
          FROM column_nulls
          UNION ALL {_DERIVED_TYPES})""",
    RELATIONS,
)

CATEGORY_FREQUENCIES = build_query(
    """
    SELECT table_name, column_name, text AS category, count(*) AS row_count
    FROM text_values GROUP BY ALL""",
    RELATIONS,
)

WHITESPACE_VARIANTS = build_query(
    """
    SELECT table_name, column_name, text AS raw_value,
           count(*) OVER (PARTITION BY table_name, column_name) AS variant_count
    FROM (SELECT DISTINCT * FROM text_values WHERE starts_with(text, ' ') OR ends_with(text, ' '))""",
    RELATIONS,
)

CASE_VARIANTS = build_query(
    """
    SELECT table_name, column_name, lower(trim(text, ' ')) AS normalized,
           count(DISTINCT trim(text, ' ')) AS different_forms
    FROM text_values GROUP BY ALL HAVING different_forms > 1""",
    RELATIONS,
)

OFFSET_PROFILE = union_all(
    f"SELECT {name_literals_sql(table, column)}, {_range_stats_sql(column)} FROM {table}"
    for table, column, _ in SOURCE_COLUMNS
    if column.startswith(("days_", "months_"))
)

FEATURE_SUMMARY = build_query(
    union_all(
        f"""SELECT {name_literals_sql(table, column)}, count({column}) AS value_count, {_range_stats_sql(column)}
            FROM silver_{table}"""
        for table, column, _ in DERIVED_COLUMNS
    ),
    RELATIONS,
)

KEY_CARDINALITY = build_query(
    union_all(
        f"""SELECT '{table}' AS table_name, '{key}' AS key_column,
                   ifnull(sum(n), 0)::BIGINT AS total_records, count(*) AS unique_ids,
                   count(*) FILTER (n > 1) AS repeated_ids, ifnull(avg(n), 0) AS avg_records
            FROM (SELECT count(*) AS n FROM distinct_{table} GROUP BY {key})"""
        for table, key in _HISTORY_KEYS.items()
    ),
    RELATIONS,
)

_APPLICANT_SOURCE_BY_KEY = {
    "sk_id_curr": "application",
    "sk_id_bureau": "(FROM bureau WHERE sk_id_curr IN (SELECT sk_id_curr FROM application))",
}
HISTORY_COVERAGE = build_query(
    union_all(
        f"""SELECT * EXCLUDE applicants, applicants - customers_with AS customers_without
            FROM (SELECT '{table}' AS table_name, count(*) AS total_rows,
                         count(*) FILTER ({key} NOT IN (SELECT {key} FROM {_APPLICANT_SOURCE_BY_KEY[key]}))
                             AS unused_rows,
                         (SELECT count(DISTINCT sk_id_curr) FROM {_APPLICANT_SOURCE_BY_KEY[key]}
                          WHERE {key} IN (SELECT {key} FROM {table})) AS customers_with,
                         (SELECT count(DISTINCT sk_id_curr) FROM application) AS applicants
                  FROM distinct_{table})"""
        for table, key in _HISTORY_KEYS.items()
    ),
    RELATIONS,
)
