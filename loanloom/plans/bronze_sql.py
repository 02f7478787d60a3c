"""DuckDB queries for the jobs that read CSV extracts."""

from __future__ import annotations

from loanloom.plans.bronze import EXTRACT_COLUMNS
from loanloom.plans.statements import comma_join, build_query

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def _is_castable_sql(expr: str, dtype: str) -> str:
    if dtype == "string":
        return "true"
    pattern = r"-?[0-9]+(\.[0-9]+)?" if dtype == "double" else "-?[0-9]+"
    return f"(regexp_full_match({expr}, '{pattern}') AND isfinite(TRY_CAST({expr} AS {dtype})) IS TRUE)"


RELATIONS = {
    "parsed": f"""
        SELECT file_id, line_no,
               CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN
                   [if(f[1] = '"', replace(f[2:-2], '""', '"'), f)
                    FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1)]
               END AS fields
        FROM bureau_csv_lines WHERE line_text <> ''""",
    "headers": "SELECT file_id, [lower(f) FOR f IN fields] AS header FROM parsed WHERE line_no = 1",
    "records": """
        SELECT *, (len(fields) = len(header)) IS TRUE AS has_shape
        FROM parsed LEFT JOIN headers USING (file_id) WHERE line_no > 1""",
}

INFERRED_TYPES = build_query(
    f"""
    SELECT file_id, place::INTEGER AS column_position, column_name,
           CASE WHEN bool_and({_is_castable_sql("v", "bigint")}) FILTER (v <> '') THEN 'bigint'
                WHEN bool_and(regexp_full_match(v, '-?[0-9]+([.][0-9]+)?')) FILTER (v <> '')
                    THEN 'double'
                ELSE 'string' END AS inferred_type,
           count(*) FILTER (v <> '') AS value_count, count(*) FILTER (v = '') AS empty_count
    FROM (SELECT file_id, unnest(header) AS column_name, generate_subscripts(header, 1) AS place
          FROM headers)
    LEFT JOIN (SELECT file_id, unnest(fields) AS v, generate_subscripts(fields, 1) AS place
               FROM records WHERE has_shape) USING (file_id, place)
    GROUP BY file_id, place, column_name""",
    RELATIONS,
)

_RAW_TEXT_COLUMNS = comma_join(
    f"nullif(fields[list_position(header, '{c}')], '') AS {c}" for c in EXTRACT_COLUMNS
)
_ALL_CASTABLE = " AND ".join(
    f"({c} IS NULL OR {_is_castable_sql(c, dtype)})"
    for c, dtype in EXTRACT_COLUMNS.items()
)
_TYPED_COLUMNS = comma_join(
    f"if(verdict = 'ok', {c}, NULL)::{dtype} AS {c}"
    for c, dtype in EXTRACT_COLUMNS.items()
)

VALIDATED_LINES = build_query(
    f"""
    SELECT file_id, line_no, verdict, {_TYPED_COLUMNS}
    FROM (SELECT *, CASE WHEN NOT has_shape THEN 'bad_shape'
                         WHEN {_ALL_CASTABLE} THEN 'ok' ELSE 'bad_value' END AS verdict
          FROM (SELECT file_id, line_no, has_shape, {_RAW_TEXT_COLUMNS} FROM records))""",
    RELATIONS,
)
