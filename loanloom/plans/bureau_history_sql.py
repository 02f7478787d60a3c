"""DuckDB query for the credit bureau history after the incremental extracts are merged."""

from __future__ import annotations

from loanloom.plans import bronze_sql, silver_sql
from loanloom.plans.statements import ratio, build_query

_FLAGGED = f"""
    SELECT *, (coalesce(bureau_total_overdue, 0) > 0)::INTEGER AS overdue_flag,
           ({ratio("coalesce(bureau_total_debt, 0)", "bureau_total_credit", "0")} >= 0.7)::INTEGER AS high_debt_flag
    FROM bureau_summary"""

REFRESHED_BUREAU_HISTORY = build_query(
    """
    SELECT sk_id_curr, now.bureau_account_count - coalesce(was.bureau_account_count, 0) AS added_rows,
           now.bureau_account_count, now.bureau_total_credit, now.bureau_total_debt, now.bureau_total_overdue,
           coalesce(was.overdue_flag, 0) AS overdue_flag_before, now.overdue_flag,
           coalesce(was.high_debt_flag, 0) AS high_debt_flag_before, now.high_debt_flag
    FROM merged_flags now LEFT JOIN delivered_flags was USING (sk_id_curr)""",
    {
        "delivered_flags": build_query(_FLAGGED, silver_sql.RELATIONS),
        **silver_sql.RELATIONS,
        "distinct_bureau": f"""
            FROM bureau
            UNION BY NAME
            SELECT * EXCLUDE (file_id, line_no, verdict) FROM ({bronze_sql.VALIDATED_LINES})
            WHERE verdict = 'ok' AND sk_id_bureau IS NOT NULL AND sk_id_curr IS NOT NULL""",
        "merged_flags": _FLAGGED,
    },
)
