"""DuckDB queries for the incremental batch jobs over the application feed."""

from __future__ import annotations

from loanloom.operators.star import (
    APPLICATION_NUMERIC_COLUMNS,
    FEATURES,
    HOUSEHOLD_COUNTS,
    NUMERIC_FEATURES,
    TEXT_FEATURES,
)
from loanloom.plans import gold_sql, model_inputs_sql, silver_sql
from loanloom.plans.statements import comma_join, pack_columns, build_query, union_all

MERGED_APPLICATIONS = """
    SELECT DISTINCT *, NULL::BIGINT AS event_id, 'kept' AS change_kind
    FROM application WHERE sk_id_curr NOT IN (SELECT sk_id_curr FROM application_feed)
    UNION ALL BY NAME
    SELECT * EXCLUDE (submitted_ts, received_ts),
           if(sk_id_curr IN (SELECT sk_id_curr FROM application), 'updated', 'inserted') AS change_kind
    FROM application_feed
    QUALIFY row_number() OVER (PARTITION BY sk_id_curr ORDER BY submitted_ts DESC, event_id DESC) = 1"""

REFRESHED_SEGMENT_RISK = build_query(
    "FROM segment_risk",
    {
        **gold_sql.RELATIONS,
        "distinct_application": f"SELECT * EXCLUDE (event_id, change_kind) FROM ({MERGED_APPLICATIONS})",
    },
)

RELATIONS = {
    **model_inputs_sql.RELATIONS,
    "messages": "SELECT DISTINCT * FROM application_feed",
    "cleaned_forms": silver_sql.cleaned("application", "messages", "event_id"),
    "new_features": f"""
        SELECT event_id, sk_id_curr, {comma_join(FEATURES)}
        FROM (SELECT *, {gold_sql.SEGMENT_COLUMNS}, {gold_sql.EXPOSURE_COLUMNS}, {gold_sql.FLAG_COLUMNS}
              FROM ({silver_sql.join_history_sql("cleaned_forms")}))""",
}

NEW_APPLICATION_FEATURES = build_query(
    pack_columns("new_features", NUMERIC_FEATURES, "numeric_features"), RELATIONS
)
ENCODED_NEW_APPLICATIONS = build_query(
    model_inputs_sql.encode_features_sql("new_features", "event_id", "sk_id_curr"),
    RELATIONS,
)


def _psi_sql(feature: str) -> str:
    bin_edges_sql = f"""(SELECT [ordered[(k * len(ordered) + 9) // 10] FOR k IN range(1, 10)] AS cuts
                FROM (SELECT list({feature} ORDER BY {feature}) FILTER ({feature} IS NOT NULL) AS ordered
                      FROM ml_features))"""
    numeric_bin_expr = (
        f"if({feature} IS NULL, NULL, len([cut FOR cut IN cuts IF cut < {feature}]))"
    )
    bin_expr = feature if feature in TEXT_FEATURES else numeric_bin_expr
    return f"""
        SELECT '{feature}' AS feature, count(*)::INTEGER AS bin_count, sum((q - p) * ln(q / p)) AS psi
        FROM (SELECT greatest(sum(of_base), 0.0001) AS p, greatest(sum(of_new), 0.0001) AS q
              FROM (SELECT {bin_expr} AS bin, 1 / count(*) OVER () AS of_base, 0 AS of_new
                    FROM ml_features, {bin_edges_sql}
                    UNION ALL
                    SELECT {bin_expr}, 0, 1 / count(*) OVER () FROM new_features, {bin_edges_sql})
              GROUP BY bin)
        HAVING count(*) > 0"""


FEATURE_DRIFT = build_query(
    union_all(
        map(_psi_sql, (*TEXT_FEATURES, *HOUSEHOLD_COUNTS, *APPLICATION_NUMERIC_COLUMNS))
    ),
    RELATIONS,
)
