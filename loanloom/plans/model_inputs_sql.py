"""DuckDB queries for feature encoding, class weights and external score metrics."""

from __future__ import annotations

from loanloom.operators.star import NUMERIC_FEATURES, TEXT_FEATURES
from loanloom.plans import gold_sql
from loanloom.plans.statements import comma_join, ratio, build_query, union_all

_SORTED_NUMERIC_FEATURES = sorted(NUMERIC_FEATURES)
_NUMERIC_ARRAY_SQL = (
    f"[{comma_join(f'{name}::DOUBLE' for name in _SORTED_NUMERIC_FEATURES)}]"
)
_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")

RELATIONS = {
    **gold_sql.RELATIONS,
    "number_cells": f"SELECT unnest({_SORTED_NUMERIC_FEATURES}) AS feature, unnest({_NUMERIC_ARRAY_SQL}) AS v FROM ml_features",
    "numeric_feature_stats": f"""
        SELECT feature, count(*) FILTER (occurs AND v IS NULL) AS null_count,
               any_value(middle) AS median_value, avg(filled) AS mean_value,
               if(min(filled) = max(filled), 1, stddev_pop(filled)) AS scale_value
        FROM unnest({_SORTED_NUMERIC_FEATURES}) AS every(feature)
        LEFT JOIN (SELECT *, true AS occurs, coalesce(v, middle) AS filled
                   FROM number_cells
                   JOIN (SELECT feature, median(v) AS middle FROM number_cells GROUP BY 1) USING (feature))
            USING (feature)
        GROUP BY feature""",
    "category_vocabulary": f"""
        SELECT feature, category,
               (row_number() OVER (PARTITION BY feature ORDER BY category) - 1)::INTEGER
                   AS category_index,
               count(*) AS row_count,
               row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
                   AS is_fill_value,
               'cat__' || feature || '_' || category AS encoded_name
        FROM (SELECT unnest({list(TEXT_FEATURES)}) AS feature,
                     unnest([{comma_join(TEXT_FEATURES)}]) AS category
              FROM ml_features)
        WHERE category IS NOT NULL GROUP BY feature, category""",
}


def encode_features_sql(relation: str, *passthrough_columns: str) -> str:
    """Build a query that encodes `relation` using the feature table's statistics and vocabulary."""
    category_indices_sql = comma_join(
        f"list_position(categories['{name}'], coalesce({name}, fills['{name}'])) - 1 AS {name}"
        for name in TEXT_FEATURES
    )
    return f"""
        SELECT {comma_join(passthrough_columns)}, {category_indices_sql},
               [ifnull((coalesce(v, middles[i]) - means[i]) / scales[i], 0) FOR v, i IN {_NUMERIC_ARRAY_SQL}]
                   AS numeric_features
        FROM {relation},
             (SELECT map(list(feature), list(ordered)) AS categories,
                     map(list(feature), list(commonest)) AS fills
              FROM (SELECT feature, list(category ORDER BY category_index) AS ordered,
                           max(category) FILTER (is_fill_value) AS commonest
                    FROM category_vocabulary GROUP BY feature)),
             (SELECT list(median_value ORDER BY feature) AS middles,
                     list(mean_value ORDER BY feature) AS means,
                     list(scale_value ORDER BY feature) AS scales
              FROM numeric_feature_stats)"""


NUMERIC_FEATURE_STATS = build_query("FROM numeric_feature_stats", RELATIONS)
CATEGORY_VOCABULARY = build_query("FROM category_vocabulary", RELATIONS)
ENCODED_FEATURES = build_query(
    encode_features_sql("ml_features", "sk_id_curr", "target"), RELATIONS
)

BALANCED_WEIGHTS = build_query(
    """
    SELECT sk_id_curr, target,
           count(*) OVER () / count(*) OVER (PARTITION BY target)
               / (SELECT count(*) FROM (SELECT DISTINCT target FROM ml_features)) AS class_weight
    FROM ml_features""",
    RELATIONS,
)

CLASSIFICATION_METRICS = build_query(
    union_all(
        f"""SELECT '{score}' AS score_name, tn AS true_negatives, fp AS false_positives,
                   fn AS false_negatives, tp AS true_positives,
                   {ratio("100 * (tp + tn)", "(tp + tn + fp + fn)", "0")} AS accuracy_percent,
                   {ratio("100 * tp", "(tp + fp)", "0")} AS precision_percent,
                   {ratio("100 * tp", "(tp + fn)", "0")} AS recall_percent,
                   {ratio("200 * tp", "(2 * tp + fp + fn)", "0")} AS f1_percent
            FROM (SELECT count(*) FILTER (target = 0 AND {score} >= 0.5) AS tn,
                         count(*) FILTER (target = 0 AND {score} < 0.5) AS fp,
                         count(*) FILTER (target = 1 AND {score} >= 0.5) AS fn,
                         count(*) FILTER (target = 1 AND {score} < 0.5) AS tp
                  FROM distinct_application)""" for score in _SCORES
    ),
    RELATIONS,
)

_PAIRWISE_AREAS = union_all(
    f"""SELECT '{score}' AS score_name, count({score}) FILTER (target = 1) AS default_count,
               count({score}) FILTER (target = 0) AS repaid_count,
               (SELECT 50 * avg(1 + sign(repaid.{score} - defaulted.{score}))
                FROM distinct_application defaulted, distinct_application repaid
                WHERE defaulted.target = 1 AND repaid.target = 0) AS roc_auc_percent
        FROM distinct_application"""
    for score in _SCORES
)
ROC_AUC = build_query(
    f"""
    SELECT *, roc_auc_percent IS NOT NULL
                  AND row_number() OVER (ORDER BY roc_auc_percent DESC NULLS LAST, score_name) = 1
                  AS is_best
    FROM ({_PAIRWISE_AREAS})""",
    RELATIONS,
)
