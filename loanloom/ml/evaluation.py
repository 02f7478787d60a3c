"""Compute exact evaluation metrics for any number of classifiers at once.

These functions take scored rows with the label column `target`, where 1 is the positive class, and
the grouping columns `by` that identify each classifier.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanloom.functions.numeric import safe_divide, sum_or_zero
from loanloom.names import LABEL_COL, PROBABILITY_COL
from loanloom.operators.frames import create_local_df, union_with_label, to_ddl
from loanloom.runtime import materialize

PREDICTION_COL = "predicted_target"

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_MATRIX_CELLS = {
    "true_negatives": (0, 0),
    "false_positives": (0, 1),
    "false_negatives": (1, 0),
    "true_positives": (1, 1),
}
METRIC_COLUMNS = (
    "accuracy_percent",
    "precision_percent",
    "recall_percent",
    "f1_percent",
)
AUC_COL = "roc_auc_percent"


def classification_metrics(
    scored: DataFrame, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1. A zero denominator gives 0.

    `weight` names a frequency weight column.
    """

    def count_cell(actual: int, predicted: int) -> Column:
        matches = (F.col(LABEL_COL) == actual) & (F.col(PREDICTION_COL) == predicted)
        return sum_or_zero(F.when(matches, F.col(weight) if weight else 1))

    counts_df = scored.groupBy(*by).agg(
        *(
            count_cell(*classes).alias(cell)
            for cell, classes in CONFUSION_MATRIX_CELLS.items()
        )
    )
    tn, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
    ratios = (
        (tp + tn, tp + tn + fp + fn),
        (tp, tp + fp),
        (tp, tp + fn),
        (2 * tp, 2 * tp + fp + fn),
    )
    return counts_df.withColumns(
        {
            metric: safe_divide(100.0 * num, denom, default=0.0)
            for metric, (num, denom) in zip(METRIC_COLUMNS, ratios)
        }
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Return the confusion matrix as four rows, including cells with a zero count."""
    stack_args = ", ".join(
        f"{actual}, {predicted}, {cell}"
        for cell, (actual, predicted) in CONFUSION_MATRIX_CELLS.items()
    )
    return classification_metrics(scored).selectExpr(
        f"stack({len(CONFUSION_MATRIX_CELLS)}, {stack_args}) AS (actual_target, {PREDICTION_COL}, application_count)"
    )


def cutoff_table(scored: DataFrame) -> DataFrame:
    """Compute metrics for each cutoff from 0 to 100 percent, treating probabilities above it as positive.

    Rows are pre-aggregated by the highest cutoff they exceed, so only the counts are exploded across 101 cutoffs.
    """
    probability = F.col(PROBABILITY_COL)
    floor_percent = F.floor(F.col(PROBABILITY_COL) * 100)
    highest_cutoff = (
        floor_percent
        - 1
        + sum(
            (probability > (floor_percent + step) / 100).cast("int") for step in (0, 1)
        )
    )
    counts_df = scored.groupBy(LABEL_COL, highest_cutoff.alias("highest")).count()
    padded_df = counts_df.union(
        create_local_df(scored.sparkSession, [(0, 0, 0)], "a int, b long, c long")
    )
    exploded_df = padded_df.withColumn(
        "cutoff_percent", F.explode(F.sequence(F.lit(0), F.lit(100)))
    )
    exploded_df = exploded_df.withColumn(
        PREDICTION_COL, (F.col("highest") >= F.col("cutoff_percent")).cast("int")
    )
    tn, fp, fn, tp = map(F.col, CONFUSION_MATRIX_CELLS)
    flagged_percent = safe_divide(
        100.0 * (tp + fp), tn + fp + fn + tp, default=0.0
    ).alias("flagged_percent")
    metrics_df = classification_metrics(exploded_df, ["cutoff_percent"], weight="count")
    return metrics_df.select(
        "cutoff_percent", *CONFUSION_MATRIX_CELLS, flagged_percent, *METRIC_COLUMNS[1:]
    )


def roc_auc(
    scored: DataFrame, by: Sequence[str] = (), score: str = PROBABILITY_COL
) -> DataFrame:
    """Compute ROC AUC as the percentage of (defaulted, repaid) pairs in which the default scores higher.

    Ties count as half. To avoid enumerating pairs or sending all of a classifier's scores to one task,
    rows are aggregated by score and then by score range, so each merge only counts the pairs that span
    its partial aggregates. AUC is null if either class is absent.
    """
    per_score_df = (
        scored.dropna(subset=[LABEL_COL, score])
        .groupBy(*by, score)
        .agg(
            F.count_if(F.col(LABEL_COL) == 1).alias("bad"),
            F.count_if(F.col(LABEL_COL) == 0).alias("good"),
        )
        .withColumn("pairs", _to_decimal(F.col("bad")) * F.col("good") / 2)
        .repartitionByRange(*by, score)
        .withColumn("score_range", F.spark_partition_id())
    )
    per_range_df = _merge_auc_partials(per_score_df, [*by, "score_range"], score)
    total_pairs = F.col("bad").cast("double") * F.col("good")
    return _merge_auc_partials(per_range_df, by, "score_range").select(
        *by,
        F.col("bad").alias("default_count"),
        F.col("good").alias("repaid_count"),
        safe_divide(F.col("pairs").cast("double") * 100, total_pairs).alias(AUC_COL),
    )


def _merge_auc_partials(
    partials_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial aggregates in score order. Each one's defaults outrank all repaid rows in earlier ones."""
    preceding_repaid = F.sum("good").over(
        Window.partitionBy(*by).orderBy(order_col)
    ) - F.col("good")
    return (
        partials_df.withColumn(
            "pairs", F.col("pairs") + _to_decimal(F.col("bad")) * preceding_repaid
        )
        .groupBy(*by)
        .agg(*(F.sum(name).alias(name) for name in ("bad", "good", "pairs")))
    )


def _to_decimal(count: Column) -> Column:
    """Cast to decimal, since the product of two row counts can overflow 64 bits."""
    return count.cast("decimal(14, 0)")


def evaluate_by_cohort(scored: DataFrame, cohort_col: str) -> DataFrame:
    """Compute each cohort's customer count, known outcome count and model performance on those outcomes."""
    counts_df = scored.groupBy(cohort_col).agg(
        F.count("*").alias("customer_count"),
        F.count(LABEL_COL).alias("outcome_count"),
        F.count_if(F.col(LABEL_COL) == 1).alias("default_count"),
        F.avg(F.when(F.isnotnull(LABEL_COL), F.col(PROBABILITY_COL))).alias(
            "mean_probability"
        ),
    )
    metrics_df = classification_metrics(scored, [cohort_col]).selectExpr(
        cohort_col,
        "true_positives + false_positives AS high_risk_count",
        "true_positives AS caught_count",
        "precision_percent",
        "recall_percent",
    )
    return counts_df.join(metrics_df, cohort_col).join(
        roc_auc(scored, [cohort_col]).select(cohort_col, AUC_COL), cohort_col, "left"
    )


def reindex_results(names: Sequence[str], results_df: DataFrame, key: str) -> DataFrame:
    """Return one row per name, with its index in `names` as `place`. Missing values other than AUC become 0."""
    index_df = create_local_df(
        results_df.sparkSession, enumerate(names), f"place int, {key} string"
    )
    fill_cols = [name for name in results_df.columns if name not in (key, AUC_COL)]
    return index_df.join(results_df, key, "left").fillna(0, fill_cols)


def flag_best_model(comparison_df: DataFrame, flag_col: str) -> DataFrame:
    """Flag the classifier with the highest AUC, breaking ties by lowest `place`.

    The input (one row per classifier) is collected eagerly, so reusing the result does not recompute it.
    """
    rows = sorted(comparison_df.collect(), key=lambda row: row.place)
    best_row = max(rows, key=lambda row: -1 if row[AUC_COL] is None else row[AUC_COL])
    schema = to_ddl({**dict(comparison_df.dtypes), flag_col: "boolean"})
    return create_local_df(
        comparison_df.sparkSession, [(*row, row is best_row) for row in rows], schema
    ).drop("place")


def compare_models(scored_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per model with its confusion matrix, five metrics and index in the mapping (`place`)."""
    key = "model_name"
    scores = {
        name: df.select(LABEL_COL, PREDICTION_COL, PROBABILITY_COL)
        for name, df in scored_by_model.items()
    }
    scored = materialize(union_with_label(scores, key), "scores")
    metrics_df = classification_metrics(scored, [key])
    auc_df = roc_auc(scored, [key]).select(key, AUC_COL)
    return reindex_results(
        list(scored_by_model), metrics_df.join(auc_df, key, "left"), key
    )


def select_model(comparison_df: DataFrame) -> DataFrame:
    """Add `is_selected` to the result of `compare_models`."""
    return flag_best_model(comparison_df, "is_selected")
