"""Measure feature drift between a model's training data and new applications."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import quoted, sql_double
from loanloom.functions.numeric import sum_or_zero
from loanloom.operators.frames import union_with_label, unpivot_as_strings
from loanloom.operators.order_statistics import values_at_ranks

NUM_BINS = 10

# Lower bound on bin proportions, which keeps the logarithm finite for empty bins.
MIN_BIN_PROPORTION = 0.0001


def compute_psi(
    base_df: DataFrame,
    new_df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    base_weight: str | None = None,
) -> DataFrame:
    """Compute each feature's population stability index (`psi`) and the number of bins populated in either dataset.

    Numeric features are binned at the exact baseline deciles. Each category gets its own bin, as does null.
    `base_weight` names a frequency weight column in the baseline. A PSI above 0.25 is commonly
    considered significant drift.
    """
    base_df = base_df.withColumn(
        "copies", F.col(base_weight) if base_weight else F.lit(1)
    )
    new_df = new_df.withColumn("copies", F.lit(1))
    weight = F.col("copies")
    [(base_count,)] = base_df.agg(sum_or_zero(weight)).collect()
    bin_exprs = _build_decile_bins(base_df, numeric_cols)

    feature_cols = [*numeric_cols, *categorical_cols]
    datasets = {True: base_df, False: new_df}
    combined_df = union_with_label(
        {key: df.select("copies", *feature_cols) for key, df in datasets.items()},
        "is_base",
    )
    long_df = unpivot_as_strings(
        combined_df.withColumns(bin_exprs),
        feature_cols,
        "feature",
        "bin",
        keep=("is_base", "copies"),
    )
    proportions_df = long_df.groupBy("feature", "bin").agg(
        _bin_proportion(F.when(F.col("is_base"), weight), base_count).alias("p"),
        _bin_proportion(F.when(~F.col("is_base"), weight), new_df.count()).alias("q"),
    )
    return proportions_df.groupBy("feature").agg(
        F.count("*").cast("int").alias("bin_count"),
        F.expr("sum((q - p) * ln(q / p)) AS psi"),
    )


def _build_decile_bins(
    base_df: DataFrame, numeric_cols: Sequence[str]
) -> dict[str, Column]:
    """Build a bin index expression per column: the number of decile boundaries strictly below the value."""
    rank_exprs = [
        f"({k} * n + {NUM_BINS - 1}) div {NUM_BINS}" for k in range(1, NUM_BINS)
    ]
    boundaries = values_at_ranks(base_df, numeric_cols, rank_exprs, weight="copies")

    def build_bin_expr(name: str) -> Column:
        terms = (
            f" + int({quoted(name)} > {sql_double(boundary)})"
            for boundary in boundaries.get(name, ())
        )
        return F.expr(f"if({quoted(name)} IS NULL, NULL, 0){''.join(terms)}")

    return {name: build_bin_expr(name) for name in numeric_cols}


def _bin_proportion(weight: Column, total_count: int) -> Column:
    return F.greatest(F.sum(weight) / max(total_count, 1), F.lit(MIN_BIN_PROPORTION))
