"""Customer-level train/test splitting and cross-validation fold assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.names import CUSTOMER_KEY, LABEL_COL
from loanloom.operators.ranking import rank_within

SEED = 42
NUM_FOLDS = 3
FOLD_COL = "fold"


def stratified_split(
    df: DataFrame,
    key_col: str = CUSTOMER_KEY,
    label_col: str = LABEL_COL,
    test_share: float = 0.2,
    num_folds: int = NUM_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Return one row per customer with its label, `split_name` and `fold` (null for the test set).

    Splitting by customer rather than by row prevents train/test leakage. Customers are stratified by their
    maximum label. In each class `test_share` is held out, rounded to the nearest customer, and fold
    sizes differ by at most one. Assignment uses a hash of the key, so it is independent of row order.
    """
    customers_df = df.groupBy(key_col).agg(F.max(label_col).alias(label_col))
    ranked_df = rank_within(
        customers_df, label_col, [F.xxhash64(F.lit(seed), key_col), key_col]
    )
    is_test = F.col("position") < F.floor(F.col("group_size") * test_share + 0.5)
    return ranked_df.select(
        key_col,
        label_col,
        F.when(is_test, "test").otherwise("train").alias("split_name"),
        F.when(~is_test, F.col("position") % num_folds).cast("int").alias(FOLD_COL),
    )


def extend_split(
    existing_split_df: DataFrame, df: DataFrame, key_col: str = CUSTOMER_KEY
) -> DataFrame:
    """Split the new customers in `df` while preserving the assignments in `existing_split_df`.

    Test customers therefore remain unseen by any model trained on either split.
    """
    new_split_df = stratified_split(
        df.join(existing_split_df, key_col, "anti"), key_col
    )
    return existing_split_df.unionByName(new_split_df.select(existing_split_df.columns))
