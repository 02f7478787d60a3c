"""Feature preparation for model training, and evaluation of the external scores used as baselines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import get_existing_columns
from loanloom.ml import encoding, evaluation, split, training
from loanloom.ml.encoding import FEATURES_COL, Encoding
from loanloom.ml.evaluation import AUC_COL, PREDICTION_COL
from loanloom.names import CUSTOMER_KEY, LABEL_COL
from loanloom.operators import star
from loanloom.operators.cleaning import dedup_rows
from loanloom.operators.frames import pack_numeric_columns
from loanloom.plans.portfolio import Portfolio
from loanloom.runtime import frees_scratch, map_concurrently, materialize
from loanloom.sources.warehouse import Warehouse

# Applicant credit scores from external agencies, ranging from 0 to 1. Higher means lower risk.
EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
RISK_SCORE_THRESHOLD = 0.5


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the customers in each class and assign the rest to three folds."""
    return split.stratified_split(Portfolio(spark, data_dir).applications([LABEL_COL]))


def numeric_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill value, mean and scale of each numeric feature over the full feature table."""

    def compute_numeric_stats(df: DataFrame) -> list[encoding.NumericFeature]:
        numeric_columns = get_existing_columns(df, star.NUMERIC_FEATURES)
        numeric_df = materialize(
            df.select(*numeric_columns, star.COPIES_COL), "numbers"
        )
        return encoding.learn_numbers(
            numeric_df, numeric_columns, weight=star.COPIES_COL
        )

    fact_stats, customer_stats = map_concurrently(
        spark,
        compute_numeric_stats,
        Portfolio(spark, data_dir).feature_inputs().sides(),
    ).values()
    return encoding.build_numeric_report(spark, customer_stats + fact_stats)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the one-hot vocabulary and fill value of each categorical feature over the full feature table."""
    inputs = Portfolio(spark, data_dir).form_inputs(["name_contract_type"])
    fact_counts_df, customer_counts_df = (
        encoding.count_categories(
            df, get_existing_columns(df, star.TEXT_FEATURES), weight=star.COPIES_COL
        )
        for df in inputs.sides()
    )
    return encoding.vocabulary(fact_counts_df.unionByName(customer_counts_df))


@frees_scratch
def encode_features(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Encode the full feature table, write the feature vectors and save the fitted encoder for reuse.

    Vectors are written to `encoded_features` in the model layer, and the encoder to `<warehouse>/encoding`.
    The result contains the category indices, with the standardized numeric values in `numeric_features`.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    inputs = Portfolio(spark, data_dir).feature_inputs()
    encoder = Encoding.fit_sides(inputs.sides())
    encoder.save(warehouse.root / "encoding")
    encoded_df = encoder.one_hot(encoder.encode(inputs.rows())).select(
        CUSTOMER_KEY, LABEL_COL, *star.FEATURES, FEATURES_COL
    )
    saved_df = warehouse.model.overwrite_table("encoded_features", encoded_df)
    return pack_numeric_columns(
        saved_df.drop(FEATURES_COL), star.NUMERIC_FEATURES, "numeric_features"
    )


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each row of the feature table so that both classes have the same total weight."""
    inputs = Portfolio(spark, data_dir).form_inputs()
    joined_df = star.join_customers(inputs.fact, inputs.customers, inputs.hot)
    return training.with_balanced_weights(
        materialize(joined_df.select(CUSTOMER_KEY, LABEL_COL), "labels")
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each external score as a classifier that predicts default for scores below 0.5."""
    prediction = (F.col("score") < RISK_SCORE_THRESHOLD).cast("int")
    scored_df = _load_external_scores(spark, data_dir).withColumn(
        PREDICTION_COL, prediction
    )
    metrics_df = evaluation.classification_metrics(scored_df, by=["score_name"])
    return evaluation.reindex_results(EXTERNAL_SCORES, metrics_df, "score_name").drop(
        "place"
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external score and flag the best one."""
    scored_df = _load_external_scores(spark, data_dir).withColumn(
        "risk", -F.col("score")
    )
    auc_df = evaluation.roc_auc(scored_df, by=["score_name"], score="risk")
    flagged_df = evaluation.flag_best_model(
        evaluation.reindex_results(EXTERNAL_SCORES, auc_df, "score_name"), "is_best"
    )
    return flagged_df.withColumn("is_best", F.col("is_best") & F.isnotnull(AUC_COL))


def _load_external_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per distinct application and score. Nulls are kept, as a median adds no ranking signal."""
    applications_df = dedup_rows(Portfolio(spark, data_dir).raw("application"))
    return applications_df.unpivot(
        LABEL_COL, list(EXTERNAL_SCORES), "score_name", "score"
    )
