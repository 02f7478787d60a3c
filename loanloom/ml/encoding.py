"""Encode a feature table as model input: impute nulls, standardize numeric features and one-hot encode categories."""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.functions.columns import column, get_numeric_columns, quoted, sql_double
from loanloom.names import COPIES_COL, CUSTOMER_KEY, LABEL_COL
from loanloom.operators.frames import create_local_df, unpivot_as_strings
from loanloom.operators.order_statistics import medians
from loanloom.operators.ranking import rank_within
from loanloom.operators.skew import salted_join
from loanloom.runtime import materialize, materialize_numbers, run_concurrently
from loanloom.sources.files import Location

FEATURES_COL = "features"

# Features with at most this many categories are indexed with an array literal; larger ones use a join.
INLINE_CATEGORIES = 256

_STATS_SCHEMA = "feature string, null_count bigint, median_value double, mean_value double, scale_value double"


class NumericFeature(NamedTuple):
    """Imputation and scaling statistics. `median`, `mean` and `scale` are None if all values were missing."""

    name: str
    null_count: int
    median: float | None = None
    mean: float | None = None
    scale: float | None = None


class CategoricalFeature(NamedTuple):
    """A categorical feature's cardinality, fill value and first `INLINE_CATEGORIES` categories in sorted order."""

    name: str
    size: int = 0
    fill: str | None = None
    categories: Sequence[str] = ()


def split_features_by_type(
    df: DataFrame, exclude: Collection[str] = (CUSTOMER_KEY, LABEL_COL)
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical (string or boolean) feature names of `df`."""
    features_df = df.drop(*exclude)
    categorical_cols = [
        name for name, dtype in features_df.dtypes if dtype in ("string", "boolean")
    ]
    return get_numeric_columns(features_df), categorical_cols


def learn_numbers(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> list[NumericFeature]:
    """Compute each column's exact median, and its mean and population standard deviation after median imputation.

    `weight` names a frequency weight column. Values are centered on the median, which lies within one
    standard deviation of the mean, to avoid catastrophic cancellation in the variance.
    """
    if not columns:
        return []
    col_medians = medians(df, columns, weight)
    values_sql = ", ".join(f"double({quoted(name)})" for name in columns)
    medians_sql = ", ".join(sql_double(col_medians.get(name)) for name in columns)
    moments_df = (
        df.selectExpr(
            f"posexplode(array({values_sql})) AS (place, value)",
            f"{weight or 1} AS times",
        )
        .withColumn("gap", F.expr(f"nanvl(value, NULL) - array({medians_sql})[place]"))
        .groupBy("place")
        .agg(
            F.expr("sum(if(gap IS NULL, times, 0))"),
            F.expr("sum(times * gap) / sum(times)"),
            F.expr("sum(times * gap * gap) / sum(times)"),
        )
    )
    moments = {columns[i]: stats for i, *stats in moments_df.collect()}

    def build_feature(
        name: str,
        null_count: int = 0,
        mean_diff: float = 0.0,
        mean_sq_diff: float = 0.0,
    ) -> NumericFeature:
        if name not in col_medians:
            return NumericFeature(name, null_count)
        return NumericFeature(
            name,
            null_count,
            col_medians[name],
            col_medians[name] + mean_diff,
            math.sqrt(mean_sq_diff - mean_diff**2) or 1.0,
        )

    return [build_feature(name, *moments.get(name, ())) for name in columns]


def build_numeric_report(
    spark: SparkSession, numbers: Sequence[NumericFeature]
) -> DataFrame:
    return create_local_df(spark, numbers, _STATS_SCHEMA)


def count_categories(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count rows per feature and non-null category, optionally weighted by the `weight` column."""
    return (
        unpivot_as_strings(
            df, columns, "feature", "category", keep=[weight] if weight else []
        )
        .filter("category IS NOT NULL")
        .groupBy("feature", "category")
        .agg(F.sum(weight or F.lit(1)).alias("row_count"))
    )


def vocabulary(counts: DataFrame) -> DataFrame:
    """Index each feature's categories from `count_categories` in code point order, and flag the most frequent."""
    ranked_df = rank_within(counts, "feature", ["category"])
    modes_df = ranked_df.groupBy("feature").agg(
        F.expr("min(struct(-row_count AS rarity, position)).position AS commonest")
    )
    return ranked_df.join(F.broadcast(modes_df), "feature").selectExpr(
        "feature",
        "category",
        "int(position) AS category_index",
        "row_count",
        "position = commonest AS is_fill_value",
        "concat('cat__', feature, '_', category) AS encoded_name",
    )


def fit_categorical_features(
    counts: DataFrame, columns: Sequence[str]
) -> tuple[list[CategoricalFeature], DataFrame]:
    """Build a bounded summary per column and the full vocabulary DataFrame from `count_categories` output."""
    vocab_df = materialize(vocabulary(counts), "vocabulary")
    inline_category = F.when(
        F.col("category_index") < INLINE_CATEGORIES, F.col("category")
    )
    summary_df = vocab_df.groupBy("feature").agg(
        F.count("*"),
        F.max(F.when(F.col("is_fill_value"), F.col("category"))),
        F.sort_array(F.collect_list(inline_category)),
    )
    features_by_name = {
        row.feature: CategoricalFeature(*row) for row in summary_df.collect()
    }
    return [
        features_by_name.get(name, CategoricalFeature(name)) for name in columns
    ], vocab_df


@dataclass(frozen=True)
class Encoding:
    """A feature encoder fitted on training data. It can transform both batch and streaming DataFrames."""

    numbers: Sequence[NumericFeature]
    texts: Sequence[CategoricalFeature]
    vocabulary: DataFrame

    @classmethod
    def fit(
        cls, train: DataFrame, exclude: Collection[str] = (CUSTOMER_KEY, LABEL_COL)
    ) -> Encoding:
        """Fit on all features of `train`. It is scanned several times, so it should be materialized first."""
        return cls._fit([train.drop(*exclude)], weight=None)

    @classmethod
    def fit_sides(cls, sides: Sequence[DataFrame]) -> Encoding:
        """Fit on the unjoined `sides` of a table, each with a subset of the features and a `copies` row weight."""
        write_tasks = (partial(materialize_numbers, df, "side") for df in sides)
        return cls._fit(
            run_concurrently(sides[0].sparkSession, *write_tasks), COPIES_COL
        )

    @classmethod
    def _fit(cls, sides: Sequence[DataFrame], weight: str | None) -> Encoding:
        inputs = [
            (df, *split_features_by_type(df, [weight] if weight else []))
            for df in sides
        ]
        counts = reduce(
            DataFrame.union,
            (count_categories(df, cat_cols, weight) for df, _, cat_cols in inputs),
        )
        (cat_features, vocab_df), *numeric_by_side = run_concurrently(
            counts.sparkSession,
            lambda: fit_categorical_features(
                counts, [name for *_, cat_cols in inputs for name in cat_cols]
            ),
            *(
                partial(learn_numbers, df, numeric_cols, weight)
                for df, numeric_cols, _ in inputs
            ),
        )
        return cls(
            sorted(feature for features in numeric_by_side for feature in features),
            cat_features,
            vocab_df,
        )

    def impute_features(self, df: DataFrame) -> DataFrame:
        """Impute numeric features with their median and categorical features with their mode."""
        numeric_exprs = {
            feature.name: F.expr(
                f"coalesce(nanvl(double({quoted(feature.name)}), NULL), {sql_double(feature.median)})"
            )
            for feature in self.numbers
        }
        cat_exprs = {
            feature.name: F.coalesce(
                column(feature.name).cast("string"), F.lit(feature.fill)
            )
            for feature in self.texts
        }
        return df.withColumns(numeric_exprs | cat_exprs)

    def standardize(self, df: DataFrame) -> DataFrame:
        """Center and scale numeric features. A feature with no training values is set to 0."""

        def build_scaling_sql(feature: NumericFeature) -> str:
            if feature.scale is None:
                return "0D"
            return f"({quoted(feature.name)} - {sql_double(feature.mean)}) / {sql_double(feature.scale)}"

        return df.withColumns(
            {
                feature.name: F.expr(build_scaling_sql(feature))
                for feature in self.numbers
            }
        )

    def index_categories(self, df: DataFrame) -> DataFrame:
        """Replace each category with its index. Unseen categories become null."""
        output_cols, inline_exprs = df.columns, {}
        for feature in self.texts:
            if feature.size <= INLINE_CATEGORIES:
                categories = F.lit(list(feature.categories)).cast("array<string>")
                position = F.nullifzero(
                    F.array_position(categories, column(feature.name))
                )
                inline_exprs[feature.name] = (position - 1).cast("int")
            else:
                lookup_df = self.vocabulary.filter(F.col("feature") == feature.name)
                lookup_df = lookup_df.select(
                    "category", "category_index", "row_count"
                ).toDF(feature.name, "_index", "count")
                df = salted_join(
                    df,
                    lookup_df.drop("count"),
                    [feature.name],
                    list(map(column, output_cols)),
                    "left",
                    lookup_df,
                )
                df = df.drop(feature.name).withColumnRenamed("_index", feature.name)
        return df.withColumns(inline_exprs).selectExpr(*map(quoted, output_cols))

    def one_hot(self, indexed_df: DataFrame) -> DataFrame:
        """Add the sparse `features` vector: numeric features followed by one indicator per known category."""
        cat_features = [feature for feature in self.texts if feature.size]
        index_cols = [f"_slot_{i}" for i in range(len(cat_features))]
        one_hot_cols = [f"_indicators_{i}" for i in range(len(cat_features))]
        if cat_features:
            # Map unseen categories to an extra last index, which `dropLast` encodes as all zeros.
            indexed_df = indexed_df.select(
                "*",
                *(
                    F.coalesce(column(feature.name), F.lit(feature.size)).alias(
                        index_col,
                        metadata={
                            "ml_attr": {"type": "nominal", "num_vals": feature.size + 1}
                        },
                    )
                    for index_col, feature in zip(index_cols, cat_features)
                ),
            )
            encoder = OneHotEncoder(
                inputCols=index_cols, outputCols=one_hot_cols, dropLast=True
            )
            indexed_df = encoder.fit(indexed_df).transform(indexed_df)
        input_cols = [*(feature.name for feature in self.numbers), *one_hot_cols]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol=FEATURES_COL
        ).transform(indexed_df)
        return assembled_df.drop(*index_cols, *one_hot_cols)

    def encode(self, df: DataFrame) -> DataFrame:
        """Impute missing values, standardize numeric features and index categorical features."""
        return self.index_categories(self.standardize(self.impute_features(df)))

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the encoded feature vector, leaving the existing columns of `df` unchanged."""
        encoded_df = self.encode(df.withColumn("_original", F.struct("*")))
        return self.one_hot(encoded_df).select("_original.*", FEATURES_COL)

    def name_values(self, values: Sequence[float], value_col: str) -> DataFrame:
        """Pair one value per vector element, such as coefficients, with its `feature_name`."""
        spark = self.vocabulary.sparkSession
        schema = f"feature_name string, {value_col} double"
        numeric_rows = [
            (f"num__{feature.name}", value)
            for feature, value in zip(self.numbers, values)
        ]
        category_keys = (
            (feature.name, index)
            for feature in self.texts
            for index in range(feature.size)
        )
        categorical_df = create_local_df(
            spark,
            [
                (*key, value)
                for key, value in zip(
                    category_keys, values[len(numeric_rows) :], strict=True
                )
            ],
            f"feature string, category_index int, {value_col} double",
        )
        named_df = self.vocabulary.join(categorical_df, ["feature", "category_index"])
        return create_local_df(spark, numeric_rows, schema).union(
            named_df.select("encoded_name", value_col)
        )

    def save(self, folder: Location) -> None:
        self.vocabulary.write.parquet(f"{folder}/vocabulary", mode="overwrite")
        (folder / "features.json").write_json(
            {"numbers": self.numbers, "texts": self.texts}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> Encoding:
        metadata = (folder / "features.json").read_json()
        numeric_features = [NumericFeature(*fields) for fields in metadata["numbers"]]
        cat_features = [CategoricalFeature(*fields) for fields in metadata["texts"]]
        return cls(
            numeric_features, cat_features, spark.read.parquet(f"{folder}/vocabulary")
        )
