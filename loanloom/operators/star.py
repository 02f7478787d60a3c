"""The star schema: dimensions, the risk fact table and the ML feature table.

The source has no key constraints. A customer id with conflicting applications has multiple
dimension rows, so the joins here fan out for that id; the grain checks report this.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.columns import get_existing_columns
from loanloom.names import COPIES_COL, CUSTOMER_KEY, LABEL_COL, RISK_FLAGS, SEGMENTS
from loanloom.operators import risk
from loanloom.operators.frames import split_by_keys
from loanloom.operators.history import HISTORY_MEASURES, NO_HOT_CUSTOMERS
from loanloom.operators.skew import HotKeys
from loanloom.runtime import materialize, materialize_numbers, run_concurrently

CUSTOMER_ATTRIBUTES = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "cnt_children",
    "cnt_fam_members",
    "name_education_type",
    "name_family_status",
    "name_income_type",
    "occupation_type",
    "organization_type",
    "name_housing_type",
)
REGION_ATTRIBUTES = (
    "region_population_relative",
    "region_rating_client",
    "region_rating_client_w_city",
)
DIMENSION_INPUTS = (*CUSTOMER_ATTRIBUTES, *REGION_ATTRIBUTES)
HOUSEHOLD_COUNTS = ("cnt_children", "cnt_fam_members")
CUSTOMER_CATEGORICAL_COLUMNS = tuple(
    name for name in CUSTOMER_ATTRIBUTES if name not in HOUSEHOLD_COUNTS
)
APPLICATION_NUMERIC_COLUMNS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "age_years",
    "employment_years",
    "credit_income_ratio",
    "annuity_income_ratio",
    "ext_source_2",
    "ext_source_3",
)

TEXT_FEATURES = (
    "name_contract_type",
    *CUSTOMER_CATEGORICAL_COLUMNS,
    *SEGMENTS.values(),
)
NUMERIC_FEATURES = (
    *HOUSEHOLD_COUNTS,
    *APPLICATION_NUMERIC_COLUMNS,
    *HISTORY_MEASURES,
    *risk.EXPOSURE_MEASURES,
    *RISK_FLAGS,
)
FEATURES = (*TEXT_FEATURES, *NUMERIC_FEATURES)


def dim_customer(profile_df: DataFrame) -> DataFrame:
    """Build the customer dimension with household, employment, housing and region attributes."""
    return profile_df.select(CUSTOMER_KEY, *DIMENSION_INPUTS).distinct()


def dim_contract_type(profile_df: DataFrame) -> DataFrame:
    """Build the dimension of distinct, non-null contract types."""
    return (
        profile_df.select(F.col("name_contract_type").alias("contract_type"))
        .dropna()
        .distinct()
    )


def dim_customer_segment(profile_df: DataFrame) -> DataFrame:
    """Build the dimension of income, age and exposure segments, with at most 36 rows per customer id."""
    return (
        risk.with_segments(profile_df)
        .select(CUSTOMER_KEY, *SEGMENTS.values())
        .distinct()
    )


def join_segments(
    profile_df: DataFrame, segments_df: DataFrame, hot: HotKeys = NO_HOT_CUSTOMERS
) -> DataFrame:
    """Join the segments to get the fact table grain: one row per application and matching segment row."""
    return hot.join(profile_df, segments_df, "left")


def with_risk(fact_df: DataFrame) -> DataFrame:
    """Add the exposure measures and risk flags."""
    return risk.with_flags(risk.with_exposure(fact_df))


def risk_fact(
    profile_df: DataFrame, segments_df: DataFrame, hot: HotKeys = NO_HOT_CUSTOMERS
) -> DataFrame:
    """Build the risk fact table: the customer profile with segments, exposure measures and risk flags."""
    return with_risk(join_segments(profile_df, segments_df, hot))


def join_customers(
    fact: DataFrame, customers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Join the customer dimension's attributes onto the fact table to get the feature table grain.

    The row count per id is quadratic in its conflicting applications, so `hot` ids are distributed across
    all tasks. If `hot` is omitted, it is computed from `customers`.
    """
    hot = hot or HotKeys.of(customers, CUSTOMER_KEY)
    attributes_df = customers.select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES)
    return hot.join(
        fact.drop(*CUSTOMER_ATTRIBUTES), attributes_df, "left", multiplies=True
    )


def ml_features(
    fact: DataFrame, customers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Build the feature table: the customer id, 13 text and 64 numeric features, and the label."""
    return join_customers(fact, customers, hot).select(
        CUSTOMER_KEY, *FEATURES, LABEL_COL
    )


@dataclass(frozen=True)
class FeatureInputs:
    """The two join inputs of the feature table, for callers that can avoid computing the full join."""

    fact: DataFrame
    customers: DataFrame
    hot: HotKeys

    def stored(self) -> FeatureInputs:
        """Materialize the feature table columns of both inputs, for callers that read them repeatedly."""
        fact_columns = [
            name for name in (*FEATURES, LABEL_COL) if name not in CUSTOMER_ATTRIBUTES
        ]
        fact, customers = run_concurrently(
            self.fact.sparkSession,
            lambda: materialize_numbers(
                self.fact.select(CUSTOMER_KEY, *fact_columns), "fact"
            ),
            lambda: materialize(
                self.customers.select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES), "customers"
            ),
        )
        return FeatureInputs(fact, customers, self.hot)

    def rows(self, *extra_columns: str) -> DataFrame:
        """Return the feature table, plus any `extra_columns` from the fact table."""
        return join_customers(self.fact, self.customers, self.hot).select(
            CUSTOMER_KEY, *FEATURES, LABEL_COL, *extra_columns
        )

    def sides(self) -> list[DataFrame]:
        """Return the features of `fact_side` and `customer_side`, with each row's `copies` weight."""
        side_dfs = (
            build_side(self.fact, self.customers, self.hot)
            for build_side in (fact_side, customer_side)
        )
        return [
            side_df.select(*get_existing_columns(side_df, FEATURES), COPIES_COL)
            for side_df in side_dfs
        ]

    def merged_rows(self) -> DataFrame:
        """Return the feature table, deduplicated before the join, with occurrence counts in `copies`.

        Only rows that share an id can be duplicates, so rows with a unique id skip the hashing and shuffle.
        """

        def deduplicate_with_counts(
            df: DataFrame, columns: Sequence[str], count_col: str
        ) -> DataFrame:
            duplicate_id_df, unique_id_df = split_by_keys(
                df.select(CUSTOMER_KEY, *columns),
                _find_duplicate_ids(df).drop(COPIES_COL),
            )
            counted_df = duplicate_id_df.groupBy(CUSTOMER_KEY, *columns).agg(
                F.count("*").alias(count_col)
            )
            return counted_df.unionByName(unique_id_df.withColumn(count_col, F.lit(1)))

        fact_columns = [
            name for name in (*FEATURES, LABEL_COL) if name not in CUSTOMER_ATTRIBUTES
        ]
        side_dfs = deduplicate_with_counts(
            self.fact, fact_columns, COPIES_COL
        ), deduplicate_with_counts(self.customers, CUSTOMER_ATTRIBUTES, "times")
        joined_df = self.hot.join(*side_dfs, multiplies=True)
        return joined_df.select(
            CUSTOMER_KEY,
            *FEATURES,
            LABEL_COL,
            (F.col(COPIES_COL) * F.col("times")).alias(COPIES_COL),
        )


def fact_side(
    fact: DataFrame, customers: DataFrame, hot: HotKeys = NO_HOT_CUSTOMERS
) -> DataFrame:
    """Return the fact side of the feature table, with `copies` counting each row's occurrences after the join.

    Per-feature statistics can be computed from the two sides at linear cost, even when one id has
    so many conflicting applications that the feature table itself is too large to build.
    """
    return _with_match_counts(fact.drop(*CUSTOMER_ATTRIBUTES), customers, hot)


def customer_side(
    fact: DataFrame, customers: DataFrame, hot: HotKeys = NO_HOT_CUSTOMERS
) -> DataFrame:
    """Return the customer dimension side of the feature table, weighted as in `fact_side`."""
    return _with_match_counts(
        customers.select(CUSTOMER_KEY, *CUSTOMER_ATTRIBUTES), fact, hot
    )


def _with_match_counts(df: DataFrame, other_df: DataFrame, hot: HotKeys) -> DataFrame:
    """Add each row's join fan-out. Only duplicate ids are materialized, usually few enough to be auto-broadcast."""
    return hot.join(df, _find_duplicate_ids(other_df), "left").fillna(1, [COPIES_COL])


def _find_duplicate_ids(df: DataFrame) -> DataFrame:
    counts_df = df.groupBy(CUSTOMER_KEY).agg(F.count("*").alias(COPIES_COL))
    return materialize(counts_df.filter(F.col(COPIES_COL) > 1), "repeated-ids")
