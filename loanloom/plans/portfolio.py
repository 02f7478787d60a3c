"""Compute tables of any layer on demand from the raw tables, without building the warehouse.

Each method reads only the tables it needs and computes fill values only for the required columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from loanloom.names import CUSTOMER_KEY, LABEL_COL
from loanloom.operators import history, risk, star
from loanloom.operators.history import SUMMARIES
from loanloom.operators.skew import HotKeys
from loanloom.operators.star import FeatureInputs
from loanloom.operators.table_cleaning import (
    CleanedTable,
    clean_table,
    standardize_source,
)
from loanloom.runtime import map_concurrently, materialize_numbers, run_concurrently
from loanloom.sources.files import Location, resolve_data_location, escape_glob
from loanloom.specs import SPECS


@dataclass(frozen=True)
class Portfolio:
    """A directory of a lender's raw tables, each stored as Parquet at `<table>.parquet` or `<table>`.

    A warehouse's bronze layer uses the `<table>` layout.
    """

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        suffixed_path, bare_path = (
            Location(self.spark, f"{self.data_dir}/{table}{suffix}")
            for suffix in (".parquet", "")
        )
        return str(
            suffixed_path
            if suffixed_path.exists() or not bare_path.exists()
            else resolve_data_location(bare_path)
        )

    def has_table(self, table: str) -> bool:
        return Location(self.spark, self.path(table)).exists()

    def raw(self, table: str) -> DataFrame:
        df = self.spark.read.parquet(escape_glob(self.path(table)))
        return standardize_source(df, SPECS[table]) if table in SPECS else df

    def cleaned(
        self,
        table: str,
        columns: Iterable[str] | None = None,
        for_later_rows: bool = False,
    ) -> CleanedTable:
        return clean_table(self.raw(table), SPECS[table], columns, for_later_rows)

    def applications(self, columns: Iterable[str] | None = None) -> DataFrame:
        return self.cleaned("application", columns).conformed

    def summary(self, name: str) -> DataFrame:
        summary = SUMMARIES[name]
        inputs = [
            self.cleaned(table, columns).conformed
            for table, columns in summary.reads.items()
        ]
        return summary.roll_up(*inputs)

    def summaries(self, names: Iterable[str] = SUMMARIES) -> list[DataFrame]:
        return list(map_concurrently(self.spark, self.summary, names).values())

    def history(self, summaries: Iterable[str] = SUMMARIES) -> DataFrame:
        """Combine the given summaries into one row per customer and materialize the result."""
        return materialize_numbers(
            history.customer_history(self.summaries(summaries)), "history"
        )

    def applications_and_history(
        self, columns: Iterable[str] | None = None, summaries: Iterable[str] = SUMMARIES
    ) -> Sequence[DataFrame]:
        return run_concurrently(
            self.spark,
            lambda: self.applications(columns),
            lambda: self.history(summaries),
        )

    def profile(self) -> DataFrame:
        """Join the cleaned applications, with all retained columns, to the customer history aggregates."""
        cleaned, history_df = run_concurrently(
            self.spark, lambda: self.cleaned("application"), self.history
        )
        return history.customer_profile(
            cleaned.rows, history_df, HotKeys.of(cleaned.rows, CUSTOMER_KEY)
        )

    def fact_rows(
        self, columns: Iterable[str] = (), summaries: Sequence[str] = ()
    ) -> DataFrame:
        """Return fact rows with the label, the segments and only the requested columns and summaries."""
        required_columns = (LABEL_COL, *risk.SEGMENT_INPUTS, *columns)
        if summaries:
            return _build_fact_rows(
                *self.applications_and_history(required_columns, summaries)
            )[0]
        return _build_fact_rows(self.applications(required_columns))[0]

    def form_inputs(self, columns: Iterable[str] = ()) -> FeatureInputs:
        """Return `fact_rows` without history aggregates, along with the customer dimension."""
        return form_inputs(
            self.applications(
                (LABEL_COL, *risk.SEGMENT_INPUTS, *star.DIMENSION_INPUTS, *columns)
            )
        )

    def feature_inputs(self) -> FeatureInputs:
        return feature_inputs(*self.applications_and_history())

    def features(self) -> DataFrame:
        return build_feature_table(*self.applications_and_history())


def form_inputs(applications_df: DataFrame) -> FeatureInputs:
    """Build the fact rows and customer dimension from cleaned applications only, without history."""
    fact_df, hot_keys = _build_fact_rows(applications_df)
    return FeatureInputs(fact_df, star.dim_customer(applications_df), hot_keys)


def feature_inputs(applications_df: DataFrame, history_df: DataFrame) -> FeatureInputs:
    """Build the risk fact table and customer dimension from cleaned applications and history aggregates."""
    fact_df, hot_keys = _build_fact_rows(applications_df, history_df)
    return FeatureInputs(
        star.with_risk(fact_df), star.dim_customer(applications_df), hot_keys
    )


def build_fact_table(applications_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Build the risk fact table from cleaned applications and customer history aggregates."""
    return feature_inputs(applications_df, history_df).fact


def build_feature_table(applications_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Build the model's feature table from cleaned applications and customer history aggregates."""
    return feature_inputs(applications_df, history_df).rows()


def _build_fact_rows(
    applications_df: DataFrame, history_df: DataFrame | None = None
) -> tuple[DataFrame, HotKeys]:
    hot_keys = HotKeys.of(applications_df, CUSTOMER_KEY)
    profile_df = (
        applications_df
        if history_df is None
        else history.customer_profile(applications_df, history_df, hot_keys)
    )
    return (
        star.join_segments(
            profile_df, star.dim_customer_segment(applications_df), hot_keys
        ),
        hot_keys,
    )
