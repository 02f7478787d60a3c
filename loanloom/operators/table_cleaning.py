"""The end-to-end cleaning pipeline for one source table. The order of the steps matters.

Deduplication runs first so that duplicates do not bias any statistic. Nulls are then imputed from the raw
values, including sentinels. Values are repaired last, so nulls introduced by a repair are not imputed.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from loanloom.functions.columns import column, get_offset_columns, get_existing_columns
from loanloom.functions.numeric import try_cast_numeric
from loanloom.names import BUREAU_KEY, CUSTOMER_KEY, KEY_COLUMNS
from loanloom.operators import cleaning
from loanloom.operators.frames import conform_to_schema, pad
from loanloom.operators.imputation import (
    ImputationModel,
    drop_sparse_columns,
    fit_imputation,
    materialize_with_null_counts,
)
from loanloom.specs import TableSpec

# Smaller tables have so few partitions that co-locating rows by key barely speeds up downstream aggregations.
MIN_GROUPED_ROWS = 1_000_000


@dataclass(frozen=True)
class CleanedTable:
    """A deduplicated table and the imputation model fitted on it."""

    spec: TableSpec
    distinct: DataFrame
    imputation: ImputationModel

    @cached_property
    def filled(self) -> DataFrame:
        """The deduplicated rows with nulls imputed and sparse columns dropped, before any repair."""
        return self.imputation.apply(self.distinct)

    @cached_property
    def rows(self) -> DataFrame:
        """The cleaned rows, with all non-sparse columns followed by the derived columns."""
        return repair_and_derive(self.filled, self.spec)

    @cached_property
    def conformed(self) -> DataFrame:
        """The cleaned rows conformed to the spec's schema, with dropped columns restored as nulls."""
        return conform_to_schema(self.rows, self.spec.cleaned_columns)


def standardize_source(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Lowercase a source table's column names and cast known columns to their expected types.

    Values that fail a numeric cast become null; `quality.check_source_types` counts them.
    """
    source_types = {name.lower(): dtype for name, dtype in raw.dtypes}
    target_types = {
        name: spec.columns.get(name, dtype) for name, dtype in source_types.items()
    }
    if list(target_types.items()) == raw.dtypes:
        return raw
    cast_exprs = {
        name: (
            column(name).cast(dtype)
            if dtype == "string"
            else try_cast_numeric(column(name), dtype)
        )
        for name, dtype in target_types.items()
        if dtype != source_types[name]
    }
    return raw.toDF(*source_types).withColumns(cast_exprs)


def clean_table(
    raw: DataFrame,
    spec: TableSpec,
    columns: Iterable[str] | None = None,
    for_later_rows: bool = False,
) -> CleanedTable:
    """Deduplicate the table (the only shuffle of its rows) and fit an imputation model.

    The optimizer cannot prune columns across the statistics passes, so pass `columns` if only some
    source columns are needed. Deduplication still compares all columns, and keys are always kept.
    Large tables are partitioned by customer key, falling back to bureau key, for downstream aggregations.
    """
    unused_columns = (
        set() if columns is None else set(raw.columns).difference(columns, KEY_COLUMNS)
    )
    if unused_columns.union(KEY_COLUMNS).issuperset(raw.columns):
        return CleanedTable(
            spec,
            cleaning.dedup_rows(raw).drop(*unused_columns),
            ImputationModel({}, {}, ()),
        )
    available_keys = get_existing_columns(raw, (CUSTOMER_KEY, BUREAU_KEY))
    row_count = raw.count() if available_keys else None
    partition_key = (
        available_keys[0] if available_keys and row_count >= MIN_GROUPED_ROWS else None
    )
    distinct_df = cleaning.dedup_rows(raw, partition_key, row_count).drop(
        *unused_columns
    )
    distinct_df, null_counts = materialize_with_null_counts(
        distinct_df, f"distinct-{spec.name}", KEY_COLUMNS
    )
    return CleanedTable(
        spec,
        distinct_df,
        fit_imputation(distinct_df, for_later_rows=for_later_rows, counted=null_counts),
    )


def clean_incremental_rows(
    df: DataFrame, spec: TableSpec, imputation: ImputationModel
) -> DataFrame:
    """Clean new rows using a previously fitted imputation model. Supports streaming and drops no rows."""
    return pad(repair_and_derive(imputation.apply(df), spec), spec.cleaned_columns)


def cleaned_layout(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return an empty DataFrame with the cleaned schema, without computing imputation values."""
    return repair_and_derive(drop_sparse_columns(cleaning.dedup_rows(raw)), spec).limit(
        0
    )


def repair_and_derive(imputed_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Repair types, whitespace, offsets and amounts, then add the derived columns. Requires no shuffle."""
    offset_columns = get_offset_columns(imputed_df.columns)
    missing_columns = {
        name: spec.cleaned_columns[name]
        for name in spec.derived_from
        if name not in imputed_df.columns
    }
    cleaned_df = (
        imputed_df.transform(cleaning.cast_counts, spec.counts)
        .transform(cleaning.normalize_whitespace)
        .transform(cleaning.null_sentinels, offset_columns)
        .transform(cleaning.absolute_offsets, offset_columns)
        .transform(cleaning.null_invalid_amounts, spec.amount_rules)
        .transform(pad, missing_columns)
    )
    for derive in spec.derivations:
        cleaned_df = derive(cleaned_df)
    return cleaned_df.drop(*missing_columns)
