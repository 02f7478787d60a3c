"""Helpers for creating, reshaping and unioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from loanloom.functions.columns import column, quoted
from loanloom.runtime import map_concurrently

ColumnTypes = Mapping[str, str]

BROADCAST_KEYS = 1_000_000


def parse_column_types(ddl: str) -> dict[str, str]:
    """Parse DDL such as "id bigint, name string" into a name-to-type mapping. Supports simple types only."""
    return dict(declaration.split() for declaration in ddl.split(","))


def to_ddl(columns: ColumnTypes) -> str:
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in columns.items())


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, which is embedded in the plan and launches no tasks."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Select exactly `columns`, cast to the given types. Missing columns are filled with nulls."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({quoted(name) if name in existing_columns else 'NULL'} AS {dtype}) AS {quoted(name)}"
            for name, dtype in columns.items()
        )
    )


def pad(df: DataFrame, columns: ColumnTypes) -> DataFrame:
    """Add any `columns` missing from `df` as typed nulls."""
    existing_columns = set(df.columns)
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS {quoted(name)}"
        for name, dtype in columns.items()
        if name not in existing_columns
    ]
    return df.selectExpr("*", *null_exprs) if null_exprs else df


def pack_numeric_columns(df: DataFrame, columns: Iterable[str], into: str) -> DataFrame:
    """Replace numeric columns with one array of doubles, ordered by column name and preserving nulls."""
    names = sorted(columns)
    elements = ", ".join(f"double({quoted(name)})" for name in names)
    return df.withColumn(into, F.expr(f"array({elements})")).drop(*names)


def unpivot_as_strings(
    df: DataFrame,
    columns: Sequence[str],
    name: str,
    value: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot `columns` into string columns `name` and `value`, with `keep` as the identifier columns."""
    if not columns:
        return pad(df.select(*keep), {name: "string", value: "string"}).limit(0)
    string_df = df.selectExpr(
        *keep, *(f"string({quoted(c)}) AS {quoted(c)}" for c in columns)
    )
    return string_df.unpivot(list(keep), [quoted(c) for c in columns], name, value)


def aggregate_columns(
    df: DataFrame,
    columns: Iterable[str],
    ddl: str,
    agg_fn: Callable[[str, Column], Sequence[Column]],
) -> DataFrame:
    """Return one row per column: `column_name` followed by its aggregates, named and typed by `ddl`.

    All columns are aggregated in a single pass that shuffles one row per task.
    """
    return df.agg(build_column_aggregates(columns, ddl, agg_fn).alias("rows")).select(
        F.inline("rows")
    )


def build_column_aggregates(
    columns: Iterable[str], ddl: str, agg_fn: Callable[[str, Column], Sequence[Column]]
) -> Column:
    """Build the rows of `aggregate_columns` as one array expression, so several reports can share a pass."""
    structs = [F.struct(F.lit(name), *agg_fn(name, column(name))) for name in columns]
    return F.array(*structs).cast(
        ArrayType(StructType.fromDDL(f"column_name string, {ddl}"))
    )


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by name, prepending a `label_col` column that holds each one's key in `dfs`."""
    labelled_dfs = [
        df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled_dfs)


def union_table_reports(
    spark: SparkSession, names: Iterable[str], report: Callable[[str], DataFrame]
) -> DataFrame:
    """Run `report` for each table concurrently and union the results, labelled by `table_name`."""
    return union_with_label(map_concurrently(spark, report, names), "table_name")


def prefilter_for_join(table: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Prefilter a large table for a join with `batch` by dropping rows with no matching join key.

    If the batch has at most `BROADCAST_KEYS` rows, a broadcast semi join scans the table without
    shuffling it. Otherwise the table is returned unfiltered, and the downstream join shuffles it.
    """
    if batch.count() > BROADCAST_KEYS:
        return table
    return table.join(F.broadcast(batch.select(key)), key, "semi")


def split_by_keys(table: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a large table into rows that may match the materialized `keys` and the rest, without a shuffle.

    Up to `BROADCAST_KEYS` keys are broadcast. Above that limit, all rows go to the first DataFrame.
    """
    if keys.count() > BROADCAST_KEYS:
        return table, table.limit(0)
    return tuple(
        table.join(F.broadcast(keys), keys.columns, how) for how in ("semi", "anti")
    )


def sort_report(df: DataFrame, *keys: str, descending: Sequence[str] = ()) -> DataFrame:
    """Sort by `keys`, ascending unless listed in `descending`. Nulls always sort last."""
    return df.orderBy(
        *(
            F.desc_nulls_last(key) if key in descending else F.asc_nulls_last(key)
            for key in keys
        )
    )


def preview(
    df: DataFrame, order_by: Sequence[str], n: int = 10, columns: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`. Each task keeps only its local top `n`."""
    return sort_report(df, *order_by).limit(n).select(*columns)
