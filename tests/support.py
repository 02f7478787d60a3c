"""Test helpers for building small DataFrames and comparing results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.operators.frames import create_local_df
from loanloom.runtime import get_checkpoint_dir


def table(spark, ddl: str, *rows) -> DataFrame:
    """Create a DataFrame from tuples, or from scalars for a single-column schema."""
    return create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], ddl
    )


def values(df: DataFrame, column: str) -> list:
    return df.toArrow()[column].to_pylist()


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and within floating-point tolerance."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        diffs = {
            name: (row[name], expected_row[name])
            for name in row
            if not _is_close(row[name], expected_row[name])
        }
        assert not diffs, f"in the row {row}"


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC as a percentage by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return 50 * float(
        np.mean(1 + np.sign(scores[labels == 1][:, None] - scores[labels == 0]))
    )


def list_scratch_files(spark) -> set[Path]:
    return set(Path(get_checkpoint_dir(spark)).rglob("part-*"))


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the number of rows produced by each task in the final stage."""
    return values(
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count(), "count"
    )


# Disable partition coalescing and automatic broadcast joins so small tables behave like large ones.
LARGE_TABLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _normalize_schema(arrow_table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {dtype.value_type}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, normalize_type(field.type)) for field in arrow_table.schema]


def _sort_rows(arrow_table: pa.Table) -> list[dict]:
    sort_fields = sorted(
        arrow_table.schema, key=lambda field: "double" in str(field.type)
    )

    def row_sort_key(row: dict) -> list:
        """Sort at low precision so floating-point error does not reorder rows, then break ties at higher precision."""
        return [
            _sort_key([row[field.name] for field in sort_fields], places)
            for places in (4, 9)
        ]

    return sorted(arrow_table.to_pylist(), key=row_sort_key)


def _sort_key(value, places: int = 4):
    if isinstance(value, (list, tuple)):
        return (1, [_sort_key(item, places) for item in value])
    if value is None:
        return (0, 0)
    return (1, round(value, places) if isinstance(value, float) else value)


def _is_close(a, b) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
