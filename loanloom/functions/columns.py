"""Helpers for quoting and selecting columns whose names come from the data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def sql_double(value: float | None) -> str:
    """Format `value` as a SQL double expression without losing precision."""
    return "double(NULL)" if value is None else f"double('{value!r}')"


def column(name: str) -> Column:
    """Return the column named exactly `name`. Dots are not treated as nested field access."""
    return F.col(quoted(name))


def get_numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def get_offset_columns(names: Iterable[str]) -> list[str]:
    """Return the columns that hold day or month offsets from the application date."""
    return [name for name in names if name.lower().startswith(("days_", "months_"))]


def get_amount_columns(names: Iterable[str]) -> list[str]:
    """Return the columns that hold monetary amounts."""
    return [name for name in names if name.lower().startswith("amt_")]


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns in `names` that exist in `df`."""
    existing_columns = set(df.columns)
    return [name for name in names if name in existing_columns]
