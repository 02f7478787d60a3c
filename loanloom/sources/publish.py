"""Publish a table to an external store through any Spark data source."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanloom.runtime import materialize, scratch_scope
from loanloom.sources.csv_files import CSV_OPTIONS

# Formats that do not store column types.
_UNTYPED_FORMATS = ("csv", "json")

# In CSV, a null is written as an empty field and an empty string as "". Spark reads both as null
# unless `nullValue` is set to a different marker.
_WRITE_DEFAULTS = {"csv": CSV_OPTIONS}
_READ_DEFAULTS = {"csv": {**CSV_OPTIONS, "multiLine": "true", "nullValue": "\0"}}


def publish_table(
    df: DataFrame,
    destination: str | None,
    table_format: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Overwrite the destination with `df` and return the rows read back from it.

    `destination` is a path, or None for connectors that name the table in `options`. `df` is fully
    materialized first, so the previous data can only be lost if the store itself fails.
    """
    with scratch_scope(df.sparkSession):
        writer = materialize(df, "to-publish").write.options(
            **_WRITE_DEFAULTS.get(table_format, {})
        )
        writer.options(**options or {}).save(
            destination, table_format, mode="overwrite"
        )
    reader = df.sparkSession.read.format(table_format).options(
        **_READ_DEFAULTS.get(table_format, {})
    )
    if table_format in _UNTYPED_FORMATS:
        reader = reader.schema(df.schema)
    return reader.options(**options or {}).load(destination)
