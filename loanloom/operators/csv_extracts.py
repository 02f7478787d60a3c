"""Schema inference and validation for CSV extracts supplied as rows of `file_id`, `line_no` and `line_text`.

Every file has its own header on line 1. Lines are validated without repartitioning by file,
so even a very large file is processed in parallel across tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.csv_text import (
    NUMBER_SYNTAX,
    all_written_as,
    is_out_of_range,
    is_written_as,
    split_fields,
    unquote,
)
from loanloom.operators.frames import ColumnTypes
from loanloom.runtime import materialize

# Candidate types for inference, narrowest first. Each can hold the values of the preceding types.
_TYPE_WIDENING_ORDER = ("bigint", "double", "string")


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return one row per file and header field, with the narrowest type that fits all its values.

    Only well-formed lines with the same field count as their header are considered. Grouping by file,
    field count and position matches values to their header fields in a single scan, without a join.
    """
    is_header = F.col("line_no") == 1
    value = F.col("value")
    type_rank = (
        F.when(is_header | (value == ""), None)
        .when(~is_written_as(value, "double"), _TYPE_WIDENING_ORDER.index("string"))
        .when(
            value.contains(".") | value.try_cast("bigint").isNull(),
            _TYPE_WIDENING_ORDER.index("double"),
        )
        .otherwise(_TYPE_WIDENING_ORDER.index("bigint"))
    )
    field_stats_df = (
        lines_df.filter("line_no >= 1 AND line_text <> ''")
        .withColumn("fields", split_fields(F.col("line_text")))
        .select(
            "file_id",
            "line_no",
            F.array_size("fields").alias("width"),
            F.posexplode_outer("fields"),
        )
        .withColumn("value", unquote(F.col("col")))
        .groupBy("file_id", "width", "pos", F.when(is_header, value).alias("name"))
        .agg(
            F.max(type_rank).alias("widest"),
            F.count_if(~is_header & (value != "")).alias("value_count"),
            F.count_if(~is_header & (value == "")).alias("empty_count"),
        )
    )
    max_type_rank = F.coalesce(
        F.max("widest"), F.lit(_TYPE_WIDENING_ORDER.index("string"))
    )
    return (
        field_stats_df.groupBy(
            "file_id", "width", (F.col("pos") + 1).alias("column_position")
        )
        .agg(
            F.lower(F.max("name")).alias("column_name"),
            F.get(F.lit(list(_TYPE_WIDENING_ORDER)), max_type_rank).alias(
                "inferred_type"
            ),
            F.sum("value_count").alias("value_count"),
            F.sum("empty_count").alias("empty_count"),
        )
        .filter("column_name IS NOT NULL")
        .drop("width")
    )


def validate_lines(lines_df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Validate every non-empty data line against `schema`.

    `verdict` is 'bad_shape' if the line or its header is malformed or their field counts differ,
    'bad_value' if a value is invalid for its type, and 'ok' otherwise. Typed columns are populated only
    for 'ok' lines. Header names are matched case-insensitively in any order; unknown names are ignored.
    """
    raw_values = {name: F.col("texts")[i] for i, name in enumerate(schema)}
    numeric_types = {
        name: dtype for name, dtype in schema.items() if dtype in NUMBER_SYNTAX
    }
    has_valid_syntax = all_written_as(
        [raw_values[name] for name in numeric_types], list(numeric_types.values())
    )
    cast_struct = F.struct(
        *(
            raw_values[name].try_cast(dtype).alias(name)
            for name, dtype in schema.items()
        )
    )
    typed_values = F.col("typed")
    invalid_conditions = [
        raw_values[name].isNotNull() & is_out_of_range(typed_values[name])
        for name in numeric_types
    ]
    has_invalid_value = reduce(or_, invalid_conditions, F.lit(False))
    has_valid_shape = F.coalesce(F.array_size("fields") == F.col("width"), F.lit(False))
    is_valid = F.col("verdict") == "ok"

    def get_field_value(position: Column) -> Column:
        field = F.get("fields", position)
        return F.when(~field.isin("", '""'), unquote(field))

    return (
        lines_df.filter("line_no > 1 AND line_text <> ''")
        .join(_resolve_file_layouts(lines_df, schema), "file_id", "left")
        .withColumn("fields", split_fields(F.col("line_text")))
        .withColumn("texts", F.transform("at", get_field_value))
        .withColumn("typed", F.when(has_valid_syntax, cast_struct))
        .withColumn(
            "verdict",
            F.when(~has_valid_shape, "bad_shape")
            .when(has_invalid_value, "bad_value")
            .otherwise("ok"),
        )
        .select(
            "file_id",
            "line_no",
            "line_text",
            "verdict",
            *(F.when(is_valid, typed_values[name]).alias(name) for name in schema),
        )
    )


def _resolve_file_layouts(lines_df: DataFrame, schema: ColumnTypes) -> DataFrame:
    """Return each file's field count (`width`) and the header position of each column (`at`, -1 if absent).

    The result is materialized so the planner sees its actual size. Below the broadcast threshold the join
    does not shuffle the lines; above it they are shuffled, and a very large file is split across tasks.
    """
    header_names = F.transform(
        split_fields(F.col("line_text")), lambda field: F.lower(unquote(field))
    )
    headers_df = lines_df.filter("line_no = 1 AND line_text <> ''").withColumn(
        "names", header_names
    )
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in schema)
    )
    layouts_df = headers_df.select(
        "file_id", F.array_size("names").alias("width"), positions.alias("at")
    )
    return materialize(layouts_df, "layouts")
