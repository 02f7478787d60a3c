"""DataFrame and column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanloom.runtime import scratch_scope, settings

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once even if `func` uses it for every element of an array."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_column: Column) -> DataFrame:
    """Append the fields of a struct as top-level columns, replacing any existing columns with the same names."""
    temp_column = make_unique_column_name(df, "result")
    struct_df = df.withColumn(temp_column, struct_column)
    return (
        struct_df.drop(*struct_df.schema[temp_column].dataType.names)
        .select("*", f"{temp_column}.*")
        .drop(temp_column)
    )


def apply_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` and return exactly the columns of `docs`, aliasing extra ones to avoid name collisions."""
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"_extra_{index}"
        for index, name in enumerate(docs.columns)
    ]
    return transform(docs.toDF(*aliases)).select(*aliases).toDF(*docs.columns)


def with_exclusive_prefix_sum(
    df: DataFrame,
    group_key: str,
    bucket_key: str,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Add the sum of `value` over the preceding rows of each `group_key`, ordered by `bucket_key` and `order_by`.

    Tasks sort individual buckets, never a whole group. One total per (group, bucket) is broadcast, so the
    caller must bound the number of such pairs. Neither key may be null.
    """
    totals_df = df.groupBy(group_key, bucket_key).agg(F.sum(value).alias(output_column))
    cumulative_frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = (
        Window.partitionBy(group_key).orderBy(bucket_key).rowsBetween(*cumulative_frame)
    )
    offsets_df = totals_df.withColumn(
        output_column, F.sum(output_column).over(group_window) - F.col(output_column)
    )
    bucket_window = (
        Window.partitionBy(group_key, bucket_key)
        .orderBy(*order_by)
        .rowsBetween(*cumulative_frame)
    )
    return (
        df.repartitionByRange(group_key, bucket_key)
        .join(F.broadcast(offsets_df), [group_key, bucket_key])
        .withColumn(
            output_column,
            F.col(output_column) + F.sum(value).over(bucket_window) - value,
        )
    )


@contextmanager
def working_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Open a `scratch_scope` that also deletes each step's shuffle files as soon as its table is written."""
    shuffle_cleanup_conf = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
    }
    with settings(spark, shuffle_cleanup_conf), scratch_scope(spark) as persist_result:
        yield persist_result
