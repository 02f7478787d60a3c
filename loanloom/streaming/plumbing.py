"""Streaming file source and exactly-once sinks for warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from loanloom.operators.frames import ColumnTypes, create_local_df, to_ddl
from loanloom.runtime import settings
from loanloom.sources.files import Location, escape_glob
from loanloom.sources.keyed_table import KeyedTable
from loanloom.sources.warehouse import Layer

# These jobs have no watermark, so their state grows without bound. RocksDB keeps it off-heap, and
# changelog checkpointing persists only each batch's changes. Existing session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_BATCH_ID = "batch_id"
_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: Maximum files per micro-batch, so a backlog is processed incrementally.
        interval: Processing-time trigger interval, such as "1 minute". If unset, the query
            processes all available input and stops; the next run resumes from the checkpoint.
    """

    files_per_batch: int = 1000
    interval: str | None = None


def read_stream(
    spark: SparkSession, path: str, columns: ColumnTypes, trigger: TriggerConfig
) -> DataFrame:
    """Read a Parquet stream from `path`, which may be a directory or a single file."""
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(str(location))
    # The file source requires a directory or a glob, so a single file is wrapped in a glob pattern.
    parent, _, name = escape_glob(str(location)).rpartition("/")
    pattern = f"{parent}/{name}" if location.is_folder() else f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(to_ddl(columns))
    return reader.option("maxFilesPerTrigger", trigger.files_per_batch).parquet(pattern)


def append_to_table(
    stream: DataFrame, layer: Layer, name: str, trigger: TriggerConfig
) -> DataFrame:
    """Append a stream to a table and return the table after the query terminates.

    Readers see only files from committed batches, so replaying a batch does not create duplicates.
    """
    layer.register(name, stream.schema)
    _run_query(
        stream.writeStream.format(layer.table_format).option("path", layer.path(name)),
        layer,
        name,
        trigger,
    )
    layer.register(name)
    return layer.read_table(name)


def append_enriched(
    stream: DataFrame,
    enrich: Callable[[DataFrame], DataFrame],
    layer: Layer,
    name: str,
    trigger: TriggerConfig,
) -> DataFrame:
    """Enrich and append each micro-batch, and return the table after the query terminates.

    A stream-static join shuffles the whole of a large table on every batch. `enrich` receives the
    batch as a static DataFrame, so it can fetch only the rows it needs. Writes are idempotent: each
    batch has its own table partition, which is overwritten on replay.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        layer.overwrite_partition(
            name, enrich(_materialize_batch(batch_df, layer, name)), _BATCH_ID, batch_id
        )

    _run_query(stream.writeStream.foreachBatch(write_batch), layer, name, trigger)
    if not layer.has_table(name):
        return enrich(_create_empty_frame(stream))
    return layer.read_table(name).drop(_BATCH_ID)


def upsert_into_table(
    agg_df: DataFrame,
    layer: Layer,
    name: str,
    key_columns: Sequence[str],
    trigger: TriggerConfig,
) -> DataFrame:
    """Upsert a streaming aggregation into a table and return the table after the query terminates.

    Each batch contains the complete aggregates for its updated keys, so the upsert is idempotent.
    """
    table = KeyedTable(layer, name, key_columns)
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df)
    )
    _run_query(writer, layer, name, trigger)
    return table.read() if table.exists() else _create_empty_frame(agg_df)


def _materialize_batch(batch_df: DataFrame, layer: Layer, name: str) -> DataFrame:
    """Materialize a micro-batch to a staging directory that the next batch overwrites.

    It is read back in the caller's session, which, unlike the stream's, uses adaptive query execution.
    """
    path = f"{layer.folder}/_streams/{name}/batch"
    batch_df.write.parquet(path, mode="overwrite")
    return layer.spark.read.schema(batch_df.schema).parquet(escape_glob(path))


def _create_empty_frame(stream: DataFrame) -> DataFrame:
    return create_local_df(stream.sparkSession, [], to_ddl(dict(stream.dtypes)))


def _run_query(
    writer: DataStreamWriter, layer: Layer, name: str, trigger: TriggerConfig
) -> None:
    """Run a streaming query until it terminates, storing its checkpoint in the layer's directory."""
    trigger_kwargs = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    checkpoint_path = f"{layer.folder}/_streams/{name}/checkpoint"
    with _temporary_state_config(layer.spark):
        query = (
            writer.trigger(**trigger_kwargs)
            .option("checkpointLocation", checkpoint_path)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _temporary_state_config(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults only during query startup, when the query copies the session config."""
    with _query_start_lock:
        defaults = {
            key: value
            for key, value in _STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        with settings(spark, defaults):
            yield
