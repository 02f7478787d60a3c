"""Utilities for managing scratch tables on shared storage and running independent Spark jobs concurrently."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import Context, ContextVar, copy_context
from functools import cache, wraps
from typing import TypeVar
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.columns import text_columns
from loanloom.sources.files import Location, TemporaryFolder, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"
_PLAIN_ENCODING_OPTIONS = {
    _PARQUET_DICTIONARY_KEY: "false",
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}

_innermost_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session may do without one."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if _is_local_master(spark):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def _is_local_master(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@cache
def _scratch_root(spark: SparkSession, parent: str) -> TemporaryFolder:
    root = TemporaryFolder(spark, parent, "loanloom")
    if str(root).startswith("file:") and not _is_local_master(spark):
        _require_network_mount(spark, root)
    return root


def _require_network_mount(spark: SparkSession, folder: Location) -> None:
    """Raise an error unless an executor can read what the driver writes to this `file:` directory."""
    probe = folder / "probe"
    probe.write_json("shared")
    try:
        spark.read.text(escape_glob(str(probe))).first()
    except Py4JJavaError as error:
        raise RuntimeError(
            f"spark.checkpoint.dir is local to one machine: {folder}"
        ) from error


def _scratch_folder(spark: SparkSession) -> str:
    return str(
        _innermost_scope.get() or _scratch_root(spark, get_checkpoint_dir(spark))
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared scratch directory.

    Its data is deleted when the enclosing `scratch_scope` exits, or on application exit if there is no scope.
    """
    return f"{_scratch_folder(spark)}/{purpose}-{uuid4().hex}"


def app_scoped_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a `scratch_path` that lasts until the application exits, even when called inside a scope."""
    return Context().run(scratch_path, spark, purpose)


def materialize(
    df: DataFrame, purpose: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write `df` to a scratch table and return a DataFrame that reads from it.

    Like a checkpoint, this truncates the lineage and survives executor loss. Using Parquet also
    enables column pruning on later reads and gives the planner size statistics.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.options(**(options or {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def materialize_numbers(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a large table of IDs and amounts, with dictionary encoding for string columns only.

    For numeric columns, page compression is faster than dictionary encoding and produces smaller files.
    """
    return materialize(
        df,
        purpose,
        _PLAIN_ENCODING_OPTIONS
        | {f"{_PARQUET_DICTIONARY_KEY}#{name}": "true" for name in text_columns(df)},
    )


@contextmanager
def scratch_scope(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the scratch tables created inside the block when it exits.

    Yields a variant of `materialize` for results that must outlive the block.
    """
    outer_context = copy_context()
    scope_dir = TemporaryFolder(spark, _scratch_folder(spark), "scope")
    token = _innermost_scope.set(scope_dir)
    try:
        yield lambda df, purpose: outer_context.copy().run(materialize, df, purpose)
    finally:
        _innermost_scope.reset(token)
        scope_dir.remove()


def frees_scratch(job: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a job in its own `scratch_scope`.

    The job must take the session as its first argument, and its result must not depend on scratch tables.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> Result:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def repartition_if_small(stored_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small table by `keys` to use every core, sorting each partition for a deterministic order.

    A table with enough partitions is returned unchanged, which avoids shuffling large tables.
    """
    parallelism = stored_df.sparkSession.sparkContext.defaultParallelism
    if stored_df.select(*keys).rdd.getNumPartitions() >= parallelism:
        return stored_df
    return stored_df.repartition(parallelism, *keys).sortWithinPartitions(*keys)


def map_concurrently(
    spark: SparkSession,
    function: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> dict[Item, Result]:
    """Call `function` on every item, with up to `max_workers` threads submitting Spark jobs at a time.

    Tables are independent of each other, so the tail of one job overlaps with the start of the next.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = {
            item: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(function), item
            )
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in input order."""
    return list(
        map_concurrently(
            spark, lambda index: steps[index](), range(len(steps))
        ).values()
    )
