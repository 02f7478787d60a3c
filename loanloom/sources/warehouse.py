"""Warehouse with one catalog namespace per layer and tables stored under a caller-supplied root."""

from __future__ import annotations

import atexit
import hashlib
import logging
from collections.abc import Iterable, Mapping
from threading import Lock
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.functions.columns import quoted
from loanloom.runtime import app_scoped_scratch_path, map_concurrently
from loanloom.sources.files import Manifest, Location, resolve_data_location
from loanloom.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)

LAYERS = (
    "bronze",
    "silver",
    "gold",
    "model",
    "dashboard",
    "serving",
    "published",
    "audit",
)

# Spark writes _SUCCESS when a batch write commits, and _spark_metadata for a streaming file sink.
_SUCCESS_MARKER = "_SUCCESS"
_STREAM_MARKER = "_spark_metadata"

# Full table overwrites alternate between these two subdirectories.
_COPY_DIRS = ("copy-a", "copy-b")


class SchemaChangeError(ValueError):
    """Raised when an overwrite would change a table's schema and `replace_schema` is False."""


class Layer:
    """A catalog namespace of external tables, created on initialization if it does not exist.

    Committed tables found in the folder are registered, so a session-scoped catalog sees the same
    tables as a persistent metastore. Partially written tables appear in neither. Concurrent writes to
    the same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, namespace: str, folder: Location, table_format: str
    ):
        self.spark = spark
        self.namespace = namespace
        self.folder = folder
        self.table_format = table_format
        spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {quoted(namespace)} LOCATION :folder",
            args={"folder": str(folder)},
        )
        registered_uri = unquote(
            spark.catalog.getDatabase(quoted(namespace)).locationUri
        )
        if str(Location(spark, registered_uri)) != str(folder):
            raise ValueError(
                f"The namespace {namespace} belongs to {registered_uri}, not to {folder}"
            )
        self._versions: dict[str, int] = {}
        self._catalog_lock = Lock()
        for name in folder.entries():
            self._adopt(name)

    def qualified(self, name: str) -> str:
        """Return the quoted, namespace-qualified table name for use in SQL."""
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def path(self, name: str) -> str:
        """Return the path of the table's current data directory."""
        return str(resolve_data_location(self.folder / name))

    def use(self) -> str:
        """Set this layer as the session's current namespace and return its name."""
        self.spark.catalog.setCurrentDatabase(self.namespace)
        return self.spark.catalog.currentDatabase()

    def list_tables(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.namespace)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def has_table(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read_table(self, name: str) -> DataFrame:
        """Read the latest version of the table, even if another session has overwritten it."""
        with self._catalog_lock:
            self._follow_ledger(name)
            return self.spark.table(self.qualified(name))

    def overwrite_table(
        self, name: str, df: DataFrame, replace_schema: bool = True
    ) -> DataFrame:
        """Create or replace a table and return the stored data.

        Data is written to the inactive copy, which becomes current only after the write completes. A failed
        write leaves the table unchanged, and the previous version stays readable until the next overwrite.
        """
        if not replace_schema and self.has_table(name):
            schema_diff = set(self.read_table(name).dtypes).symmetric_difference(
                df.dtypes
            )
            if schema_diff:
                columns = ", ".join(sorted({column for column, _ in schema_diff}))
                raise SchemaChangeError(
                    f"{self.namespace}.{name} would change in: {columns}"
                )
        manifest = Manifest(self.folder / name)
        inactive_copy = _COPY_DIRS[manifest.read().get("copy") == _COPY_DIRS[0]]
        df.write.save(
            f"{self.folder}/{name}/{inactive_copy}", self.table_format, mode="overwrite"
        )
        manifest.write(copy=inactive_copy, schema=df.schema.jsonValue())
        return self.read_table(name)

    def overwrite_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Create or replace independent tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.overwrite_table(name, tables[name]), tables
        )

    def overwrite_partition(
        self, name: str, df: DataFrame, column: str, value: int
    ) -> None:
        """Overwrite the `column=value` partition with `df`, creating the table if it does not exist."""
        df.write.format(self.table_format).mode("overwrite").save(
            f"{self.path(name)}/{column}={value}"
        )
        if self.has_table(name):
            partition_spec = f"PARTITION ({quoted(column)} = {value})"
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {partition_spec}"
            )
            self.spark.catalog.refreshTable(self.qualified(name))
        else:
            (self.folder / name / _SUCCESS_MARKER).touch()
            self.register(name)

    def create_table_as(self, name: str, query: str) -> DataFrame:
        """Create or replace a table with the result of an SQL query."""
        return self.overwrite_table(name, self.spark.sql(query))

    def drop_tables(self, names: Iterable[str]) -> None:
        """Drop the given tables if they exist, without deleting their data files."""
        for name in filter(self.has_table, names):
            Manifest(self.folder / name).write(dropped=True)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")

    def register(self, name: str, schema: StructType | None = None) -> None:
        """Register or refresh a table whose files were written directly to its directory."""
        if not self.has_table(name):
            self.spark.catalog.createTable(
                self.qualified(name), self.path(name), self.table_format, schema
            )
        if (self.folder / name).is_partitioned():
            self.spark.catalog.recoverPartitions(self.qualified(name))
        self.spark.catalog.refreshTable(self.qualified(name))

    def _follow_ledger(self, name: str) -> None:
        """Sync the catalog with the current copy recorded in the table's manifest, if any."""
        metadata = Manifest(self.folder / name).read()
        if "copy" not in metadata or self._versions.get(name) == metadata["version"]:
            return
        table = self.qualified(name)
        path = f"{self.folder}/{name}/{metadata['copy']}"
        schema = StructType.fromJson(metadata["schema"])
        if (
            self.has_table(name)
            and self.spark.table(table).schema.simpleString() == schema.simpleString()
        ):
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION :path", args={"path": path}
            )
        else:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.catalog.createTable(
                table, path, self.table_format, schema.toNullable()
            )
        self._versions[name] = metadata["version"]

    def _adopt(self, name: str) -> None:
        table_dir = self.folder / name
        metadata = Manifest(table_dir).read()
        if "view" in metadata:
            KeyedTable(self, metadata["view"], metadata["key"]).read()
        self._follow_ledger(name)
        is_committed = any(
            (table_dir / marker).exists()
            for marker in (_SUCCESS_MARKER, _STREAM_MARKER)
        )
        if metadata or not is_committed or self.has_table(name):
            return
        try:
            self.register(name)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            log.info("%s holds no rows yet and is not registered", table_dir)


class Warehouse:
    """All layers under one root directory. Layer `x` maps to the catalog namespace `<name>_x`.

    bronze     raw source data
    silver     cleaned tables, history summaries and the customer profile
    gold       dimensions, the risk fact table, marts and the feature table
    model      predictions and top risk factors
    dashboard  small tables for a BI tool
    serving    inputs for scoring new applications, and streaming outputs
    published  copies for consumers outside the team
    audit      reports and check results from the latest run
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str | None = None,
        table_format: str = "parquet",
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self.name = (
            name
            or "lending_" + hashlib.sha256(str(self.root).encode()).hexdigest()[:12]
        )
        self.table_format = table_format
        self._layers: dict[str, Layer] = {}
        self._lock = Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create a temporary warehouse in the shared scratch directory, for jobs that are not given one.

        Its files are deleted on application exit. Metastore entries would outlive them, so are dropped too.
        """
        warehouse = cls(spark, app_scoped_scratch_path(spark, "warehouse"))

        def drop_namespaces() -> None:
            if SparkSession.getActiveSession():
                for layer in warehouse._layers.values():
                    spark.sql(
                        f"DROP SCHEMA IF EXISTS {quoted(layer.namespace)} CASCADE"
                    )

        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(drop_namespaces)
        return warehouse

    def ensure_layer(self, layer: str) -> Layer:
        with self._lock:
            if layer not in self._layers:
                namespace = f"{self.name}_{layer}"
                self._layers[layer] = Layer(
                    self.spark, namespace, self.root / layer, self.table_format
                )
            return self._layers[layer]

    @property
    def bronze(self) -> Layer:
        return self.ensure_layer("bronze")

    @property
    def silver(self) -> Layer:
        return self.ensure_layer("silver")

    @property
    def gold(self) -> Layer:
        return self.ensure_layer("gold")

    @property
    def model(self) -> Layer:
        return self.ensure_layer("model")

    @property
    def dashboard(self) -> Layer:
        return self.ensure_layer("dashboard")

    @property
    def serving(self) -> Layer:
        return self.ensure_layer("serving")

    @property
    def published(self) -> Layer:
        return self.ensure_layer("published")

    @property
    def audit(self) -> Layer:
        return self.ensure_layer("audit")
