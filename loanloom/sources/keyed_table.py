"""Merge-on-read upserts for a plain file table. Write cost scales with the size of the change, not the table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from loanloom.functions.columns import quoted
from loanloom.operators.frames import conform_to_schema, to_ddl
from loanloom.sources.files import Manifest

if TYPE_CHECKING:
    from loanloom.sources.warehouse import Layer

# Maximum number of active revisions. Beyond it, the deltas are compacted into a new full snapshot if they
# total at least COMPACTION_THRESHOLD of the base snapshot's size. Otherwise only the smallest deltas are merged.
COMPACT_AFTER_REVISIONS = 32
COMPACTION_THRESHOLD = 0.25


class KeyedTable:
    """A view `name` exposing the latest rows for each key in the table `<name>_revisions`.

    Every write adds one partition to that table: a full snapshot, or a delta with the rows of changed keys.
    It is committed only once the manifest lists it, so an interrupted write has no effect. Concurrent
    writers are not supported. Later writes overwrite superseded partitions, which bounds their number.
    """

    def __init__(self, layer: Layer, name: str, key: Sequence[str]):
        self._layer = layer
        self._view = name
        self._key = list(key)
        self._table = layer.qualified(f"{name}_revisions")
        self._folder = layer.folder / f"{name}_revisions"
        self._ledger = Manifest(self._folder)
        self._defined_version = None

    def exists(self) -> bool:
        return bool(self._ledger.read())

    def origin(self) -> str | None:
        """Return the source identifier passed to the latest `replace` call."""
        return self._ledger.read().get("origin")

    def read(self) -> DataFrame:
        """Return the current rows. The returned DataFrame is unaffected by the next write."""
        self._define_view()
        return self._layer.spark.table(self._layer.qualified(self._view))

    def replace(self, rows: DataFrame, origin: str | None = None) -> None:
        """Overwrite the table with `rows`. Keys do not need to be unique."""
        self._commit(rows, kept=0, origin=origin, columns=dict(rows.dtypes))

    def upsert(self, updates_df: DataFrame) -> None:
        """Replace all rows for each key in `updates_df`, and insert rows with new keys."""
        entry = self._ledger.read()
        if not entry:
            self.replace(updates_df)
            return
        self._commit(
            conform_to_schema(updates_df, entry["columns"]),
            kept=len(entry["revisions"]),
        )
        if len(entry["revisions"]) >= COMPACT_AFTER_REVISIONS:
            self._compact()

    def _compact(self) -> None:
        """Compact all revisions if the deltas reach `COMPACTION_THRESHOLD`, otherwise only the trailing deltas.

        Partial compaction starts at the oldest delta that is no larger than all later ones combined,
        so large deltas are rarely rewritten.
        """
        entry = self._ledger.read()
        sizes = entry["sizes"]
        start_candidates = (
            index
            for index in range(1, len(sizes) - 1)
            if sizes[index] <= sum(sizes[index + 1 :])
        )
        start_index = (
            0
            if sum(sizes[1:]) >= COMPACTION_THRESHOLD * sizes[0]
            else next(start_candidates, len(sizes) - 2)
        )
        self._commit(
            self._layer.spark.sql(self._latest_rows(entry["revisions"][start_index:])),
            start_index,
        )

    def _commit(self, rows: DataFrame, kept: int, **manifest_updates) -> None:
        """Commit `rows` as a new revision that supersedes all but the oldest `kept` revisions."""
        entry = {
            "revisions": [],
            "sizes": [],
            "retired": [],
            **self._ledger.read(),
            **manifest_updates,
        }
        revisions = entry["revisions"]
        new_revision = next(
            revision
            for revision in count()
            if revision not in revisions + entry["retired"]
        )
        partition = self._folder / f"revision={new_revision}"
        rows.write.save(str(partition), self._layer.table_format, mode="overwrite")
        entry.update(
            revisions=[*revisions[:kept], new_revision], retired=revisions[kept:]
        )
        entry.update(
            sizes=[*entry["sizes"][:kept], partition.size()],
            view=self._view,
            key=self._key,
        )
        self._ledger.write(**entry)
        self._define_view()

    def _define_view(self) -> None:
        spark = self._layer.spark
        entry = self._ledger.read()
        view = self._layer.qualified(self._view)
        if not entry:
            raise FileNotFoundError(f"Nothing has been written to {view}")
        if entry["version"] == self._defined_version:
            return
        schema_ddl = to_ddl({**entry["columns"], "revision": "int"})
        if spark.catalog.tableExists(self._table) and spark.table(
            self._table
        ).schema != StructType.fromDDL(schema_ddl):
            spark.sql(f"DROP TABLE {self._table}")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} ({schema_ddl}) USING {self._layer.table_format} "
            "PARTITIONED BY (revision) LOCATION :folder",
            args={"folder": str(self._folder)},
        )
        partitions = " ".join(
            f"PARTITION (revision = {revision})" for revision in entry["revisions"]
        )
        spark.sql(f"ALTER TABLE {self._table} ADD IF NOT EXISTS {partitions}")
        spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS {self._latest_rows(entry['revisions'])}"
        )
        self._defined_version = entry["version"]

    def _latest_rows(self, revisions: Sequence[int]) -> str:
        """Return SQL selecting each key's rows from the latest of `revisions` that contains the key."""
        revision_list = ", ".join(map(str, revisions))
        key_cols = ", ".join(map(quoted, self._key))
        revision_position = f"array_position(array({revision_list}), revision)"
        join_condition = " AND ".join(
            f"stored.{name} <=> changed.{name}" for name in map(quoted, self._key)
        )
        return f"""
            SELECT * EXCEPT (revision)
            FROM {self._table} AS stored
            ANTI JOIN (
                SELECT {key_cols}, max({revision_position}) AS latest FROM {self._table}
                WHERE revision IN ({revision_list}) AND revision != {revisions[0]} GROUP BY {key_cols}
            ) AS changed ON {join_condition} AND {revision_position} < changed.latest
            WHERE revision IN ({revision_list})
        """
