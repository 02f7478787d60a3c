"""Directory listings and small marker files on any file system that Spark can access."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def entries(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def numbered_entries(self) -> list[int]:
        """Return the numeric entry names as integers, in ascending order."""
        return sorted(int(name) for name in self.entries() if name.isdigit())

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def is_partitioned(self) -> bool:
        """Return whether this directory has Hive-style `column=value` partitions."""
        pattern = self._spark._jvm.org.apache.hadoop.fs.Path(
            f"{escape_glob(str(self))}/*=*"
        )
        return bool(self._system.globStatus(pattern))

    def touch(self) -> None:
        """Create an empty file. Unlike writing content, creating the file is atomic."""
        self._system.create(self._path, True).close()

    def read_json(self):
        stream = self._system.open(self._path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(json.dumps(content, indent=1).encode()))
        finally:
            stream.close()


class TemporaryFolder(Location):
    """A new, uniquely named directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        if self.exists():
            raise FileExistsError(str(self))
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


class Manifest:
    """A small metadata record in a directory, updated atomically even though file writes are not atomic.

    Versioned entries alternate between two files. A partial write fails to parse, so readers use the other file.
    """

    def __init__(self, folder: Location):
        self._files = [folder / f"_ledger-{slot}.json" for slot in (0, 1)]

    def read(self) -> dict:
        """Return the latest entry with its `version`, or an empty dict if none has been written."""
        entries = []
        for file in filter(Location.exists, self._files):
            with suppress(json.JSONDecodeError):
                entries.append(file.read_json())
        return max(entries, key=lambda entry: entry["version"], default={})

    def write(self, **entry) -> None:
        version = self.read().get("version", 0) + 1
        self._files[version % 2].write_json({**entry, "version": version})


def resolve_data_location(table: Location) -> Location:
    """Return the location of the snapshot named in the table's manifest, or `table` itself if there is none."""
    snapshot = Manifest(table).read().get("copy") if table.is_folder() else None
    return table / snapshot if snapshot else table


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Return the path, length and modification time of every file under `paths`, without reading content."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    return reader.load([escape_glob(path) for path in paths]).drop("content")


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> str:
    """Return a hash of the path, size and modification time of all files under `paths`."""
    return list_files(spark, paths).selectExpr("hex(bit_xor(xxhash64(*)))").first()[0]
