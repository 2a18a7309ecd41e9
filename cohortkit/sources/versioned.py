"""Versioned tables with atomic commits on plain Parquet.

Overwriting a Parquet folder deletes it first, so a failed write loses the table and a job cannot overwrite its own
input. Instead, each write goes to a new version folder, which becomes visible only once it contains a commit marker.
Concurrent writers are not supported. Nothing is deleted: cleanup of superseded versions is left to a retention policy.
"""

import posixpath
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StructType

from cohortkit.frames import create_local_df
from cohortkit.sources import files

FULL, CHANGES = "full", "changes"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(rf"([0-9]{{10}})-({FULL}|{CHANGES})")


class VersionStore:
    """Manages the version folders under ``root``, such as ``0000000001-full`` and ``0000000002-changes``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def current(self) -> list[str]:
        """Return the paths of the latest committed full snapshot and subsequent committed deltas, oldest first."""
        paths = []
        for name in reversed(self._names()):
            path = files.join(self._root, name)
            if files.exists(self._spark, files.join(path, _COMMIT_MARKER)):
                paths.append(path)
                if name.endswith(FULL):
                    break
        return paths[::-1]

    def superseded(self) -> list[str]:
        """Return the version paths older than the current snapshot. They can be deleted once no reader uses them."""
        current_paths = self.current()
        paths = (files.join(self._root, name) for name in self._names())
        return [path for path in paths if current_paths and path < current_paths[0]]

    @contextmanager
    def commit(self, kind: str = FULL) -> Iterator[str]:
        """Yield the path for a new version, and commit it only if the context exits without an error."""
        last_version = max(
            (int(name.partition("-")[0]) for name in self._names()), default=0
        )
        path = files.join(self._root, f"{last_version + 1:010d}-{kind}")
        yield path
        files.create_marker(self._spark, files.join(path, _COMMIT_MARKER))

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self._spark, self._root)
            if _VERSION_NAME_PATTERN.fullmatch(name)
        ]


class KeyedTable:
    """A merge-on-read table with a unique, non-null ``key``. Upsert cost scales with the number of changed rows.

    Upserts are written as deltas and merged with the latest full snapshot on read. The table is compacted only
    when the total size of the deltas exceeds that of the snapshot, or their count reaches ``max_changes``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: str,
        schema: str,
        max_changes: int = 500,
    ):
        self._spark = spark
        self._key = key
        self._max_changes = max_changes
        self._schema = StructType.fromDDL(schema)
        self._versions = VersionStore(spark, root)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._versions.current())

    def version(self) -> str:
        """Return the name of the latest committed version, which changes with every write."""
        return posixpath.basename(self._versions.current()[-1])

    def read(self) -> DataFrame:
        """Read the current version of the table. Later commits do not affect the returned DataFrame."""
        paths = self._versions.current()
        if not paths:
            return create_local_df(self._spark, [], self._schema.toDDL())
        snapshot_path, *delta_paths = paths
        if not delta_paths:
            return self._scan(snapshot_path)
        updates = (
            self._scan(*delta_paths)
            if len(delta_paths) == 1
            else self._latest(delta_paths)
        )
        return (
            self._scan(snapshot_path)
            .join(updates, self._key, "left_anti")
            .unionByName(updates)
            .select(*self._schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing ``df`` as a new full snapshot."""
        self._write(df, FULL)

    def upsert(self, df: DataFrame) -> None:
        """Insert or update rows by key. ``df`` must have one row per key. This operation is idempotent."""
        self._write(df, CHANGES)
        snapshot_size, *delta_sizes = (
            files.size(self._spark, path) for path in self._versions.current()
        )
        if sum(delta_sizes) > snapshot_size or len(delta_sizes) >= self._max_changes:
            self.replace(self.read())

    def _write(self, df: DataFrame, kind: str) -> None:
        with self._versions.commit(kind) as path:
            df.select(*self._schema.names).to(self._schema).write.parquet(path)

    def _scan(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _latest(self, delta_paths: list[str]) -> DataFrame:
        values = struct(*(name for name in self._schema.names if name != self._key))
        # Version numbers are zero-padded, so file paths sort in version order.
        latest_row = max_by(values, "_metadata.file_path").alias("_row")
        return (
            self._scan(*delta_paths)
            .groupBy(self._key)
            .agg(latest_row)
            .select(self._key, "_row.*")
        )
