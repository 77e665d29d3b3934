"""Parquet output tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist. Instead, each write
goes to a new subfolder of its table and becomes visible only once a commit marker is added::

    <root>/gold/0000000003-full-<token>/_PUBLISHED        replaces all earlier commits
    <root>/scored/0000000007-batch-<token>/_PUBLISHED     appends the rows of micro-batch 7
    <root>/decisions/0000000007-shards-<token>/_PUBLISHED replaces the shards it contains

Commits involve no renames, so they are also atomic on object stores. Each table has a single
writer, which follows a full version with either batch or shard commits, not both. In a full
version, each task's output is treated as one shard.
"""

import logging
import re
from collections import defaultdict
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, regexp_extract
from pyspark.sql.types import StructType

from duecast.session import run_concurrently
from duecast.sources.folders import Folder, OwnedFolder, escape_glob
from duecast.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

RUN_AT = "run_at"
SHARD = "shard"
_COMMIT_MARKER = "_PUBLISHED"
_FULL, _BATCH, _SHARDS = "full", "batch", "shards"
_SHARD_PATH_PATTERN = rf"-(?:{_FULL}|{_SHARDS})-\w+/(?:part-|{SHARD}=)(-?\d+)"


class MissingTableError(LookupError):
    """Raised when a required table has not been written."""


class RowCountMismatchError(RuntimeError):
    """Raised when the stored row count differs from the source row count."""


class _TablePart(NamedTuple):
    number: int
    kind: str
    folder: str


def get_shard_column() -> Column:
    """Return the shard ID of each row from ``TableStore.read``, parsed from its file path."""
    return regexp_extract("_metadata.file_path", _SHARD_PATH_PATTERN, 1).cast("int")


class TableStore:
    """Reads and writes tables under a root folder, which is created on the first write.

    If no root is given, tables go to a shared scratch folder that is removed on application exit.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Folder(spark, str(root) if root else create_scratch_folder(spark))
        self._schemas: dict[str, StructType] = {}
        self._own_versions: dict[str, list[OwnedFolder]] = defaultdict(list)

    def replace(
        self, table: str, df: DataFrame, stamp: str | None = None, verify: bool = False
    ) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the stored rows.

        ``stamp`` names an extra column that stores the run timestamp. With ``verify``, ``df`` is
        counted separately and the write is committed only if the row counts match. That count
        reads very little data for a layer that only adds columns.
        """
        output_df = df.withColumn(stamp, current_timestamp()) if stamp else df
        folder = self._write(table, output_df, self.last_number(table) + 1, _FULL)
        stored_df = self._scan(table, [folder.name])
        if verify:
            expected, actual = run_concurrently(self.spark, df.count, stored_df.count)
            if actual != expected:
                raise RowCountMismatchError(
                    f"{folder.path} holds {actual} rows instead of {expected}"
                )
            log.info("table %s holds %d rows", table, actual)
        self._publish(folder)
        self._retire_own_versions(table, folder)
        return stored_df.drop(stamp) if stamp else stored_df

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch idempotently and return its stored rows."""
        if self.has(table, batch_id):
            return self.read_batch(table, batch_id)
        folder = self._write(table, df, batch_id, _BATCH)
        self._publish(folder)
        return self._scan(table, [folder.name])

    def compact(self, table: str, df: DataFrame) -> None:
        """Replace all committed micro-batches with ``df``. Later batches are appended to it."""
        self._publish(self._write(table, df, self.last_number(table), _FULL))

    def replace_shards(
        self,
        table: str,
        df: DataFrame,
        batch_id: int | None = None,
        also: Collection[int] = (),
    ) -> None:
        """Atomically overwrite the shards present in the integer ``SHARD`` column.

        Shards listed in ``also`` are overwritten even if ``df`` has no rows for them.
        """
        version = self.last_number(table) + 1 if batch_id is None else batch_id
        folder = self._write(table, df, version, _SHARDS, SHARD)
        for shard in also:
            self.root.touch(f"{folder.name}/{SHARD}={shard}/_REPLACED")
        self._publish(folder)

    def declare(self, table: str, schema: StructType) -> None:
        """Register a schema so that ``table`` reads as empty until its first commit."""
        self._schemas[table] = schema

    def has(self, table: str, batch_id: int | None = None) -> bool:
        """Return whether ``table`` has any commit, or one for ``batch_id`` if given."""
        return bool(self._published(table, batch_id))

    def read(self, table: str, shards: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot of ``table``, optionally limited to the given shards."""
        if shards is None:
            return self._scan(table, self._current(table))
        paths = self.shards(table)
        return self._scan(
            table, [path for shard in shards for path in paths.get(shard, ())]
        )

    def read_batch(self, table: str, batch_id: int) -> DataFrame:
        """Read the rows appended to ``table`` by one micro-batch."""
        return self._scan(
            table, [part.folder for part in self._published(table, batch_id)[:1]]
        )

    def last_number(self, table: str) -> int:
        """Return the latest version number or micro-batch ID of ``table``, or -1 if it has none."""
        return max((part.number for part in self._published(table)), default=-1)

    def location(self, table: str) -> str:
        """Return the path to the current version of a table that is overwritten in full."""
        (folder,) = self._current(table)
        return self.root.child(folder)

    def shards(self, table: str) -> dict[int, list[str]]:
        """Map each shard of ``table`` to its current data paths."""
        latest_paths: dict[int, list[str]] = {}
        for part in self._in_force(table):
            part_paths = defaultdict(list)
            for path in self.root.glob(f"{part.folder}/{{part-,{SHARD}=}}*"):
                part_paths[int(re.search(_SHARD_PATH_PATTERN, path)[1])].append(path)
            latest_paths |= part_paths
        return latest_paths

    def history(self, table: str) -> DataFrame:
        """Read all retained versions of an overwritten table, e.g. as a log table's audit trail."""
        return self._scan(table, [part.folder for part in self._published(table)])

    def tables(self) -> list[str]:
        """Return the sorted names of all committed tables."""
        return sorted(
            {marker.split("/")[0] for marker in self.root.glob(f"*/*/{_COMMIT_MARKER}")}
        )

    def register_views(self, schema: str) -> None:
        """Register each table's current snapshot as a view, creating ``schema`` if needed."""
        self.spark.sql("CREATE SCHEMA IF NOT EXISTS IDENTIFIER(?)", [schema])
        for table in self.tables():
            if folders := self._current(table):
                path_glob = f"{escape_glob(self.root.path)}/{{{','.join(folders)}}}"
                self.spark.sql(
                    f"CREATE OR REPLACE VIEW {schema}.{table} AS FROM parquet.`{path_glob}`"
                )

    def superseded(self, table: str) -> list[str]:
        """List the superseded folders of ``table`` that a retention policy can expire."""
        in_use = {"/".join(path.split("/")[:2]) for path in self._current(table)}
        parts = self._published(table)
        return [
            self.root.child(part.folder) for part in parts if part.folder not in in_use
        ]

    def _write(
        self, table: str, df: DataFrame, version: int, kind: str, *partition_by: str
    ) -> OwnedFolder:
        folder = self.root.new_subfolder(f"{table}/{version:010d}-{kind}")
        df.write.parquet(folder.path, partitionBy=list(partition_by) or None)
        self.declare(
            table, StructType([f for f in df.schema if f.name not in partition_by])
        )
        return folder

    def _publish(self, folder: OwnedFolder) -> None:
        self.root.touch(f"{folder.name}/{_COMMIT_MARKER}")

    def _retire_own_versions(self, table: str, new_version: OwnedFolder) -> None:
        """Retain this run's last two versions, since readers may still be using the older one."""
        versions = self._own_versions[table]
        versions.append(new_version)
        while len(versions) > 2:
            versions.pop(0).remove()

    def _published(self, table: str, version: int | None = None) -> list[_TablePart]:
        prefix = "" if version is None else f"{version:010d}"
        parts = []
        for marker in self.root.glob(f"{table}/{prefix}*/{_COMMIT_MARKER}"):
            folder = marker.removesuffix(f"/{_COMMIT_MARKER}")
            version_str, kind, _ = folder.removeprefix(f"{table}/").split("-")
            parts.append(_TablePart(int(version_str), kind, folder))
        return sorted(parts)

    def _in_force(self, table: str) -> list[_TablePart]:
        """Return the latest full version, if any, and all subsequent commits."""
        parts = self._published(table)
        return parts[
            max((i for i, part in enumerate(parts) if part.kind == _FULL), default=0) :
        ]

    def _current(self, table: str) -> list[str]:
        parts = self._in_force(table)
        if parts and parts[-1].kind == _SHARDS:
            return [path for paths in self.shards(table).values() for path in paths]
        return [part.folder for part in parts]

    def _scan(self, table: str, folders: list[str]) -> DataFrame:
        reader = self.spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        elif not folders:
            raise MissingTableError(f"there is no table {table!r} in {self.root.path}")
        return reader.parquet(
            *(escape_glob(self.root.child(folder)) for folder in folders)
        )
