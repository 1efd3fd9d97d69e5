"""Named Parquet tables with atomic commits.

Every write goes to a new directory. A small versioned commit file then lists the directories that make up each table,
and readers use the latest commit. A job that fails midway therefore changes nothing and is safe to rerun. This module
never overwrites or deletes files. If two jobs modify the same table concurrently, the second commit is rejected.

A table may be partitioned by a string column. Its values come from external data and can be null, arbitrarily long and
of unbounded cardinality, so partition directories are named after a hash of the value instead of the value itself.
"""

import json
import re
import threading
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Collection, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from statlake.operators.joins import anti_join
from statlake.sources import files
from statlake.sources.scratch import scratch_path, write_with_metrics

NUM_PARTITIONS = 1021
# Frequent batches add directories to a partition. The write that exceeds this limit triggers compaction.
MAX_FOLDERS = 32
# Partitions have few files and tasks read whole row groups. Match Spark's minimum split size to allow parallel reads.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(4 * 1024 * 1024)}

# Maps each table name to its schema, partition column and data directories.
TableEntries = dict[str, dict]

_COMMIT_LOCK = threading.RLock()
_commit_listeners: dict[Hashable, tuple[str, Callable[[set[str]], None]]] = {}


def hash_partition_id(partition_col: str | None) -> Column:
    """Return each row's hash partition ID, or 0 if there is no partition column."""
    return (
        F.crc32(F.coalesce(F.col(partition_col), F.lit(""))) % NUM_PARTITIONS
        if partition_col
        else F.lit(0)
    )


def get_partition_ids(values: Iterable[str | None]) -> set[int]:
    return {zlib.crc32((value or "").encode()) % NUM_PARTITIONS for value in values}


class Warehouse:
    """A collection of tables stored under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self._draft: ContextVar[TableEntries | None] = ContextVar("draft", default=None)
        self._last_seen: tuple[int, TableEntries] = (0, {})

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory, for one-off runs."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def __contains__(self, name: str) -> bool:
        return name in self._entries()

    def names(self) -> list[str]:
        return sorted(self._entries())

    def folders(self, name: str) -> list[str]:
        """List the table's current data directories, if it exists. The list changes whenever the table's rows do."""
        return list(self._entry(name)["paths"]) if name in self else []

    def read(self, name: str, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the table's current snapshot. Later commits don't affect the returned DataFrame.

        With ``partitions``, the scan is pruned to directories that can hold their rows. These may hold other rows too.
        """
        entry = self._entry(name)
        paths = (
            entry["paths"]
            if partitions is None
            else _get_partition_paths(partitions, entry)
        )
        schema = StructType.fromJson(entry["schema"])
        if not paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).filter(F.lit(False))
        return self.spark.read.schema(schema).parquet(*paths)

    @contextmanager
    def transaction(self, rehearsal: bool = False) -> Iterator[None]:
        """Commit all changes in the block atomically, or discard them on failure or in a dry run (``rehearsal``).

        Uncommitted changes are visible to the block and to actions that it starts with
        :func:`statlake.concurrency.run_concurrently`. A nested transaction merges its changes into the outer one.
        """
        outer_entries = self._draft.get()
        snapshot = dict(self._entries())
        pending = dict(snapshot)
        token = self._draft.set(pending)
        try:
            yield
        finally:
            self._draft.reset(token)
        changes = (
            {}
            if rehearsal
            else {
                name: entry
                for name, entry in pending.items()
                if entry != snapshot.get(name)
            }
        )
        if outer_entries is not None:
            outer_entries.update(changes)
        elif changes:
            self._commit(changes, snapshot)

    def follow(
        self, listener_key: Hashable, on_change: Callable[[set[str]], None]
    ) -> None:
        """Register a listener, called immediately with all table names and after each commit with the changed ones.

        Only this application's commits to the root are reported. Each ``listener_key`` listens to one root at a time.
        """
        with _COMMIT_LOCK:
            _commit_listeners[listener_key] = self.root, on_change
            on_change(set(self.names()))

    def create(
        self,
        name: str,
        schema: str,
        seed_path: str | None = None,
        partitioned_by: str | None = None,
    ) -> None:
        """Create a table if missing: empty, or seeded from unpartitioned Parquet that is read until the first write."""
        if name not in self:
            paths = (
                [
                    files.qualify_path(
                        self.spark, files.require_path(self.spark, seed_path, name)
                    )
                ]
                if seed_path
                else []
            )
            self._point(name, StructType.fromDDL(schema), partitioned_by, paths)

    def replace(
        self, name: str, df: DataFrame, partitioned_by: str | None = None
    ) -> int:
        """Overwrite the table with ``df`` and return the number of rows written."""
        paths, row_count = self._write(name, df, partitioned_by)
        self._point(name, df.schema, partitioned_by, paths)
        return row_count

    def append(self, name: str, df: DataFrame) -> int:
        """Append ``df`` to the table, creating it if needed, and return the number of rows written."""
        return self._exchange(name, [], df) if name in self else self.replace(name, df)

    def insert_unseen(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> int:
        """Insert the rows whose key isn't in the table yet, using null-safe equality. This is idempotent."""
        return self.append(
            name, anti_join(df, self.read(name), key_cols) if name in self else df
        )

    def rewrite(
        self,
        name: str,
        partitions: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the rows that :meth:`read` returns for ``partitions`` with ``transform(df)``.

        Other directories are untouched. New rows for other partitions are appended, so new keys alone need no rewrite.
        """
        self._exchange(
            name,
            _get_partition_paths(partitions, self._entry(name)),
            transform(self.read(name, partitions)),
        )

    def compact(
        self, name: str, partitions: Collection[int] = range(NUM_PARTITIONS)
    ) -> None:
        """Compact the small files left by frequent batches into evenly sized files."""
        entry = self._entry(name)
        if _get_partition_paths(partitions, entry):
            partition_cols = filter(None, [entry.get("partitioned_by")])
            self.rewrite(
                name, partitions, lambda df: df.hint("rebalance", *partition_cols)
            )

    def unused_folders(self) -> list[str]:
        """List the data directories that no table references. They are safe to delete once running jobs finish."""
        live_paths = {
            path for entry in self._entries().values() for path in entry["paths"]
        }
        live_parents = {path.rpartition("/")[0] for path in live_paths}
        pattern = f"{self.root}/[^_]*/{'[0-9a-f]' * 32}"
        write_dirs = set(files.matches(self.spark, pattern)) - live_parents
        partition_dirs = {
            path
            for path in files.matches(self.spark, f"{pattern}/*=*")
            if path.rpartition("/")[0] in live_parents
        }
        return sorted((write_dirs | partition_dirs) - live_paths)

    def _exchange(self, name: str, old_paths: Sequence[str], df: DataFrame) -> int:
        entry = self._entry(name)
        schema = StructType.fromJson(entry["schema"])
        partition_col = entry.get("partitioned_by")
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise ValueError(
                f"{name} has the columns {schema.simpleString()}, but the new rows have {df.dtypes}"
            )
        new_paths, row_count = self._write(name, df, partition_col)
        paths = [path for path in entry["paths"] if path not in old_paths] + new_paths
        with self.transaction():
            self._point(name, schema, partition_col, paths)
            if to_compact := [
                partition_id
                for partition_id, count in Counter(
                    map(_parse_partition_id, paths)
                ).items()
                if count > MAX_FOLDERS
            ]:
                self.compact(name, to_compact)
        return row_count

    def _write(
        self, name: str, df: DataFrame, partitioned_by: str | None
    ) -> tuple[list[str], int]:
        """Write ``df`` to a new path, and return the non-empty data directories and the row count."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        if not partitioned_by:
            row_count = write_with_metrics(df, path, rows=F.count("*"))["rows"]
            return [path] if row_count else [], row_count
        partitioned_df = df.withColumn("partition", hash_partition_id(partitioned_by))
        metric_exprs = {"rows": F.count("*"), "numbers": F.collect_set("partition")}
        metrics = write_with_metrics(
            partitioned_df, path, "partition", _SPLITTABLE_WRITE_OPTIONS, **metric_exprs
        )
        return [
            f"{path}/partition={partition_id}"
            for partition_id in sorted(metrics["numbers"])
        ], metrics["rows"]

    def _point(
        self,
        name: str,
        schema: StructType,
        partitioned_by: str | None,
        paths: list[str],
    ) -> None:
        with self.transaction():
            self._draft.get()[name] = {
                "schema": schema.jsonValue(),
                "partitioned_by": partitioned_by,
                "paths": paths,
            }

    def _entry(self, name: str) -> dict:
        entry = self._entries().get(name)
        if entry is None:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return entry

    def _entries(self) -> TableEntries:
        pending = self._draft.get()
        return self._latest_commit()[1] if pending is None else pending

    def _commit(self, changes: TableEntries, snapshot: TableEntries) -> None:
        with _COMMIT_LOCK:
            version, current_entries = self._latest_commit()
            if conflicts := [
                name
                for name in changes
                if current_entries.get(name) != snapshot.get(name)
            ]:
                raise RuntimeError(
                    f"another job has changed {conflicts} in the meantime; run this one again"
                )
            files.create_text_file(
                self.spark,
                self._commit_path(version + 1),
                json.dumps(current_entries | changes),
            )
            for root, on_change in list(_commit_listeners.values()):
                if root == self.root:
                    on_change(set(changes))

    def _commit_path(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012}.json"

    def _latest_commit(self) -> tuple[int, TableEntries]:
        """Find the latest commit by exponential search from the last seen version.

        Versions are contiguous, so no directory listing is needed.
        """
        latest = self._last_seen
        version, step = latest[0], 1
        while step:
            if files.exists(self.spark, self._commit_path(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > latest[0]:
            latest = self._last_seen = version, json.loads(
                files.read_text(self.spark, self._commit_path(version))
            )
        return latest


def _parse_partition_id(path: str) -> int | None:
    """Return a data directory's partition ID, or None if it may contain rows from any partition."""
    match = re.search(r"/[0-9a-f]{32}/partition=([0-9]+)\Z", path)
    return int(match[1]) if match else None


def _get_partition_paths(partitions: Collection[int], entry: dict) -> list[str]:
    return [
        path
        for path in entry["paths"]
        if _parse_partition_id(path) is None or _parse_partition_id(path) in partitions
    ]
