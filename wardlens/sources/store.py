"""A job's output store: named Parquet tables with atomic multi-table commits.

A job writes new directories ``<root>/<table>/<version>.<kind>`` and then creates one empty commit marker,
``<root>/_commits/<version>/<label>``. Readers see only versions with a marker, so a job can fail at
any point without exposing partial or inconsistent tables. Nothing is overwritten or deleted;
``Store.superseded`` lists what a retention policy may remove. Only one job may write to a store at a time.

Keyed tables are partitioned, for example by time period. Merges write only a change set, and periodically compact the
affected partitions. A manifest in the latest compacted version maps each partition to the directory that holds it.
"""

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.expressions import sql_in
from wardlens.operators.joins import null_safe_join
from wardlens.session import iter_results_in_order, run_concurrently
from wardlens.sources.files import (
    create_marker,
    iter_names_descending,
    read_text_file,
    verbatim,
    write_text_file,
)
from wardlens.sources.literals import create_literal_df
from wardlens.sources.scratch import new_scratch_path, pin

DELETED = "_deleted"

# Compact the affected partitions after this many change sets, to keep reads of a keyed table cheap.
MAX_CHANGE_SETS = 16
ROWS_PER_WRITER = 5_000_000

# Number of days per time partition. A table keeps the value it was created with.
PARTITION_DAYS_SETTING = "spark.wardlens.daysPerPart"
DEFAULT_PARTITION_DAYS = 64

_COMMITS = "_commits"
_LAYOUT = "_layout.json"
_PART = "_part"
_WHOLE = "whole"
_ADDED = "added"
_CHANGED = "changed"


class _PartitionLayout(NamedTuple):
    """A keyed table's manifest: its SQL partition expression, schema, and the version directory of each partition."""

    part: str
    schema: dict
    folders: dict[str, str]


def time_partition_expr(spark: SparkSession, time: str) -> str:
    """Return a SQL expression that partitions a keyed table into fixed-length periods of a time column."""
    return f"floor(unix_date(DATE({time})) / {int(spark.conf.get(PARTITION_DAYS_SETTING, str(DEFAULT_PARTITION_DAYS)))})"


def hash_partition_expr(key: str, n_partitions: int = 32) -> str:
    """Return a SQL expression that hash-partitions a keyed table by a column."""
    return f"pmod(hash({key}), {n_partitions})"


class Store:
    """The committed tables under ``root``, which defaults to a new folder in ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "store"))
        self._committed: set[str] = set()
        self._schemas: dict[str, StructType] = {}

    @contextmanager
    def commit(self, label: str) -> Iterator["Commit"]:
        """Atomically publish everything written inside the block, if the block succeeds."""
        (version,) = self._new_versions(1)
        yield Commit(self, version)
        self._publish(version, label)

    def commit_together(self, jobs: Mapping[str, Callable[["Commit"], object]]) -> None:
        """Run independent jobs concurrently, each in its own labelled commit. Commits are published in job order."""
        versions = dict(zip(jobs, self._new_versions(len(jobs))))
        bound_jobs = {
            label: partial(job, Commit(self, versions[label]))
            for label, job in jobs.items()
        }
        for label, _ in iter_results_in_order(self.spark, bound_jobs):
            self._publish(versions[label], label)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace one table in its own commit and return the stored copy."""
        with self.commit(name) as commit:
            return commit.replace(name, df)

    def labels(self) -> list[str]:
        """Return all commit labels, oldest first. They record which stages and loads have completed."""
        markers = (
            marker
            for version in self._entries(_COMMITS)
            for marker in self._entries(f"{_COMMITS}/{version}")
        )
        return [unquote(marker) for marker in markers][::-1]

    def names(self) -> list[str]:
        """Return the names of all committed tables and exports."""
        return sorted(
            name
            for name in self._entries("")
            if not name.startswith("_") and self.exists(name)
        )

    def exists(self, name: str) -> bool:
        """Return whether a table has been committed."""
        return bool(self._current(name))

    def location(self, name: str) -> str:
        """Return the directory of a table's latest snapshot, or of an export."""
        folders = self._current(name)
        if not folders:
            raise KeyError(f"No table {name} in {self.root}")
        return folders[0]

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows. If given, ``near`` prunes a keyed table to the partitions its rows map to."""
        folders = self._current(name) or [self.location(name)]
        if (layout := self._layout(folders[0])) is None:
            return self._scan(*folders)
        return self._read_parts(
            name,
            layout,
            (
                None
                if near is None
                else _count_rows_by_partition(_with_partition_id(near, layout))
            ),
        )

    def superseded(self, name: str) -> list[str]:
        """List a table's old versions and failed writes. Call only when no job is writing: pending commits look failed."""
        current_folders = self._current(name)
        stale_paths = []
        layout = self._layout(current_folders[0]) if current_folders else None
        for entry in self._entries(name):
            folder = f"{self.root}/{name}/{entry}"
            if layout and entry in layout.folders.values():
                partition_dirs = (
                    subdir
                    for subdir in self._entries(f"{name}/{entry}")
                    if subdir.startswith(f"{_PART}=")
                )
                stale_paths += [
                    f"{folder}/{subdir}"
                    for subdir in partition_dirs
                    if layout.folders.get(subdir.split("=")[1]) != entry
                ]
            elif folder not in current_folders:
                stale_paths.append(folder)
        return sorted(stale_paths)

    def _new_versions(self, count: int) -> list[str]:
        last_number, _ = next(self._entries(_COMMITS), "0-").split("-")
        return [
            f"{int(last_number) + offset:08d}-{uuid.uuid4().hex[:8]}"
            for offset in range(1, count + 1)
        ]

    def _publish(self, version: str, label: str) -> None:
        create_marker(
            self.spark, f"{self.root}/{_COMMITS}/{version}/{quote(label, safe='')}"
        )

    def _layout(self, folder: str) -> _PartitionLayout | None:
        layout_json = read_text_file(self.spark, f"{folder}/{_LAYOUT}")
        return (
            None if layout_json is None else _PartitionLayout(**json.loads(layout_json))
        )

    def _change_sets(self, name: str) -> list[DataFrame]:
        return [
            self._scan(folder)
            for folder in self._current(name)
            if folder.endswith(_CHANGED)
        ]

    def _read_parts(
        self, name: str, layout: _PartitionLayout, partition_ids: Collection[int] | None
    ) -> DataFrame:
        partition_filter = (
            "true" if partition_ids is None else sql_in(_PART, partition_ids)
        )
        change_sets = [
            changes.filter(partition_filter) for changes in self._change_sets(name)
        ]
        return _apply_changes(
            self._scan_parts(name, layout, partition_ids), change_sets
        )

    def _scan_parts(
        self, name: str, layout: _PartitionLayout, partition_ids: Collection[int] | None
    ) -> DataFrame:
        schema = StructType.fromJson(layout.schema)
        paths = [
            verbatim(f"{self.root}/{name}/{entry}/{_PART}={partition_id}")
            for partition_id, entry in layout.folders.items()
            if partition_ids is None or int(partition_id) in partition_ids
        ]
        return (
            self.spark.read.schema(schema).parquet(*paths)
            if paths
            else create_literal_df(self.spark, [], schema)
        )

    def _entries(self, folder: str) -> Iterator[str]:
        return iter_names_descending(self.spark, f"{self.root}/{folder}")

    def _is_committed(self, version: str) -> bool:
        if version not in self._committed and any(
            self._entries(f"{_COMMITS}/{version}")
        ):
            self._committed.add(version)
        return version in self._committed

    def _current(self, name: str) -> list[str]:
        """Return the directories of a table's latest snapshot and all later commits, oldest first."""
        folders = []
        for entry in self._entries(name):
            version, _, kind = entry.partition(".")
            if kind in (_WHOLE, _ADDED, _CHANGED) and self._is_committed(version):
                folders.append(f"{self.root}/{name}/{entry}")
                if kind == _WHOLE:
                    break
        return folders[::-1]

    def _write(self, folder: str, df: DataFrame) -> DataFrame:
        df.write.parquet(folder)
        self._schemas[folder] = df.schema
        return self._scan(folder)

    def _scan(self, *folders: str) -> DataFrame:
        cached_schema = self._schemas.get(folders[0])
        return (
            self.spark.read.schema(cached_schema) if cached_schema else self.spark.read
        ).parquet(*map(verbatim, folders))


class Commit:
    """The pending writes of one commit, at most one per table."""

    def __init__(self, store: Store, version: str):
        self._store = store
        self._version = version

    def folder(self, name: str, kind: str = _WHOLE) -> str:
        """Return a table's directory in this commit, for exports that the caller writes in another format."""
        return f"{self._store.root}/{name}/{self._version}.{kind}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace an entire table, including column metadata, and return the written copy."""
        return self._store._write(self.folder(name), df)

    def replace_all(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Build and replace independent tables concurrently."""

        def write_table(name: str) -> DataFrame:
            return self.replace(name, builders[name]())

        return run_concurrently(
            self._store.spark, {name: partial(write_table, name) for name in builders}
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an unkeyed table and return the written copy of those rows."""
        return self._store._write(self.folder(name, _ADDED), df)

    def merge(
        self,
        name: str,
        changes: DataFrame,
        key: Sequence[str],
        part: str = "0",
        placed: bool = False,
    ) -> None:
        """Upsert one row per key, and delete the keys whose optional ``DELETED`` column is true.

        ``part`` is an integer SQL partition expression, used when the table is created. Its value must never change
        for a key. Set ``placed`` if the changes are already in suitably sized Spark partitions: the table is then
        created without a shuffle, with one file per task and table partition.
        """
        store = self._store
        is_deleted = F.col(DELETED) if DELETED in changes.columns else F.lit(False)
        changes = changes.withColumn(DELETED, is_deleted).withMetadata(
            DELETED, {"key": list(key)}
        )
        folders = store._current(name)
        layout = store._layout(folders[0]) if folders else None
        if layout is None:
            rows = (
                _apply_changes(store.read(name), [changes])
                if folders
                else changes.filter(f"NOT {DELETED}")
            )
            rows = rows.drop(DELETED)
            empty_layout = _PartitionLayout(
                part, rows.schema.toNullable().jsonValue(), {}
            )
            self._rewrite(name, rows, key, empty_layout, placed and not folders)
        elif len(folders) <= MAX_CHANGE_SETS:
            store._write(
                self.folder(name, _CHANGED),
                _with_partition_id(changes, layout).sortWithinPartitions(_PART, *key),
            )
        else:
            changes = pin(_with_partition_id(changes, layout))
            changed_partitions = _count_rows_by_partition(
                reduce(DataFrame.unionByName, store._change_sets(name), changes)
            )
            unchanged_folders = {
                part: entry
                for part, entry in layout.folders.items()
                if int(part) not in changed_partitions
            }
            rows = _apply_changes(
                store._read_parts(name, layout, changed_partitions), [changes]
            )
            self._rewrite(name, rows, key, layout._replace(folders=unchanged_folders))

    def _rewrite(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        kept: _PartitionLayout,
        placed: bool = False,
    ) -> None:
        """Write full partitions sorted by key, and a manifest listing them with the unchanged ones in ``kept``."""
        spark = self._store.spark
        rows = _with_partition_id(rows, kept)
        entry = f"{self._version}.{_WHOLE}"
        if not placed:
            rows = pin(rows)
            n_writers = max(
                spark.sparkContext.defaultParallelism,
                math.ceil(rows.count() / ROWS_PER_WRITER),
            )
            rows = rows.repartitionByRange(n_writers, _PART, *key)
        rows.sortWithinPartitions(_PART, *key).write.partitionBy(_PART).parquet(
            self.folder(name)
        )
        partition_dirs = (
            subdir
            for subdir in self._store._entries(f"{name}/{entry}")
            if subdir.startswith(f"{_PART}=")
        )
        folders = kept.folders | {
            subdir.split("=")[1]: entry for subdir in partition_dirs
        }
        write_text_file(
            spark,
            f"{self.folder(name)}/{_LAYOUT}",
            json.dumps(kept._replace(folders=folders)._asdict()),
        )


def merge_changes(rows: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``rows`` by key. ``changes`` must have a ``DELETED`` column."""
    unchanged_rows = null_safe_join(rows, changes.select(*key), key, "left_anti")
    return unchanged_rows.unionByName(
        changes.filter(f"NOT {DELETED}").select(*rows.columns)
    )


def _with_partition_id(rows: DataFrame, layout: _PartitionLayout) -> DataFrame:
    return rows.withColumn(_PART, F.expr(f"coalesce(BIGINT({layout.part}), 0)"))


def _count_rows_by_partition(rows: DataFrame) -> dict[int, int]:
    """Return the number of rows in each table partition."""
    return dict(rows.groupBy(_PART).count().collect())


def _apply_changes(rows: DataFrame, change_sets: Sequence[DataFrame]) -> DataFrame:
    if not change_sets:
        return rows
    key = change_sets[-1].schema[DELETED].metadata["key"]
    indexed_change_sets = [
        changes.withColumn("_set", F.lit(index))
        for index, changes in enumerate(change_sets)
    ]
    latest_changes = reduce(DataFrame.unionByName, indexed_change_sets)
    if len(change_sets) > 1:
        # Keys are unique within a change set, so each window holds at most MAX_CHANGE_SETS rows.
        window = Window.partitionBy(*key).orderBy(F.desc("_set"))
        latest_changes = latest_changes.withColumn(
            "_age", F.row_number().over(window)
        ).filter("_age = 1")
    return merge_changes(rows, latest_changes, key)
