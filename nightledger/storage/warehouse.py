"""Atomic commits across multiple Parquet tables.

Jobs only ever write new folders. A *release* is a numbered snapshot, stored as a small JSON
manifest that lists the folders of every table, and readers use the highest number. Publishing is
therefore a single rename, appending or overwriting a day partition copies no existing rows, and
the output of a failed job is never visible to readers.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager, suppress
from copy import deepcopy
from dataclasses import dataclass, field
from datetime import date
from pathlib import PurePosixPath
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day, is_on_days
from nightledger.schemas import Table
from nightledger.session import create_small_df
from nightledger.storage.files import FileSystem, ManagedFolder
from nightledger.storage.scratch import scratch_scope
from nightledger.storage.sizes import all_inputs_fit_broadcast

# A table's folders, keyed by partition label: an ISO date or one of the two labels below.
PartitionFolders = dict[str, list[str]]
MIXED_DAY_PARTITION = "any"
NULL_DAY_PARTITION = "none"
# Calendar days; None selects the rows with a null date.
Days = Collection[date | None]

_log = logging.getLogger(__name__)
_publish_lock = Lock()


class PublishConflictError(RuntimeError):
    """A concurrent job modified the same table first. Nothing was published; rerun the job."""


def _partition_labels(days: Days) -> set[str]:
    return {NULL_DAY_PARTITION if d is None else d.isoformat() for d in days}


@dataclass
class Release:
    """A consistent snapshot of all tables. ``notes`` holds metadata published with them."""

    spark: SparkSession
    number: int = 0
    tables: dict[str, PartitionFolders] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)

    @classmethod
    def of_export(
        cls, spark: SparkSession, location: str, tables: Iterable[Table]
    ) -> Release:
        """Create a view of tables stored in a single folder as ``<name>.parquet``."""
        folder = FileSystem(spark, location).qualified(location)
        return cls(
            spark,
            0,
            {
                t.name: {MIXED_DAY_PARTITION: [f"{folder}/{t.name}.parquet"]}
                for t in tables
            },
        )

    def has(self, table: Table) -> bool:
        return table.name in self.tables

    def is_divided(self, table: Table) -> bool:
        """Return whether the table is fully partitioned by day."""
        return table.day_of is not None and MIXED_DAY_PARTITION not in self.tables.get(
            table.name, {}
        )

    def days(self, table: Table) -> list[date]:
        """Return the table's partition dates in ascending order."""
        labels = self.tables.get(table.name, {}).keys() - {
            MIXED_DAY_PARTITION,
            NULL_DAY_PARTITION,
        }
        return sorted(map(date.fromisoformat, labels))

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``. An unwritten table reads as empty."""
        partitions = self.tables.get(table.name, {})
        if days is None:
            return self._scan(table, partitions)
        labels_to_scan = _partition_labels(days) | {MIXED_DAY_PARTITION}
        df = self._scan(
            table,
            {label: partitions[label] for label in labels_to_scan & partitions.keys()},
        )
        return (
            df if self.is_divided(table) else df.filter(is_on_days(table.day_of, days))
        )

    def undivided(self, table: Table) -> DataFrame:
        """Read the unpartitioned rows (adopted data and small loads), which cannot be pruned."""
        return self._scan(
            table,
            {
                MIXED_DAY_PARTITION: self.tables.get(table.name, {}).get(
                    MIXED_DAY_PARTITION, []
                )
            },
        )

    def _scan(self, table: Table, partitions: PartitionFolders) -> DataFrame:
        paths = sorted(path for paths in partitions.values() for path in paths)
        if not paths:
            return create_small_df(self.spark, [], table.ddl)
        return self.spark.read.schema(table.ddl).parquet(*paths)


class Draft(Release):
    """The next release, in progress. Its writes are visible only to itself until published.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Release, folder: ManagedFolder):
        super().__init__(
            base.spark, base.number + 1, deepcopy(base.tables), dict(base.notes)
        )
        self.base = base
        self.folder = folder

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._add(table, self._write_whole(table, self.read(table)))

    def append(
        self, table: Table, df: DataFrame, staging: Table | None = None
    ) -> DataFrame:
        """Append rows and return them as written. They also overwrite ``staging``, if given."""
        new_partitions = (self._write_days if table.day_of else self._write_whole)(
            table, df
        )
        self._add(table, new_partitions)
        if staging:
            self.tables[staging.name] = new_partitions
        return self._scan(table, new_partitions)

    def append_undivided(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without partitioning them. The caller must eventually call ``divide``."""
        new_partitions = self._write_whole(table, df)
        self._add(table, new_partitions)
        return self._scan(table, new_partitions)

    def clear(self, table: Table) -> None:
        self.tables[table.name] = {}

    def copy(self, source: Table, target: Table) -> None:
        """Overwrite ``target`` with a shallow clone of ``source`` that shares its data files."""
        self.tables[target.name] = deepcopy(self.tables.get(source.name, {}))

    def hand_over(
        self, source: Table, dated_target: Table, undated_target: Table
    ) -> None:
        """Append the source's day partitions to one table and its null-day partition to another.

        No data is copied: both targets share the source's files and read only their own columns.
        """
        if not self.is_divided(source):
            raise ValueError(f"{source.name} is not divided by day")
        partitions = dict(self.tables.get(source.name, {}))
        self._add(
            undated_target,
            {MIXED_DAY_PARTITION: partitions.pop(NULL_DAY_PARTITION, [])},
        )
        self._add(dated_target, partitions)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows as written."""
        write = self._write_days if table.day_of else self._write_whole
        self.tables[table.name] = write(table, df)
        return self.read(table)

    def replace_days(self, table: Table, df: DataFrame, days: Days | None) -> None:
        """Overwrite the partitions for ``days`` (all if None) with the matching rows of ``df``.

        Other partitions keep their folders. Unpartitioned rows are partitioned in the same write.
        """
        if days is None:
            self.tables[table.name] = self._write_days(table, df)
        elif days:
            is_replaced = is_on_days(table.day_of, days)
            retained_df = self.undivided(table).filter(~is_replaced.eqNullSafe(True))
            new_partitions = self._write_days(
                table, table.conform(df).filter(is_replaced).union(retained_df)
            )
            self._add(
                table,
                new_partitions,
                instead_of=_partition_labels(days) | {MIXED_DAY_PARTITION},
            )

    def divide(self, table: Table) -> None:
        """Rewrite the table's unpartitioned rows into day partitions."""
        self._add(
            table,
            self._write_days(table, self.undivided(table)),
            instead_of=[MIXED_DAY_PARTITION],
        )

    def _add(
        self,
        table: Table,
        new_partitions: PartitionFolders,
        instead_of: Iterable[str] = (),
    ) -> None:
        partitions = self.tables.setdefault(table.name, {})
        for label in instead_of:
            partitions.pop(label, None)
        for label, paths in new_partitions.items():
            partitions.setdefault(label, []).extend(paths)

    def _new_path(self, table: Table) -> str:
        return f"{self.folder.path}/{table.name}-{uuid4().hex[:8]}"

    def _write_whole(self, table: Table, df: DataFrame) -> PartitionFolders:
        path = self._new_path(table)
        table.conform(df).write.parquet(path)
        return {MIXED_DAY_PARTITION: [path]}

    def _write_days(self, table: Table, df: DataFrame) -> PartitionFolders:
        path = self._new_path(table)
        label = F.coalesce(day(table.day_of).cast("string"), F.lit(NULL_DAY_PARTITION))
        labelled_df = table.conform(df).withColumn("day", label)
        if all_inputs_fit_broadcast(df):
            repartitioned_df = labelled_df.repartition(
                self.spark.sparkContext.defaultParallelism, "day"
            )
        else:
            # Unlike repartition, the rebalance hint splits a skewed day across multiple tasks.
            repartitioned_df = labelled_df.hint("rebalance", "day")
        repartitioned_df.write.partitionBy("day").parquet(path)
        partition_dirs = (
            name for name in self.folder.names(path) if name.startswith("day=")
        )
        return {
            name.removeprefix("day="): [f"{path}/{name}"] for name in partition_dirs
        }


def _rebase_changes(base: dict, draft: dict, latest: dict) -> dict:
    """Apply a draft's changed entries on top of the latest release's, raising on conflict."""
    changes = {name: value for name, value in draft.items() if value != base.get(name)}
    if conflicts := sorted(
        name for name in changes if latest.get(name) != base.get(name)
    ):
        raise PublishConflictError(
            f"changed by another job in the meantime: {', '.join(conflicts)}"
        )
    return latest | changes


def _replace_path_prefix(
    tables: dict[str, PartitionFolders], old: str, new: str
) -> dict[str, PartitionFolders]:
    def rewrite_paths(paths: list[str]) -> list[str]:
        return [
            new + path.removeprefix(old) if path.startswith(old) else path
            for path in paths
        ]

    return {
        name: {label: rewrite_paths(paths) for label, paths in partitions.items()}
        for name, partitions in tables.items()
    }


class Warehouse:
    """Reads and publishes the releases stored under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.root = self._files.qualified(root)
        self._newest_seen = 0

    def current(self) -> Release:
        """Return the latest release, or an empty release 0 if nothing has been published."""
        number = self._newest_number()
        return self._open(self._release_path(number)) if number else Release(self.spark)

    def read(self, table: Table, days: Days | None = None) -> DataFrame:
        return self.current().read(table, days)

    def adopt(self, source: Release) -> None:
        """Bootstrap the warehouse from existing tables, which are never copied or modified."""
        self._record(1, source.tables, source.notes)

    def draft(self) -> Draft:
        base = self.current()
        return Draft(
            base,
            ManagedFolder(self.spark, f"{self.root}/data", f"{base.number + 1:010d}"),
        )

    def publish(self, draft: Draft) -> None:
        """Commit a draft as the current release, preserving concurrent changes to other tables."""
        self._apply(draft.base, draft)

    def note(self, name: str, value: int) -> None:
        """Publish a metadata value without changing any table."""
        base = self.current()
        self._apply(base, Release(self.spark, tables=base.tables, notes={name: value}))

    @contextmanager
    def change(self) -> Iterator[Draft]:
        """Yield a draft that is published if the block succeeds and rolled back if it raises."""
        draft = self.draft()
        try:
            with scratch_scope(self.spark):
                yield draft
        except Exception:
            draft.folder.remove()
            raise
        self.publish(draft)

    def unused_folders(self, keep: int) -> list[str]:
        """List the folders not referenced by the last ``keep`` releases, for manual cleanup.

        Call this only when no job is running: an active job's unpublished folders are
        indistinguishable from those orphaned by a crash.
        """
        retained_releases = map(
            self._open, self._files.matches(f"{self.root}/releases/*.json")[-keep:]
        )
        tables = (
            partitions
            for release in retained_releases
            for partitions in release.tables.values()
        )
        referenced_paths = {
            path
            for partitions in tables
            for paths in partitions.values()
            for path in paths
        }
        referenced_parents = {path.rpartition("/day=")[0] for path in referenced_paths}
        candidates = []
        for folder in self._files.matches(f"{self.root}/data/*/*"):
            has_referenced_partitions = folder in referenced_parents
            candidates += (
                self._files.matches(f"{folder}/day=*")
                if has_referenced_partitions
                else [folder]
            )
        return [folder for folder in candidates if folder not in referenced_paths]

    def _release_path(self, number: int) -> str:
        return f"{self.root}/releases/{number:010d}.json"

    def _newest_number(self) -> int:
        """Find the latest release number by exponential search from a known release.

        This relies on release numbers being consecutive. The folder is listed only to find a
        starting point when the earliest releases have been deleted.
        """
        latest = max(self._newest_seen, 1)
        if not self._files.exists(self._release_path(latest)):
            last_manifest = self._files.last_match(f"{self.root}/releases/*.json")
            latest = int(PurePosixPath(last_manifest).stem) if last_manifest else 0
        step = 1
        while step:
            if self._files.exists(self._release_path(latest + step)):
                latest, step = latest + step, 2 * step
            else:
                step //= 2
        self._newest_seen = latest
        return latest

    def _apply(self, base: Release, updated: Release) -> None:
        """Commit the changes as the next release, retrying if another process takes its number."""
        while True:
            with _publish_lock, suppress(FileExistsError):
                latest = self.current()
                tables = _rebase_changes(base.tables, updated.tables, latest.tables)
                notes = _rebase_changes(base.notes, updated.notes, latest.notes)
                return self._record(latest.number + 1, tables, notes)

    def _open(self, path: str) -> Release:
        manifest = json.loads(self._files.read_text(path))
        tables = _replace_path_prefix(manifest["tables"], "./", f"{self.root}/")
        return Release(self.spark, manifest["number"], tables, manifest["notes"])

    def _record(
        self, number: int, tables: dict[str, PartitionFolders], notes: dict[str, int]
    ) -> None:
        """Write a release manifest.

        Paths under the root are stored as relative paths, so the warehouse can be moved or copied.
        """
        relative_tables = _replace_path_prefix(tables, f"{self.root}/", "./")
        manifest_json = json.dumps(
            {"number": number, "tables": relative_tables, "notes": notes}, indent=1
        )
        self._files.create_text(
            *self._release_path(number).rsplit("/", 1), manifest_json
        )
        _log.info("published release %d of %s", number, self.root)
