"""Drop zone sources: read delivered files and archive them after loading.

A drop zone is either a folder of text files and workbooks, or a landing table that already holds
such files row by row. Both expose drop rows (``schemas.DROP_ROWS``) to jobs.
"""

from __future__ import annotations

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date
from itertools import count, islice
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.operators.skew import lookup_join
from nightledger.schemas import DROP_ROWS, Table
from nightledger.session import create_small_df
from nightledger.sources.feeds import (
    BACKUP_SUFFIX,
    BLACKLIST_FEED,
    TERMINAL_FEED,
    build_file_inventory,
    matches_file_date,
)
from nightledger.sources.workbooks import decode_sheet_rows
from nightledger.storage.files import FileSystem
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Warehouse

ARCHIVED_ROWS = Table("archived_rows", DROP_ROWS.ddl)
FILE_ROWS = Table(
    "file_rows",
    f"{DROP_ROWS.ddl}, file_size bigint, first_time timestamp_ntz, problem string",
)
# Columns that uniquely identify a version of a delivered file.
FILE_VERSION_KEY = ["file_name", "content_hash"]
FILE_VERSION_DDL = "file_name string, content_hash bigint, stored_name string"

_PARALLEL_MOVES = 16
_MOVES_PER_BATCH = 1_000


class DropSource(Protocol):
    def rows(self) -> DataFrame:
        """Return the drop rows of the delivered files."""

    def archive(self, consumed: DataFrame, file_date: date | None = None) -> None:
        """Archive the ledger's files that are not yet archived, optionally for one date only."""

    def archived(self, files: DataFrame) -> DataFrame:
        """Return the drop rows of all backups of each ``file_name``, under their backup names."""

    def distinct_backups(self, files: DataFrame) -> DataFrame:
        """Return one backup's ``stored_name`` per archived version of each ``file_name``."""


def original_file_name(stored_name: Column | str) -> Column:
    """Return the delivered file name, stripping any backup suffix."""
    return F.regexp_replace(stored_name, rf"(\.[0-9]+)?\{BACKUP_SUFFIX}\z", "")


def filter_by_file_date(rows: DataFrame, file_date: date | None) -> DataFrame:
    """Filter to the files or backups of ``file_date``, or return all rows if it is None."""
    return rows if file_date is None else rows.filter(matches_file_date(file_date))


def get_file_versions(rows: DataFrame) -> DataFrame:
    """Deduplicate files and backups by ``FILE_VERSION_KEY``, keeping one ``stored_name`` each."""
    inventory = build_file_inventory(rows).withColumnRenamed("file_name", "stored_name")
    with_original_name = inventory.withColumn(
        "file_name", original_file_name("stored_name")
    )
    return with_original_name.groupBy(*FILE_VERSION_KEY).agg(
        F.min("stored_name").alias("stored_name")
    )


def select_version_rows(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows of ``versions`` (from ``get_file_versions``) under their original names."""
    stored_names = versions.select(F.col("stored_name").alias("file_name"))
    version_rows = lookup_join(rows, stored_names, "file_name", "left_semi")
    return version_rows.withColumn("file_name", original_file_name("file_name"))


def scanned_file_name() -> Column:
    """Return a scanned row's decoded source file name. Spark reports it percent-encoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


@dataclass(frozen=True)
class DropFolder:
    """Folder-backed drop zone. Senders must finish writing a file before giving it its final name."""

    spark: SparkSession
    path: str
    archive_path: str

    def rows(self, names: Collection[str] | None = None) -> DataFrame:
        """Read all files, or the named ones, and materialize the rows so they survive archiving.

        A file that is empty, or neither text nor a readable workbook, yields one row with a null
        ``row_no``.
        """
        return self._read(
            F.lit(True) if names is None else F.col("file_name").isin(list(names))
        )

    def archived(self, files: DataFrame, are_backups: bool = False) -> DataFrame:
        """Read all backups of ``files``. With ``are_backups``, match exact backup names instead."""
        names = [
            row.file_name for row in files.select("file_name").distinct().collect()
        ]
        name_col = (
            F.col("file_name") if are_backups else original_file_name("file_name")
        )
        return self._archive_folder()._read(name_col.isin(names))

    def distinct_backups(self, files: DataFrame) -> DataFrame:
        """Deduplicate each file's backups by content.

        Different sizes imply different content, so only a file's same-size backups are read.
        """
        archive = self._archive_folder()
        listing = archive._files().unionByName(
            archive._empty_files(), allowMissingColumns=True
        )
        name_cols = {
            "stored_name": F.col("file_name"),
            "file_name": original_file_name("file_name"),
        }
        matched = listing.withColumns(name_cols).join(files, "file_name", "left_semi")
        n_same_size = (
            F.count("*")
            .over(Window.partitionBy("file_name", "file_size"))
            .alias("n_alike")
        )
        backups = materialize(matched.select("file_name", "stored_name", n_same_size))
        unique = backups.filter("n_alike = 1").drop("n_alike")
        same_size = backups.filter("n_alike > 1").select(
            F.col("stored_name").alias("file_name")
        )
        if same_size.isEmpty():
            return unique
        return unique.union(
            get_file_versions(self.archived(same_size, are_backups=True)).select(
                unique.columns
            )
        )

    def archive(self, consumed: DataFrame, file_date: date | None = None) -> None:
        """Move files to the archive as ``<name>.backup``, or ``<name>.2.backup`` and so on.

        Backups are never overwritten. A file replaced since it was consumed is left in place.
        """
        fs = FileSystem(self.spark, self.path)
        fs.make_folder(self.archive_path)

        def archive_file(name: str) -> None:
            for number in count(1):
                backup = (
                    f"{name}.{number}{BACKUP_SUFFIX}"
                    if number > 1
                    else name + BACKUP_SUFFIX
                )
                with suppress(FileExistsError):
                    return fs.move(
                        f"{self.path}/{name}", f"{self.archive_path}/{backup}"
                    )

        join_keys = ["file_name", "arrived_at", "file_size"]
        consumed = filter_by_file_date(consumed, file_date)
        to_archive = (
            self._files().join(consumed, join_keys, "left_semi").select("file_name")
        )
        names = (row.file_name for row in materialize(to_archive).toLocalIterator())
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            while batch := list(islice(names, _MOVES_PER_BATCH)):
                list(pool.map(archive_file, batch))

    def _archive_folder(self) -> DropFolder:
        FileSystem(self.spark, self.archive_path).make_folder(self.archive_path)
        return replace(self, path=self.archive_path)

    def _read(self, file_filter: Column) -> DataFrame:
        files = self._files().filter(file_filter)
        is_workbook = original_file_name("file_name").endswith(".xlsx")
        is_text = original_file_name("file_name").endswith(".txt")
        other_parts = (
            self._sheets(files.filter(is_workbook)),
            files.filter(~is_workbook & ~is_text).drop("file_bytes"),
            self._empty_files().filter(file_filter),
        )
        landed = self._lines().filter(is_text & file_filter)
        landed = landed.withColumn("position", F.monotonically_increasing_id())
        for part in other_parts:
            landed = landed.unionByName(part, allowMissingColumns=True)
        return FILE_ROWS.conform(self._number_lines(materialize(landed)))

    @staticmethod
    def _origin() -> list[Column]:
        return [
            scanned_file_name().alias("file_name"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            F.col("_metadata.file_size").alias("file_size"),
        ]

    def _files(self) -> DataFrame:
        listing = self.spark.read.format("binaryFile").load(self.path)
        return listing.select(*self._origin(), F.col("content").alias("file_bytes"))

    def _empty_files(self) -> DataFrame:
        """List zero-byte files, which Spark scans skip. Hidden files are excluded, as in a scan."""
        entries = FileSystem(self.spark, self.path).empty_files(self.path)
        visible = (entry for entry in entries if not entry[0].startswith((".", "_")))
        return create_small_df(
            self.spark, visible, "file_name string, modified bigint"
        ).select(
            "file_name",
            F.timestamp_millis("modified").cast("timestamp_ntz").alias("arrived_at"),
            F.lit(0).alias("file_size"),
            F.lit("unreadable").alias("problem"),
        )

    def _lines(self) -> DataFrame:
        """Read text lines with their input split offset, since a large file spans many tasks."""
        return self.spark.read.text(self.path, pathGlobFilter="*.{txt,backup}").select(
            *self._origin(),
            F.col("value").alias("raw_line"),
            F.col("_metadata.file_block_start").alias("split"),
        )

    @staticmethod
    def _number_lines(landed: DataFrame) -> DataFrame:
        """Convert positions within a split to file line numbers using cumulative line counts."""
        splits = landed.groupBy("file_name", "split").agg(
            F.max("position").alias("last_position"), F.count("*").alias("n_lines")
        )
        last_line = F.sum("n_lines").over(
            Window.partitionBy("file_name").orderBy("split")
        )
        offset = (last_line - F.col("last_position")).alias("shift")
        offsets = materialize(splits.select("file_name", "split", offset))
        return lookup_join(landed, offsets, ["file_name", "split"], "left").withColumn(
            "row_no", F.coalesce("row_no", F.col("position") + F.col("shift"))
        )

    @staticmethod
    def _sheets(workbooks: DataFrame) -> DataFrame:
        """Decode sheet rows as text, with ISO blacklist dates. Blank rows get a null ``row_no``."""
        sheet = F.col("sheet_name")
        timestamp_text = F.col("first_time").cast("string")
        iso_date = F.regexp_replace(timestamp_text, " 00:00:00$", "")
        cells_with_date = F.array_prepend(
            F.slice("cells", 2, F.size("cells")), iso_date
        )
        has_blacklist_date = (sheet == BLACKLIST_FEED.name) & timestamp_text.isNotNull()
        widths = (
            F.when(sheet == f.name, len(f.header))
            for f in (BLACKLIST_FEED, TERMINAL_FEED)
        )
        values = F.array_compact(
            F.slice("cells", 1, F.coalesce(*widths, F.size("cells")))
        )
        normalized_cols = {
            "cells": F.when(has_blacklist_date, cells_with_date).otherwise(
                F.col("cells")
            ),
            "row_no": F.when(F.size(values) > 0, F.col("row_no")),
        }
        return (
            decode_sheet_rows(workbooks).withColumns(normalized_cols).drop("is_number")
        )


@dataclass(frozen=True)
class DropTable:
    """Drop zone backed by a read-only landing table. Only the ledger prevents duplicate loads."""

    landed: DataFrame
    archive_path: str

    def rows(self) -> DataFrame:
        return self.landed

    def archive(self, consumed: DataFrame, file_date: date | None = None) -> None:
        """Copy the files' rows to the archive table, under their backup names."""
        backup_name = F.concat("file_name", F.lit(BACKUP_SUFFIX)).alias("file_name")
        with Warehouse(self.landed.sparkSession, self.archive_path).change() as archive:
            archived = (
                filter_by_file_date(archive.read(ARCHIVED_ROWS), file_date)
                .select("file_name")
                .distinct()
            )
            to_archive = consumed.select(backup_name).join(
                archived, "file_name", "left_anti"
            )
            renamed = filter_by_file_date(self.landed, file_date).withColumn(
                "file_name", backup_name
            )
            archive.append(
                ARCHIVED_ROWS,
                lookup_join(renamed, to_archive, "file_name", "left_semi"),
            )

    def archived(self, files: DataFrame) -> DataFrame:
        names = files.select(
            F.concat("file_name", F.lit(BACKUP_SUFFIX)).alias("file_name")
        )
        backups = Warehouse(self.landed.sparkSession, self.archive_path).read(
            ARCHIVED_ROWS
        )
        return lookup_join(backups, names, "file_name", "left_semi")

    def distinct_backups(self, files: DataFrame) -> DataFrame:
        return get_file_versions(self.archived(files)).select(
            "file_name", "stored_name"
        )
