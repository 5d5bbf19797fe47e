"""Input and output locations for jobs and queries.

A *job* modifies a ``JobContext``: a warehouse, its file drop and the bank's tables. A *query* takes
a ``location``, a single directory that contains all three:

- the warehouse, either as published releases or as plain ``<table>.parquet`` exports;
- the file drop, either as raw files in ``drop/`` or as landed rows in ``drop_rows.parquet``;
- the bank's tables, as ``bank_*.parquet``.

Queries never modify their location. Any writes go to a *dry-run* warehouse, which is initialised
from the location's tables without copying them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightledger.schemas import BASE_TABLES, DROP_ROWS
from nightledger.sources.bank import Bank, BankExport, read_export
from nightledger.sources.drop import DropSource, DropFolder, DropTable
from nightledger.storage.files import FileSystem
from nightledger.storage.scratch import scratch_path
from nightledger.storage.warehouse import Release, Warehouse


@dataclass(frozen=True)
class JobContext:
    warehouse: Warehouse
    drop: DropSource
    bank: Bank


def open_tables(spark: SparkSession, location: str) -> Release:
    """Return a consistent snapshot of the location's warehouse tables."""
    release = Warehouse(spark, location).current()
    return (
        release if release.number else Release.of_export(spark, location, BASE_TABLES)
    )


def get_drop_folder(spark: SparkSession, location: str) -> DropFolder | None:
    """Return the location's drop folder, or None if it doesn't exist."""
    folder = DropFolder(spark, f"{location}/drop", f"{location}/archive")
    return folder if FileSystem(spark, location).exists(folder.path) else None


def drop_rows(spark: SparkSession, location: str) -> DataFrame:
    """Read rows from the location's drop folder, falling back to its Parquet export."""
    folder = get_drop_folder(spark, location)
    return folder.rows() if folder else read_export(spark, location, DROP_ROWS)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in scratch storage."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_dry_run_warehouse(spark: SparkSession, location: str) -> Warehouse:
    """Create a scratch warehouse initialised from the location's tables."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.adopt(open_tables(spark, location))
    return warehouse


def create_dry_run_context(
    spark: SparkSession, location: str, warehouse: Warehouse | None = None
) -> JobContext:
    """Create a context for running jobs on the location's inputs without modifying the location."""
    warehouse = warehouse or create_dry_run_warehouse(spark, location)
    drop_source = DropTable(drop_rows(spark, location), f"{warehouse.root}/archive")
    return JobContext(warehouse, drop_source, BankExport(spark, location))
