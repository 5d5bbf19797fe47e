"""Incremental dimension loads: stage, upsert, delete missing keys and advance the watermark.

A dimension and its watermark are always published atomically.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.marks import read_watermarks
from nightledger.operators.merge import diff_tables, synchronise
from nightledger.operators.ordering import latest_per_key
from nightledger.plans.load.intake import consuming
from nightledger.plans.load.staging import move_marks, stage_source, stage_terminals
from nightledger.plans.load.trail import store_dimension
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    WATERMARKS,
    TERMINALS,
    Dimension,
    Table,
)
from nightledger.site import (
    JobContext,
    create_dry_run_context,
    create_dry_run_warehouse,
)
from nightledger.sources.bank import Bank, BankExport
from nightledger.sources.feeds import DELIVERY_ORDER, TERMINAL_FEED
from nightledger.storage.warehouse import Draft, Warehouse


def merge_source(
    draft: Draft, bank: Bank, dimension: Dimension, mark: datetime | None
) -> DataFrame:
    """Merge the bank's changes into a dimension and return the staged rows.

    Changes are detected using the watermark. Hard deletes leave no timestamp, so detecting them
    requires a full scan of the source's key column.
    """
    source = bank.read(dimension)
    staged = stage_source(draft, dimension, source, mark)
    target = draft.read(dimension.table)
    store_dimension(draft, dimension, synchronise(target, staged, source, dimension))
    return staged


def deduplicate_staged_terminals(staged: DataFrame) -> DataFrame:
    """Keep the latest staged row per terminal ID, plus all rows with a null ID."""
    key = TERMINALS.key
    latest = latest_per_key(staged.dropna(subset=key), [key], DELIVERY_ORDER)
    return latest.union(staged.filter(F.isnull(key)))


def merge_terminals(draft: Draft, rows: DataFrame, mark: datetime | None) -> DataFrame:
    """Merge snapshot files into the terminal dimension and return the staged rows.

    Uses the last delivered row per ID. If there is no new snapshot, the merge is skipped so that
    empty input is not treated as the deletion of every terminal.
    """
    staged = stage_terminals(draft, rows, mark)
    if not staged.isEmpty():
        incoming = TERMINALS.table.conform(deduplicate_staged_terminals(staged))
        target = draft.read(TERMINALS.table)
        draft.replace(TERMINALS.table, synchronise(target, incoming, staged, TERMINALS))
    return staged


def cycle_source(warehouse: Warehouse, bank: Bank, dimension: Dimension) -> None:
    """Run and publish an incremental load of one bank dimension."""
    with warehouse.change() as draft:
        watermark = read_watermarks(draft.read(WATERMARKS))[dimension]
        move_marks(draft, {dimension: merge_source(draft, bank, dimension, watermark)})


def cycle_terminals(site: JobContext) -> None:
    """Run and publish the terminal load, then archive the snapshots, including stale ones."""
    with consuming(site, TERMINAL_FEED.owns_file()) as (draft, rows):
        watermark = read_watermarks(draft.read(WATERMARKS))[TERMINALS]
        move_marks(draft, {TERMINALS: merge_terminals(draft, rows, watermark)})


def resync(warehouse: Warehouse, bank: Bank, dimension: Dimension) -> DataFrame:
    """Reconcile a dimension with its full source, ignoring timestamps and the watermark.

    Returns the reconciled rows, each with the ``action`` taken: insert, update or keep.
    """
    report = Table(
        f"resync_{dimension.name.lower()}", f"{dimension.table.ddl}, action string"
    )
    row = F.when(F.col("action") == "keep", F.col("old")).otherwise(F.col("new"))
    with warehouse.change() as draft:
        diff = diff_tables(draft.read(dimension.table), bank.read(dimension), dimension)
        rows = (
            diff.filter("action != 'delete'")
            .withColumn("row", row)
            .select("row.*", "action")
        )
        reconciled = draft.replace(report, rows)
        store_dimension(draft, dimension, reconciled)
    return reconciled


def _dry_run_dimension_load(
    spark: SparkSession, location: str, dimension: Dimension
) -> DataFrame:
    warehouse = create_dry_run_warehouse(spark, location)
    cycle_source(warehouse, BankExport(spark, location), dimension)
    return warehouse.read(dimension.table)


def cards_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Return the card dimension after applying the bank's upserts and deletes."""
    return _dry_run_dimension_load(spark, location, CARDS)


def accounts_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Return the account dimension after applying the bank's upserts and deletes."""
    return _dry_run_dimension_load(spark, location, ACCOUNTS)


def clients_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Return the client dimension after applying the bank's upserts and deletes."""
    return _dry_run_dimension_load(spark, location, CLIENTS)


def terminals_cycle(spark: SparkSession, location: str) -> DataFrame:
    """Return the terminal dimension after applying the pending snapshots."""
    site = create_dry_run_context(spark, location)
    cycle_terminals(site)
    return site.warehouse.read(TERMINALS.table)


def clients_full_resync(spark: SparkSession, location: str) -> DataFrame:
    """Return the client dimension after a full resync, with the action taken for each row."""
    return resync(
        create_dry_run_warehouse(spark, location), BankExport(spark, location), CLIENTS
    )
