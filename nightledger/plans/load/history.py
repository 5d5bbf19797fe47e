"""SCD Type 2 history for clients and terminals, preserving values that the merge overwrites."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day
from nightledger.operators.marks import changed_since, read_watermarks
from nightledger.operators.ordering import latest_per_key
from nightledger.operators.timeline import join_as_of_day
from nightledger.operators.versions import (
    add_scd2_versions,
    create_initial_versions,
    snapshot_changes,
    snapshot_periods,
)
from nightledger.plans.load.trail import history_table
from nightledger.schemas import CLIENTS, WATERMARKS, TERMINALS, Dimension, Table
from nightledger.site import (
    create_scratch_warehouse,
    drop_rows,
    create_dry_run_warehouse,
)
from nightledger.sources.bank import Bank, BankExport
from nightledger.sources.feeds import (
    terminal_rows,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import collect_distinct_days
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release, Warehouse

TERMINAL_HISTORY = Table(
    "hist_terminals",
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "effective_from date, effective_to date",
)


def build_current_history(
    release: Release, bank: Bank, dimension: Dimension, now: datetime | None = None
) -> DataFrame:
    """Return the SCD2 history updated with the bank's changes since the watermark.

    If there is no history table, the initial versions come from the stored dimension. Versions of
    keys deleted at the source are closed at ``now``, if provided.
    """
    table = history_table(dimension)
    source = bank.read(dimension)
    if release.has(table):
        history = release.read(table)
    else:
        history = create_initial_versions(release.read(dimension.table), dimension)
    staged = source.filter(
        changed_since(read_watermarks(release.read(WATERMARKS))[dimension])
    )
    return add_scd2_versions(history, staged, source, dimension, now)


def record_history(
    warehouse: Warehouse, bank: Bank, dimension: Dimension, now: datetime
) -> None:
    """Publish the result of ``build_current_history``. Later loads of the dimension extend it."""
    with warehouse.change() as draft:
        draft.replace(
            history_table(dimension), build_current_history(draft, bank, dimension, now)
        )


def clients_history(
    spark: SparkSession, location: str, now: datetime = datetime(2024, 3, 3, 0, 13)
) -> DataFrame:
    """Return the client SCD2 history. Clients deleted at the source are end-dated at ``now``."""
    warehouse = create_dry_run_warehouse(spark, location)
    record_history(warehouse, BankExport(spark, location), CLIENTS, now)
    return warehouse.read(history_table(CLIENTS))


def _deduplicate_snapshots(rows: DataFrame) -> DataFrame:
    """Return the last delivered row per terminal and snapshot date."""
    rows_with_id = (
        terminal_rows(rows).dropna(subset="terminal_id").drop("create_dt", "update_dt")
    )
    return latest_per_key(
        rows_with_id, ["terminal_id", "file_date"], ["file_name", "row_no"]
    )


def _snapshot_dates(rows: DataFrame) -> list[date]:
    return collect_distinct_days(terminal_rows(rows), "file_date")


def terminals_snapshot_diff(spark: SparkSession, location: str) -> DataFrame:
    """Return terminals that opened, closed or changed between consecutive pending snapshots."""
    rows = drop_rows(spark, location)
    diff_columns = (
        F.col(side)[name].alias(name.replace("terminal", side))
        for side in ("old", "new")
        for name in TERMINALS.attributes
    )
    changes = snapshot_changes(
        _deduplicate_snapshots(rows), _snapshot_dates(rows), TERMINALS
    )
    return changes.select(
        "file_date", "terminal_id", "previous_date", "change_kind", *diff_columns
    )


def terminals_history(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD2 history of each terminal's type and location from the pending snapshots."""
    rows = drop_rows(spark, location)
    periods = snapshot_periods(
        _deduplicate_snapshots(rows), _snapshot_dates(rows), TERMINALS
    )
    with create_scratch_warehouse(spark).change() as draft:
        return draft.replace(TERMINAL_HISTORY, periods)


def transactions_terminal_asof(spark: SparkSession, location: str) -> DataFrame:
    """Join each pending transaction to its terminal's location as of the transaction date."""
    rows = drop_rows(spark, location)
    columns = ("file_name", "row_no", "trans_id", "trans_date", "terminal")
    lines = select_well_formed(transaction_lines(rows)).select(
        *columns, day("trans_date").alias("trans_day")
    )
    snapshots = _deduplicate_snapshots(rows).select(
        F.col("terminal_id").alias("terminal"),
        F.col("file_date").alias("snapshot_date"),
        "terminal_city",
        "terminal_address",
    )
    joined = join_as_of_day(
        materialize(lines), snapshots, "terminal", "trans_day", "snapshot_date"
    )
    return joined.select(*columns, "snapshot_date", "terminal_city", "terminal_address")
