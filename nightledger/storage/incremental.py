"""Incremental updates to day-partitioned tables that read and write only affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import day
from nightledger.schemas import Table
from nightledger.storage.scratch import materialize
from nightledger.storage.sizes import fits_broadcast, all_inputs_fit_one_split
from nightledger.storage.warehouse import MIXED_DAY_PARTITION, Draft

# Small loads are compacted once they exceed one input split or reach this count.
MAX_SMALL_LOADS = 32


def collect_distinct_days(rows: DataFrame, column: str) -> list[date | None]:
    """Collect a column's distinct dates. Their cardinality is bounded, so they fit on the driver."""
    return [row[0] for row in rows.select(day(column)).distinct().collect()]


def needs_compaction(draft: Draft, table: Table) -> bool:
    return (
        len(draft.tables.get(table.name, {}).get(MIXED_DAY_PARTITION, ()))
        >= MAX_SMALL_LOADS
    )


def append_batch(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    """Append a batch to a table that receives frequent loads, each spanning many days.

    Small batches stay unpartitioned until compaction, to avoid writing a tiny file per day.
    """
    if table.day_of is None:
        if needs_compaction(draft, table):
            draft.replace(table, draft.read(table))
    elif needs_compaction(draft, table) or not all_inputs_fit_one_split(
        draft.undivided(table)
    ):
        draft.divide(table)
    return (draft.append_undivided if all_inputs_fit_one_split(rows) else draft.append)(
        table, rows
    )


def append_unseen(draft: Draft, table: Table, rows: DataFrame) -> DataFrame:
    """Append and return the distinct rows not already in the table, using null-safe equality."""
    if not draft.has(table):
        return append_batch(draft, table, table.conform(rows).distinct())
    incoming = materialize(table.conform(rows))
    existing = draft.read(table, collect_distinct_days(incoming, table.day_of))
    if fits_broadcast(incoming):
        # Pre-filter so the existing partitions are only scanned, not shuffled.
        existing = existing.intersect(incoming)
    return append_batch(draft, table, incoming.distinct().subtract(existing))


def merge_increments(
    draft: Draft,
    table: Table,
    increments: DataFrame,
    keys: Sequence[str],
    finalize: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Merge increments into an aggregate table by summing every non-key column."""
    days = collect_distinct_days(increments, table.day_of) if draft.has(table) else None
    sums = (F.sum(name).alias(name) for name in table.columns if name not in keys)
    combined = draft.read(table, days).union(increments.select(*table.columns))
    draft.replace_days(table, finalize(combined.groupBy(*keys).agg(*sums)), days)
