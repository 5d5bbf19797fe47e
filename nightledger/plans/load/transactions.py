"""Loading and maintaining the transaction fact table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day
from nightledger.functions.payments import sum_amounts
from nightledger.operators.ordering import latest_per_key
from nightledger.operators.skew import lookup_join
from nightledger.plans.load.intake import consuming
from nightledger.plans.load.totals import (
    DAILY_TOTALS,
    add_files_to_totals,
    restate_totals,
)
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.session import run_concurrently
from nightledger.site import (
    JobContext,
    create_scratch_warehouse,
    drop_rows,
    create_dry_run_context,
    create_dry_run_warehouse,
)
from nightledger.sources.feeds import (
    TRANSACTION_FEED,
    select_malformed,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import collect_distinct_days
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Warehouse

QUARANTINE = Table(
    "quarantine", "file_name string, row_no bigint, raw_line string, reason string"
)
# Parsed lines from the latest load. Malformed lines keep their raw text and have a null date.
STAGED_LINES = Table(
    "stg_transactions",
    f"{QUARANTINE.ddl}, arrived_at timestamp_ntz, {TRANSACTIONS.ddl}",
    TRANSACTIONS.day_of,
)


def _parse_for_staging(rows: DataFrame) -> DataFrame:
    is_valid = F.isnull("reason")
    raw_line = F.when(~is_valid, F.col("raw_line"))
    trans_date = F.when(is_valid, F.col("trans_date"))
    return transaction_lines(rows).withColumns(
        {"raw_line": raw_line, "trans_date": trans_date}
    )


def stage_lines(draft: Draft, rows: DataFrame) -> DataFrame:
    """Parse transaction lines once into a staging table partitioned like the fact table."""
    return draft.replace(STAGED_LINES, _parse_for_staging(rows))


def _update_daily_totals(draft: Draft, rows: DataFrame) -> None:
    if draft.has(DAILY_TOTALS):
        add_files_to_totals(draft, rows)


def append_transactions(draft: Draft, rows: DataFrame, is_staged: bool = False) -> None:
    """Append well-formed lines without deduplicating, and quarantine malformed lines.

    The lines are written once, by ``stage_lines``; pass ``is_staged`` if it has already run. The
    staged files are then added to the fact and quarantine tables.
    """
    if not is_staged:
        stage_lines(draft, rows)
    draft.hand_over(STAGED_LINES, TRANSACTIONS, QUARANTINE)
    _update_daily_totals(draft, rows)


def load_transactions(site: JobContext) -> None:
    """Append pending transaction files to the fact table without reading existing rows."""
    with consuming(site, TRANSACTION_FEED.owns_file()) as (draft, rows):
        append_transactions(draft, rows)


def upsert_transactions(site: JobContext) -> None:
    """Upsert pending files by ``trans_id``, replacing all matches with the last delivered line.

    Once the table is partitioned by day, only partitions that gain or lose a row are rewritten.
    """
    with consuming(site, TRANSACTION_FEED.owns_file()) as (draft, rows):
        draft.clear(STAGED_LINES)
        staged_df = draft.append_undivided(STAGED_LINES, _parse_for_staging(rows))
        _update_daily_totals(draft, rows)
        arrival_order = ["arrived_at", "file_name", "row_no"]
        latest_df = TRANSACTIONS.conform(
            latest_per_key(select_well_formed(staged_df), ["trans_id"], arrival_order)
        )
        write_quarantine = partial(
            draft.append, QUARANTINE, select_malformed(staged_df)
        )
        updates_df, _ = run_concurrently(
            draft.spark, [partial(materialize, latest_df), write_quarantine]
        )
        update_ids_df, affected_days = updates_df.select("trans_id"), None
        if draft.days(TRANSACTIONS):
            existing_keys_df = draft.read(TRANSACTIONS).select("trans_id", "trans_date")
            matched_df = lookup_join(
                existing_keys_df, update_ids_df, "trans_id", "left_semi"
            )
            affected_days = collect_distinct_days(
                matched_df.union(updates_df.select(*existing_keys_df.columns)),
                "trans_date",
            )
        existing_df = draft.read(TRANSACTIONS, affected_days)
        unchanged_df = lookup_join(existing_df, update_ids_df, "trans_id", "left_anti")
        draft.replace_days(
            TRANSACTIONS, unchanged_df.unionByName(updates_df), affected_days
        )
        already_counted_df = existing_df.union(
            TRANSACTIONS.conform(select_well_formed(staged_df))
        )
        restate_totals(
            draft, already_counted_df, draft.read(TRANSACTIONS, affected_days)
        )


def compact_transactions(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Rewrite the fact table, or the given days, as daily partitions without exact duplicates."""
    with warehouse.change() as draft:
        existing_df = draft.read(TRANSACTIONS, days)
        draft.replace_days(TRANSACTIONS, existing_df.distinct(), days)
        restate_totals(draft, existing_df, draft.read(TRANSACTIONS, days))


def transactions_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact table after a dry-run append of the pending transaction files."""
    site = create_dry_run_context(spark, location)
    load_transactions(site)
    return site.warehouse.read(TRANSACTIONS)


def transactions_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact table after a dry-run upsert of resent and corrected transactions."""
    site = create_dry_run_context(spark, location)
    upsert_transactions(site)
    return site.warehouse.read(TRANSACTIONS)


def transactions_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine and return malformed lines with their file, row number and first error."""
    with create_scratch_warehouse(spark).change() as draft:
        return draft.append(
            QUARANTINE, select_malformed(transaction_lines(drop_rows(spark, location)))
        )


def fact_compaction(spark: SparkSession, location: str) -> DataFrame:
    """Compact the fact table and reconcile each day of the result with the original."""
    warehouse = create_dry_run_warehouse(spark, location)
    trans_day = day("trans_date").alias("trans_day")
    before_df = (
        warehouse.read(TRANSACTIONS)
        .groupBy(trans_day)
        .agg(F.count("*").alias("n_before"))
    )
    compact_transactions(warehouse)
    after_df = (
        warehouse.read(TRANSACTIONS)
        .groupBy(trans_day)
        .agg(F.count("*").alias("n_after"), sum_amounts().alias("amt_total"))
    )
    return before_df.join(after_df, "trans_day", "full")
