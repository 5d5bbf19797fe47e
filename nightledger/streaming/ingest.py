"""Streaming ingestion jobs that keep warehouse tables up to date between the nightly runs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.plans.load.transactions import QUARANTINE
from nightledger.schemas import TERMINALS, TRANSACTIONS, Table
from nightledger.session import run_concurrently
from nightledger.site import create_scratch_warehouse
from nightledger.sources.feeds import (
    blacklist_rows,
    select_malformed,
    terminal_rows,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import append_batch, append_unseen
from nightledger.storage.warehouse import Draft
from nightledger.streaming.runner import (
    StreamJob,
    process_available_rows,
    process_available_files,
)

INGESTED_TRANSACTIONS = Table(
    "ingested_transactions",
    f"file_name string, row_no bigint, {TRANSACTIONS.ddl}",
    day_of="trans_date",
)
INGEST_QUARANTINE = Table("ingest_quarantine", QUARANTINE.ddl)
DISTINCT_TRANSACTIONS = Table(
    "distinct_transactions", TRANSACTIONS.ddl, TRANSACTIONS.day_of
)
CURRENT_BLACKLIST = Table(
    "current_blacklist",
    "passport_num string, entry_dt date, first_file_date date, last_file_date date",
)
CURRENT_TERMINALS = Table(
    "current_terminals",
    "terminal_id string, terminal_type string, terminal_city string, terminal_address string, "
    "first_seen date, last_seen date, active boolean, file_name string, row_no bigint",
)


def _append_lines(draft: Draft, lines: DataFrame) -> None:
    append_valid = partial(
        append_batch, draft, INGESTED_TRANSACTIONS, select_well_formed(lines)
    )
    quarantine_malformed = partial(
        append_batch, draft, INGEST_QUARANTINE, select_malformed(lines)
    )
    run_concurrently(draft.spark, [append_valid, quarantine_malformed])


def _append_first_occurrences(draft: Draft, operations: DataFrame) -> None:
    append_unseen(draft, DISTINCT_TRANSACTIONS, operations)


def _prepare_blacklist_entries(rows: DataFrame) -> DataFrame:
    entries = blacklist_rows(rows).dropna()
    listings = entries.select("passport_num", "entry_dt", "file_date", "file_date")
    return listings.toDF(*CURRENT_BLACKLIST.columns)


def _merge_blacklist_entries(draft: Draft, listings: DataFrame) -> None:
    merged = (
        listings.union(draft.read(CURRENT_BLACKLIST))
        .groupBy("passport_num")
        .agg(F.min("entry_dt"), F.min("first_file_date"), F.max("last_file_date"))
    )
    draft.replace(CURRENT_BLACKLIST, merged.toDF(*CURRENT_BLACKLIST.columns))


def _prepare_terminal_updates(rows: DataFrame) -> DataFrame:
    seen_date_columns = dict.fromkeys(("first_seen", "last_seen"), F.col("file_date"))
    valid_terminals = terminal_rows(rows).dropna(subset="terminal_id")
    return valid_terminals.withColumns(seen_date_columns).drop(
        "file_date", "create_dt", "update_dt"
    )


def _merge_terminal_updates(draft: Draft, sightings: DataFrame) -> None:
    """Upsert terminals, tracking each row's source so that an older file cannot overwrite it."""
    all_versions = sightings.unionByName(draft.read(CURRENT_TERMINALS).drop("active"))
    latest_snapshot_date = all_versions.agg(F.max("last_seen")).scalar()
    sort_key = F.struct("last_seen", "file_name", "row_no", *TERMINALS.attributes)
    merged = (
        all_versions.groupBy("terminal_id")
        .agg(F.min("first_seen").alias("first_seen"), F.max(sort_key).alias("last"))
        .select("terminal_id", "first_seen", "last.*")
        .withColumn("active", F.col("last_seen") == latest_snapshot_date)
    )
    draft.replace(CURRENT_TERMINALS, merged)


INGEST_TRANSACTIONS = StreamJob("ingest_transactions", transaction_lines, _append_lines)
INGEST_BLACKLIST = StreamJob(
    "ingest_blacklist", _prepare_blacklist_entries, _merge_blacklist_entries
)
UPSERT_TERMINALS = StreamJob(
    "upsert_terminals", _prepare_terminal_updates, _merge_terminal_updates
)
DEDUPLICATE = StreamJob("deduplicate", TRANSACTIONS.conform, _append_first_occurrences)


def stream_transactions_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest each transaction file exactly once as it arrives and return the well-formed rows."""
    warehouse = create_scratch_warehouse(spark)
    process_available_files(INGEST_TRANSACTIONS, location, warehouse)
    return warehouse.read(INGESTED_TRANSACTIONS)


def stream_blacklist_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the cumulative blacklist files and return one deduplicated record per passport."""
    warehouse = create_scratch_warehouse(spark)
    process_available_files(INGEST_BLACKLIST, location, warehouse)
    return warehouse.read(CURRENT_BLACKLIST)


def stream_terminals_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert terminal snapshots and return the latest record for every terminal ever seen.

    A terminal is ``active`` if it appears in the latest snapshot.
    """
    warehouse = create_scratch_warehouse(spark)
    process_available_files(UPSERT_TERMINALS, location, warehouse)
    return warehouse.read(CURRENT_TERMINALS).drop("file_name", "row_no")


def stream_transactions_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate streamed transactions, no matter how late a duplicate arrives.

    Corrections differ from the original row, so they are kept.
    """
    warehouse = create_scratch_warehouse(spark)
    process_available_rows(DEDUPLICATE, location, TRANSACTIONS, warehouse)
    return warehouse.read(DISTINCT_TRANSACTIONS)
