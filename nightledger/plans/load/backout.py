"""Back out incorrectly loaded transaction files from the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.skew import lookup_join
from nightledger.plans.load.intake import LOAD_LEDGER
from nightledger.plans.load.repairs import REPAIRED_LINES
from nightledger.plans.load.totals import restate_totals
from nightledger.plans.load.transactions import QUARANTINE, load_transactions
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.site import JobContext, create_dry_run_context
from nightledger.sources.drop import (
    FILE_VERSION_KEY,
    FILE_VERSION_DDL,
    select_version_rows,
    get_file_versions,
)
from nightledger.sources.feeds import (
    TRANSACTION_FEED,
    check_headers,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import collect_distinct_days
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft

BACKED_OUT_FILES = Table("backed_out_files", FILE_VERSION_DDL)


def _subtract_transactions(draft: Draft, transactions: DataFrame) -> None:
    """Remove ``transactions``, rewriting only their days and comparing only rows with matching IDs."""
    days = collect_distinct_days(transactions, "trans_date")
    ids = transactions.select("trans_id").distinct()
    existing_rows = draft.read(TRANSACTIONS, days)
    matched_rows = lookup_join(existing_rows, ids, "trans_id", "left_semi")
    unmatched_rows = lookup_join(existing_rows, ids, "trans_id", "left_anti")
    draft.replace_days(
        TRANSACTIONS, unmatched_rows.union(matched_rows.exceptAll(transactions)), days
    )
    restate_totals(draft, existing_rows, draft.read(TRANSACTIONS, days))


def back_out_files(context: JobContext, files: DataFrame) -> None:
    """Remove the transactions loaded from the named files from the fact table.

    Each loaded line, whether reread from the archive or repaired later, removes one identical row,
    so duplicates from other sources are preserved. The files' quarantined lines are also deleted.
    Files that were already backed out or never loaded are skipped.
    """
    context.drop.archive(context.warehouse.read(LOAD_LEDGER))
    with context.warehouse.change() as draft:
        backups = context.drop.archived(files.filter(TRANSACTION_FEED.owns_file()))
        loaded_versions = get_file_versions(backups).join(
            draft.read(LOAD_LEDGER), FILE_VERSION_KEY, "left_semi"
        )
        backout_versions = draft.append(
            BACKED_OUT_FILES,
            loaded_versions.join(
                draft.read(BACKED_OUT_FILES), FILE_VERSION_KEY, "left_anti"
            ),
        )
        file_names = backout_versions.select("file_name")
        valid_lines = select_well_formed(
            transaction_lines(select_version_rows(backups, backout_versions))
        )
        repaired_lines = lookup_join(
            draft.read(REPAIRED_LINES), file_names, "file_name", "left_semi"
        )
        rows_to_remove = TRANSACTIONS.conform(valid_lines).union(
            TRANSACTIONS.conform(repaired_lines)
        )
        _subtract_transactions(draft, materialize(rows_to_remove))
        for table in filter(draft.has, (QUARANTINE, REPAIRED_LINES)):
            draft.replace(
                table,
                lookup_join(draft.read(table), file_names, "file_name", "left_anti"),
            )


def transactions_backout(spark: SparkSession, location: str) -> DataFrame:
    """Load all pending files, back out the invalid ones, and return the fact table.

    A file is invalid if its name has no date or its header doesn't exactly match the expected one.
    """
    context = create_dry_run_context(spark, location)
    load_transactions(context)
    is_invalid = TRANSACTION_FEED.file_date().isNull() | (F.col("status") != "ok")
    back_out_files(
        context, materialize(check_headers(context.drop.rows()).filter(is_invalid))
    )
    return context.warehouse.read(TRANSACTIONS)
