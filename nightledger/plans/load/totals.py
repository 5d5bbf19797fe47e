"""Daily payment totals per terminal, updated incrementally from files to avoid a full fact scan.

Once the table exists, every job that modifies the facts updates it in the same release.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day
from nightledger.functions.payments import is_successful_payment
from nightledger.plans.load.intake import LOAD_LEDGER, claim_pending_files, ledger_table
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.site import JobContext, create_dry_run_context
from nightledger.sources.feeds import (
    TRANSACTION_FEED,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import merge_increments
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft

DAILY_TOTALS = Table(
    "daily_totals",
    "trans_day date, terminal string, n_payments bigint, amt_total decimal(28,2), n_new bigint",
    day_of="trans_day",
)
TOTALS_LEDGER = ledger_table("totals_ledger")
_KEYS = ("trans_day", "terminal")


def _build_increments(
    transactions: DataFrame, sign: int, from_files: bool = False
) -> DataFrame:
    return transactions.filter(is_successful_payment()).select(
        day("trans_date").alias("trans_day"),
        "terminal",
        F.lit(sign).alias("n_payments"),
        (F.zeroifnull("amt") * sign).alias("amt_total"),
        F.lit(int(from_files)).alias("n_new"),
    )


def _add_to_totals(draft: Draft, transactions: DataFrame, from_files: bool) -> None:
    merge_increments(
        draft, DAILY_TOTALS, _build_increments(transactions, 1, from_files), _KEYS
    )


def restate_totals(draft: Draft, before: DataFrame, after: DataFrame) -> None:
    """Subtract the ``before`` transactions and add the ``after`` ones, if the totals exist."""

    def normalize_totals(totals: DataFrame) -> DataFrame:
        return totals.filter("n_payments > 0").withColumn(
            "n_new", F.least("n_new", "n_payments")
        )

    if draft.has(DAILY_TOTALS):
        increments = _build_increments(before, -1).union(_build_increments(after, 1))
        net_increments = increments.groupBy(*_KEYS).sum().toDF(*DAILY_TOTALS.columns)
        changes = materialize(
            net_increments.filter("n_payments != 0 OR amt_total != 0")
        )
        merge_increments(draft, DAILY_TOTALS, changes, _KEYS, normalize_totals)


def add_files_to_totals(draft: Draft, rows: DataFrame) -> None:
    """Add files not yet included in the totals. Only the affected dates are rewritten."""
    new_rows = claim_pending_files(
        draft, rows, TRANSACTION_FEED.owns_file(), TOTALS_LEDGER
    )
    _add_to_totals(
        draft, select_well_formed(transaction_lines(new_rows)), from_files=True
    )


def refresh_totals(site: JobContext) -> None:
    """Update the totals from the drop folder, initializing them from the facts on the first run.

    Files are left in place for the next load, which also adds any that arrived after the last
    refresh to the totals.
    """
    with site.warehouse.change() as draft:
        if not draft.has(DAILY_TOTALS):
            _add_to_totals(draft, draft.read(TRANSACTIONS), from_files=False)
            draft.copy(LOAD_LEDGER, TOTALS_LEDGER)
        add_files_to_totals(draft, site.drop.rows())


def daily_totals_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Total stored and pending payments by day and terminal; ``n_new`` counts those from files."""
    site = create_dry_run_context(spark, location)
    refresh_totals(site)
    return site.warehouse.read(DAILY_TOTALS)
