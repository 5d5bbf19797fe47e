"""Jobs that load files and source changes into the warehouse and maintain its tables."""

from nightledger.plans.load.archive_scans import (
    blacklist_workbooks_scan,
    terminal_workbooks_scan,
    workbook_rejects,
)
from nightledger.plans.load.backout import transactions_backout
from nightledger.plans.load.blacklist import blacklist_catch_up, blacklist_load
from nightledger.plans.load.dimensions import (
    accounts_cycle,
    cards_cycle,
    clients_cycle,
    clients_full_resync,
    terminals_cycle,
)
from nightledger.plans.load.history import (
    clients_history,
    terminals_history,
    terminals_snapshot_diff,
    transactions_terminal_asof,
)
from nightledger.plans.load.intake import drop_archive
from nightledger.plans.load.nightly import (
    daily_backfill,
    daily_run,
    daily_run_restart,
    daily_run_strict,
    fraud_mart_delta,
    initial_load,
)
from nightledger.plans.load.repairs import transactions_repair
from nightledger.plans.load.totals import daily_totals_refresh
from nightledger.plans.load.transactions import (
    fact_compaction,
    transactions_load,
    transactions_quarantine,
    transactions_upsert,
)

__all__ = [
    "accounts_cycle",
    "blacklist_catch_up",
    "blacklist_load",
    "blacklist_workbooks_scan",
    "cards_cycle",
    "clients_cycle",
    "clients_full_resync",
    "clients_history",
    "daily_backfill",
    "daily_run",
    "daily_run_restart",
    "daily_run_strict",
    "daily_totals_refresh",
    "drop_archive",
    "fact_compaction",
    "fraud_mart_delta",
    "initial_load",
    "terminal_workbooks_scan",
    "terminals_cycle",
    "terminals_history",
    "terminals_snapshot_diff",
    "transactions_backout",
    "transactions_load",
    "transactions_quarantine",
    "transactions_repair",
    "transactions_terminal_asof",
    "transactions_upsert",
    "workbook_rejects",
]
