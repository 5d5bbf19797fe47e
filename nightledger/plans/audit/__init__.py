"""Data quality checks on file deliveries, merges and stored data."""

from nightledger.plans.audit.deliveries import (
    drop_calendar,
    drop_discover,
    drop_header_check,
    file_control_totals,
)
from nightledger.plans.audit.hindsight import fraud_point_in_time, unlisted_terminal_use
from nightledger.plans.audit.integrity import (
    blacklist_delisted,
    orphan_references,
    source_profile,
    transactions_duplicates,
)
from nightledger.plans.audit.merges import (
    clients_change_feed,
    dimension_changes,
    dimension_drift_audit,
    dimension_merge_stats,
    vanished_keys,
)

__all__ = [
    "blacklist_delisted",
    "clients_change_feed",
    "dimension_changes",
    "dimension_drift_audit",
    "dimension_merge_stats",
    "drop_calendar",
    "drop_discover",
    "drop_header_check",
    "file_control_totals",
    "fraud_point_in_time",
    "orphan_references",
    "source_profile",
    "transactions_duplicates",
    "unlisted_terminal_use",
    "vanished_keys",
]
