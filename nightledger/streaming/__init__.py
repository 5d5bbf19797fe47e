"""Structured Streaming jobs that process data between the nightly runs; see ``runner``."""

from nightledger.streaming.alerts import stream_blacklist_matches, stream_fraud_alerts
from nightledger.streaming.clients import stream_clients_upsert
from nightledger.streaming.ingest import (
    stream_blacklist_ingest,
    stream_terminals_upsert,
    stream_transactions_dedup,
    stream_transactions_ingest,
)
from nightledger.streaming.monitors import stream_decline_bursts, stream_terminal_hourly

__all__ = [
    "stream_blacklist_ingest",
    "stream_blacklist_matches",
    "stream_clients_upsert",
    "stream_decline_bursts",
    "stream_fraud_alerts",
    "stream_terminal_hourly",
    "stream_terminals_upsert",
    "stream_transactions_dedup",
    "stream_transactions_ingest",
]
