"""Registry of all queries, batch jobs and streaming jobs, keyed by name."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightledger import streaming
from nightledger.plans import analytics, audit, fraud, load, models
from nightledger.plans.analytics import enrichment, screening, turnover
from nightledger.plans.audit import merges
from nightledger.plans.load import (
    blacklist,
    dimensions,
    history,
    intake,
    repairs,
    staging,
    totals,
    transactions,
)
from nightledger.plans.models import anomalies, decline, segments
from nightledger.schemas import BANK_DIMENSIONS
from nightledger.site import JobContext
from nightledger.storage.warehouse import Release
from nightledger.streaming import alerts, ingest, monitors
from nightledger.streaming.runner import StreamJob, adapt_to_drop_rows

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: getattr(package, name)
    for package in (load, fraud, audit, analytics, models, streaming)
    for name in package.__all__
}


def _run_per_bank_dimension(
    job: Callable[..., object], ctx: JobContext, *args: object
) -> None:
    for dimension in BANK_DIMENSIONS:
        job(ctx.warehouse, ctx.bank, dimension, *args)


JOBS: dict[str, Callable[[JobContext], object]] = {
    "land-files": intake.sweep_drop,
    "load-transactions": transactions.load_transactions,
    "upsert-transactions": transactions.upsert_transactions,
    "repair-quarantine": lambda ctx: repairs.repair_quarantine(ctx.warehouse),
    "load-blacklist": blacklist.load_blacklist,
    "recover-blacklist": blacklist.recover_entries,
    "load-terminals": dimensions.cycle_terminals,
    "extract-bank": lambda ctx: staging.extract_sources(ctx.warehouse, ctx.bank),
    "load-bank": lambda ctx: _run_per_bank_dimension(dimensions.cycle_source, ctx),
    "resync-bank": lambda ctx: _run_per_bank_dimension(dimensions.resync, ctx),
    "audit-trail": lambda ctx: _run_per_bank_dimension(
        merges.record_field_changes, ctx
    ),
    "history": lambda ctx: _run_per_bank_dimension(
        history.record_history, ctx, datetime.now()
    ),
    "daily-totals": totals.refresh_totals,
    "wide-table": lambda ctx: enrichment.publish_wide_table(ctx.warehouse),
    "card-sketches": lambda ctx: turnover.sketch_active_cards(ctx.warehouse),
    "blacklist-digest": lambda ctx: screening.publish_bloom_filter(ctx.warehouse),
    "decline-model": lambda ctx: decline.train_and_score(ctx.warehouse),
    "card-segments": lambda ctx: segments.segment_cards(ctx.warehouse),
    "payment-anomalies": lambda ctx: anomalies.rank_payments(ctx.warehouse),
}

# Streaming jobs over drop folder rows. Each is built from the release that is current at startup.
STREAMS: dict[str, Callable[[Release], StreamJob]] = {
    "transactions": lambda _: ingest.INGEST_TRANSACTIONS,
    "distinct-transactions": lambda _: adapt_to_drop_rows(ingest.DEDUPLICATE),
    "blacklist": lambda _: ingest.INGEST_BLACKLIST,
    "terminals": lambda _: ingest.UPSERT_TERMINALS,
    "terminal-hours": lambda _: adapt_to_drop_rows(monitors.COUNT_TERMINAL_HOURS),
    "decline-bursts": lambda _: adapt_to_drop_rows(monitors.TRACK_BURSTS),
    "fraud-alerts": alerts.raise_alerts,
}
