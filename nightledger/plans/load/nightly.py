"""Nightly pipeline: load all inputs, report fraud, publish atomically, then archive the files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import date_literal
from nightledger.operators.marks import SOURCE_SYSTEM, read_watermarks
from nightledger.plans.fraud.mart import MART_CHANGES, append_findings, refresh_findings
from nightledger.plans.fraud.rules import IncrementalFindings, findings
from nightledger.plans.load.blacklist import append_blacklist
from nightledger.plans.load.dimensions import merge_source, merge_terminals
from nightledger.plans.load.intake import (
    LOAD_LEDGER,
    claim_pending_files,
    record_rejected_files,
    find_pending_files,
)
from nightledger.plans.load.staging import move_marks
from nightledger.plans.load.transactions import (
    STAGED_LINES,
    append_transactions,
    stage_lines,
)
from nightledger.schemas import (
    BANK_DIMENSIONS,
    BLACKLIST,
    DIMENSIONS,
    FRAUD_MART,
    WATERMARKS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
    Table,
)
from nightledger.session import create_small_df, run_concurrently
from nightledger.site import (
    JobContext,
    create_scratch_warehouse,
    create_dry_run_context,
)
from nightledger.sources.bank import Bank
from nightledger.sources.drop import filter_by_file_date
from nightledger.sources.feeds import (
    blacklist_rows,
    build_file_inventory,
    select_malformed,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import collect_distinct_days
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import (
    Draft,
    PublishConflictError,
    Release,
    Warehouse,
)

CONTENT_TABLES = (
    TRANSACTIONS,
    BLACKLIST,
    *(dim.table for dim in DIMENSIONS),
    FRAUD_MART,
)
BACKFILL_LOG = Table(
    "backfill_log",
    "file_date date, n_transactions bigint, n_blacklist bigint, n_terminals bigint, "
    "terminals_mark timestamp_ntz, n_findings bigint, n_mart bigint",
)
# Tables for which a backfill carries state forward from one day to the next.
_CARRIED_FORWARD_TABLES = tuple(
    table.name for table in CONTENT_TABLES if table != TERMINALS.table
)
# Release metadata flag, set when a run publishes and cleared once its files are archived.
_UNFINISHED_RUN_KEY = "nightly_unfinished"

Report = Callable[[Draft], DataFrame]


class MalformedInputError(ValueError):
    """Raised when a strict run finds malformed transaction lines. Nothing is published."""

    def __init__(self, bad_lines: int):
        super().__init__(
            f"{bad_lines} malformed transaction lines; nothing was published"
        )
        self.bad_lines = bad_lines


def create_warehouse(warehouse: Warehouse) -> None:
    """Publish empty tables and a null watermark per dimension, so the first run is a full load."""
    with warehouse.change() as draft:
        if draft.tables:
            raise FileExistsError(f"{warehouse.root} already holds a warehouse")
        run_concurrently(
            draft.spark, (partial(draft.create, table) for table in CONTENT_TABLES)
        )
        initial_watermarks = [
            (SOURCE_SYSTEM, dimension.name, None) for dimension in DIMENSIONS
        ]
        draft.replace(
            WATERMARKS, create_small_df(draft.spark, initial_watermarks, WATERMARKS.ddl)
        )


def report_loaded_days(draft: Draft) -> DataFrame:
    """Recompute fraud findings only for the transaction dates in the current load.

    Cost scales with the size of the load rather than the full history. The trade-off is that new
    blacklist entries and client changes are not applied retroactively to other dates.
    """
    days = collect_distinct_days(
        select_well_formed(draft.read(STAGED_LINES)), "trans_date"
    )
    draft.replace_days(FRAUD_MART, findings(draft, days), days)
    return draft.read(FRAUD_MART, days)


def _append_facts(
    draft: Draft, offered: DataFrame, files: DataFrame | None, strict: bool
) -> DataFrame:
    """Claim the pending files, append their facts and return their rows."""
    rows = claim_pending_files(draft, offered, files=files)
    if strict and (bad_lines := select_malformed(stage_lines(draft, rows)).count()):
        raise MalformedInputError(bad_lines)
    append_task = partial(append_transactions, draft, rows, is_staged=strict)
    run_concurrently(draft.spark, [append_task, partial(append_blacklist, draft, rows)])
    return rows


def _write_nightly_load(
    draft: Draft,
    offered: DataFrame,
    bank: Bank | None,
    report: Report,
    strict: bool = False,
    files: DataFrame | None = None,
) -> DataFrame:
    """Write one run's facts, dimensions, watermarks and report, and return the report's result.

    If ``bank`` is ``None``, only the files are loaded. Tables load concurrently. No fraud rule
    reads the terminals or watermarks, so they are written in parallel with the report. See
    ``claim_pending_files`` for ``files``.
    """
    if not draft.has(WATERMARKS):
        raise LookupError(
            "the warehouse has no marks: create it, or adopt existing tables, first"
        )
    draft.notes[_UNFINISHED_RUN_KEY] = 1
    watermarks = read_watermarks(draft.read(WATERMARKS))
    bank_dims = BANK_DIMENSIONS if bank else ()
    merge_tasks = (
        partial(merge_source, draft, bank, dim, watermarks[dim]) for dim in bank_dims
    )
    append_task = partial(_append_facts, draft, offered, files, strict)
    rows, *merge_results = run_concurrently(draft.spark, [append_task, *merge_tasks])
    staged = dict(zip(bank_dims, merge_results))

    def finalize_dimensions() -> None:
        move_marks(
            draft,
            staged | {TERMINALS: merge_terminals(draft, rows, watermarks[TERMINALS])},
        )

    return run_concurrently(draft.spark, [partial(report, draft), finalize_dimensions])[
        0
    ]


def _archive_published_run(site: JobContext, file_date: date | None = None) -> bool:
    """Archive the files of a published but unfinished run. Return whether there was such a run."""
    release = site.warehouse.current()
    if not release.notes.get(_UNFINISHED_RUN_KEY):
        return False
    site.drop.archive(release.read(LOAD_LEDGER), file_date)
    site.warehouse.note(_UNFINISHED_RUN_KEY, 0)
    return True


def run_nightly(
    site: JobContext, strict: bool = False, report: Report = append_findings
) -> None:
    """Load pending files and the bank's changes, then run the report on the updated warehouse.

    Malformed lines are quarantined, or raise ``MalformedInputError`` if ``strict`` is set.
    ``report`` can be ``append_findings``, which re-appends the findings for the full history,
    ``refresh_findings``, which keeps a single copy of them, or ``report_loaded_days``. Unloadable
    files stay in the drop folder and are recorded in ``rejected_files``, with a warning.

    Safe to rerun after a failure. If the failed run had already published and no new files have
    arrived, the rerun only completes archiving, so the findings are not appended twice.
    """
    if (
        _archive_published_run(site)
        and find_pending_files(site.warehouse.current(), site.drop.rows()).isEmpty()
    ):
        return
    with site.warehouse.change() as draft:
        record_rejected_files(draft, drop_rows := site.drop.rows())
        _write_nightly_load(draft, drop_rows, site.bank, report, strict)
    _archive_published_run(site)


def _row_count(release: Release, table: Table) -> Column:
    return release.read(table).agg(F.count("*")).scalar()


def _get_watermark(release: Release, dimension: Dimension) -> Column:
    condition = (F.col("table_db") == SOURCE_SYSTEM) & (
        F.col("table_name") == dimension.name
    )
    return release.read(WATERMARKS).filter(condition).select("last_update_dt").scalar()


def _build_log_entry(
    release: Release, business_day: date, counts: dict[str, int]
) -> DataFrame:
    return release.spark.range(1).select(
        date_literal(business_day).alias("file_date"),
        _row_count(release, BLACKLIST).alias("n_blacklist"),
        _row_count(release, TERMINALS.table).alias("n_terminals"),
        _get_watermark(release, TERMINALS).alias("terminals_mark"),
        *(F.lit(count).alias(name) for name, count in counts.items()),
    )


def run_backfill(site: JobContext) -> None:
    """Backfill missed runs, publishing one run per pending file date, oldest first.

    Undated transaction files are loaded in the last run. The bank's tables hold only their current
    state, so the first run applies all their changes. An interrupted backfill resumes where it
    stopped, because files for published dates are no longer pending.

    Existing facts are scanned and counted once, regardless of the number of pending dates. The
    backfill therefore aborts if another job modifies the facts, the blacklist or the bank
    dimensions while it runs.
    """
    _archive_published_run(site)
    drop_rows, last_release = site.drop.rows(), site.warehouse.current()
    files = materialize(build_file_inventory(drop_rows))
    pending = find_pending_files(last_release, drop_rows, files=files).dropna(
        subset="file_date"
    )
    if not (days := sorted(collect_distinct_days(pending, "file_date"))):
        return
    transactions = select_well_formed(transaction_lines(drop_rows))
    incremental_findings = IncrementalFindings(
        last_release, transactions, blacklist_rows(drop_rows)
    )
    counts = {
        "n_transactions": last_release.read(TRANSACTIONS).count(),
        "n_mart": last_release.read(FRAUD_MART).count(),
    }

    def write_report(draft: Draft) -> DataFrame:
        added = select_well_formed(draft.read(STAGED_LINES))
        counts["n_transactions"] += added.count()
        return append_findings(
            draft, partial(incremental_findings.after_load, added=added)
        )

    for day in days:
        date_filter = None if day == days[-1] else day
        batch_rows = filter_by_file_date(drop_rows, date_filter)
        batch_files = filter_by_file_date(files, date_filter)
        bank = site.bank if day == days[0] else None
        with site.warehouse.change() as draft:
            if any(
                draft.tables.get(name) != last_release.tables.get(name)
                for name in _CARRIED_FORWARD_TABLES
            ):
                raise PublishConflictError(
                    "another job changed the warehouse during the backfill"
                )
            if bank:
                record_rejected_files(draft, drop_rows)
            counts["n_findings"] = _write_nightly_load(
                draft, batch_rows, bank, write_report, files=batch_files
            ).count()
            counts["n_mart"] += counts["n_findings"]
            draft.append(BACKFILL_LOG, _build_log_entry(draft, day, counts))
        last_release = draft
        _archive_published_run(site, date_filter)


def summarize_release(release: Release) -> DataFrame:
    """Return each content table's row count and, where applicable, watermark and total amount."""
    watermarks = {
        dimension.table: _get_watermark(release, dimension) for dimension in DIMENSIONS
    }

    def summarize_table(table: Table) -> DataFrame:
        amount = F.sum("amt") if table == TRANSACTIONS else F.lit(None)
        metrics = release.read(table).agg(
            F.count("*").alias("row_count"), amount.alias("amount")
        )
        return metrics.select(
            F.lit(table.name).alias("table_name"),
            "row_count",
            watermarks.get(table, F.lit(None))
            .cast("timestamp_ntz")
            .alias("last_update_dt"),
            F.col("amount").cast("decimal(28,2)").alias("amt_total"),
        )

    return reduce(DataFrame.union, map(summarize_table, CONTENT_TABLES))


def daily_run(spark: SparkSession, location: str) -> DataFrame:
    """Return the fraud mart published by a complete nightly run."""
    site = create_dry_run_context(spark, location)
    run_nightly(site)
    return site.warehouse.read(FRAUD_MART)


def daily_run_restart(spark: SparkSession, location: str) -> DataFrame:
    """Simulate a crash after the facts are written, then rerun and summarize the result.

    Orphaned directories are left in place, as after a real crash. The second run reopens the
    warehouse from its root path alone.
    """
    site = create_dry_run_context(spark, location)
    abandoned_draft = site.warehouse.draft()
    rows = claim_pending_files(abandoned_draft, site.drop.rows())
    append_transactions(abandoned_draft, rows)
    append_blacklist(abandoned_draft, rows)

    restart_context = replace(site, warehouse=Warehouse(spark, site.warehouse.root))
    run_nightly(restart_context)
    return summarize_release(restart_context.warehouse.current())


def daily_run_strict(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the warehouse after a strict run, with publish status and malformed line count."""
    site = create_dry_run_context(spark, location)
    bad_lines = 0
    try:
        run_nightly(site, strict=True)
    except MalformedInputError as error:
        bad_lines = error.bad_lines
    outcome = {
        "published": F.lit(bad_lines == 0),
        "bad_lines": F.lit(bad_lines).cast("bigint"),
    }
    return (
        summarize_release(site.warehouse.current())
        .drop("amt_total")
        .withColumns(outcome)
    )


def initial_load(spark: SparkSession, location: str) -> DataFrame:
    """Summarize a new warehouse after its initial load from the drop folder and the bank."""
    site = create_dry_run_context(spark, location, create_scratch_warehouse(spark))
    create_warehouse(site.warehouse)
    run_nightly(site)
    return summarize_release(site.warehouse.current()).drop("amt_total")


def daily_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the pending files and return the warehouse row counts after each run."""
    site = create_dry_run_context(spark, location)
    run_backfill(site)
    return site.warehouse.read(BACKFILL_LOG)


def fraud_mart_delta(spark: SparkSession, location: str) -> DataFrame:
    """Return the findings that the nightly load adds to or removes from the fraud mart."""
    site = create_dry_run_context(spark, location)
    with site.warehouse.change() as draft:
        if not draft.has(FRAUD_MART):
            append_findings(draft)
    run_nightly(site, report=refresh_findings)
    return site.warehouse.read(MART_CHANGES)
