"""Load files from a real drop folder and report each file's status, row counts and location."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import parse_date
from nightledger.functions.payments import sum_amounts
from nightledger.functions.text import array_item_or_null
from nightledger.operators.marks import read_watermarks
from nightledger.plans.load.blacklist import append_blacklist
from nightledger.plans.load.dimensions import (
    deduplicate_staged_terminals,
    merge_terminals,
)
from nightledger.plans.load.intake import LOAD_LEDGER, REJECTED_FILES, consuming
from nightledger.plans.load.staging import STAGED_TERMINALS, move_marks
from nightledger.plans.load.transactions import STAGED_LINES, load_transactions
from nightledger.schemas import WATERMARKS, TERMINALS
from nightledger.session import run_concurrently
from nightledger.site import JobContext
from nightledger.sources.feeds import (
    BACKUP_SUFFIX,
    BLACKLIST_FEED,
    TRANSACTION_FEED,
    feed_name,
)
from nightledger.storage.scratch import materialize, scratch_path
from nightledger.storage.warehouse import Release


def _read_latest_ledger_entries(release: Release) -> DataFrame:
    return release.read(LOAD_LEDGER).filter(
        F.col("sweep") == release.notes[LOAD_LEDGER.name]
    )


def load_transactions_with_receipt(site: JobContext) -> DataFrame:
    """Load the pending transaction files and return a load summary per file.

    ``status`` is ``loaded``, or ``repeat`` if the same name and content were delivered before.
    ``n_backups`` is the number of distinct archived versions of that file name.
    """
    load_transactions(site)
    release = site.warehouse.current()
    is_valid = F.isnull("reason")
    metrics = {
        "n_appended": F.count_if(is_valid),
        "n_rejected": F.count_if(~is_valid),
        "amt_total": sum_amounts(F.when(is_valid, F.col("amt"))),
    }
    aggs = (metric.alias(name) for name, metric in metrics.items())
    files = _read_latest_ledger_entries(release)
    return (
        files.join(
            release.read(STAGED_LINES).groupBy("file_name").agg(*aggs),
            "file_name",
            "left",
        )
        .join(
            site.drop.distinct_backups(files).groupBy("file_name").count(),
            "file_name",
            "left",
        )
        .select(
            "file_name",
            F.when(F.col("is_repeat"), "repeat").otherwise("loaded").alias("status"),
            *(F.zeroifnull(name).alias(name) for name in metrics),
            F.zeroifnull("count").alias("n_backups"),
        )
    )


def load_workbooks(site: JobContext) -> DataFrame:
    """Load the pending blacklist and terminal workbooks in one release and return their data rows.

    Blacklist rows include the date cell's ``first_time``, and ``is_entry`` flags those appended.
    """
    folder = scratch_path(site.warehouse.spark, "sheets")
    with consuming(site, ~TRANSACTION_FEED.owns_file()) as (draft, rows):
        merge_task = partial(
            merge_terminals,
            draft,
            rows,
            read_watermarks(draft.read(WATERMARKS))[TERMINALS],
        )
        matches_file_date = (
            parse_date(array_item_or_null("cells", 0)) == BLACKLIST_FEED.file_date()
        )
        is_entry = (BLACKLIST_FEED.owns_row() & matches_file_date).eqNullSafe(True)
        data_rows = rows.filter(
            (F.col("row_no") > 1) & (F.col("sheet_name") == feed_name())
        )
        materialize_task = partial(
            materialize, data_rows.withColumn("is_entry", is_entry), folder=folder
        )
        append_task = partial(append_blacklist, draft, rows)
        staged, materialized, _ = run_concurrently(
            draft.spark, [merge_task, materialize_task, append_task]
        )
        move_marks(draft, {TERMINALS: staged})
    return materialized


def load_workbooks_with_receipt(site: JobContext) -> DataFrame:
    """Load the pending workbooks and return each file's read and stored counts and ``location``.

    ``status`` is ``loaded``, or the rejection reason for a file left in the drop folder.
    """
    rows = load_workbooks(site)
    release = site.warehouse.current()
    latest = deduplicate_staged_terminals(release.read(STAGED_TERMINALS))
    row_struct = F.struct(*TERMINALS.table.columns).alias("row")
    published = release.read(TERMINALS.table).select(row_struct).distinct()
    stored_terminals = latest.select("file_name", row_struct).join(
        published, "row", "left_semi"
    )
    counts = (
        rows.select(
            "file_name", F.lit(1).alias("read"), F.col("is_entry").alias("stored")
        )
        .union(stored_terminals.select("file_name", F.lit(0), F.lit(True)))
        .groupBy("file_name")
        .agg(F.sum("read").alias("n_read"), F.count_if("stored").alias("n_stored"))
    )
    archive_path = F.concat(F.lit("archive/"), "file_name", F.lit(BACKUP_SUFFIX)).alias(
        "location"
    )
    rejected = release.read(REJECTED_FILES).filter(~TRANSACTION_FEED.owns_file())
    return (
        _read_latest_ledger_entries(release)
        .select("file_name", "feed", F.lit("loaded").alias("status"), archive_path)
        .union(rejected.select("file_name", "feed", "problem", "file_name"))
        .join(counts, "file_name", "left")
        .fillna(0)
        .select("file_name", "feed", "status", "n_read", "n_stored", "location")
    )
