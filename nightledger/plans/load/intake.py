"""Exactly-once ingestion of delivered files.

A file is considered processed once it is recorded in a ledger, which is published atomically with
the file's rows. Files are archived after publishing, so a failure at any point neither loses a
file nor loads it twice: the next run archives any processed files still in the drop folder.

Real files are identified by name and content. New content under a known name is loaded, while
duplicate content is only archived.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import timestamp_literal
from nightledger.operators.skew import lookup_join
from nightledger.schemas import DROP_ROWS, Table
from nightledger.site import JobContext, create_dry_run_context
from nightledger.sources.feeds import (
    BACKUP_SUFFIX,
    build_file_inventory,
    is_from_real_files,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Release


def ledger_table(name: str) -> Table:
    """Define a ledger of processed files. ``sweep`` is the ingestion batch number."""
    return Table(
        name,
        "file_name string, feed string, file_date date, n_rows bigint, arrived_at timestamp_ntz, "
        "sweep int, file_size bigint, content_hash bigint, is_repeat boolean",
    )


LOAD_LEDGER = ledger_table("load_ledger")
LANDING_LEDGER = ledger_table("landing_ledger")
LANDED_ROWS = Table("landed_rows", DROP_ROWS.ddl)
REJECTED_FILES = Table(
    "rejected_files",
    "file_name string, feed string, arrived_at timestamp_ntz, problem string",
)


class RejectedFilesError(UserWarning):
    """Warns that some feed files were rejected and remain in the drop folder. Others still load."""


def find_pending_files(
    release: Release,
    rows: DataFrame,
    ledger: Table = LOAD_LEDGER,
    files: DataFrame | None = None,
) -> DataFrame:
    """Return the inventory of loadable files not yet in the ledger, with an ``is_repeat`` flag.

    ``files`` is an optional precomputed file inventory of ``rows``.
    """
    files = build_file_inventory(rows) if files is None else files
    entry = F.struct(F.zeroifnull("content_hash").alias("hash"), "arrived_at")
    processed = (
        release.read(ledger)
        .groupBy("file_name")
        .agg(F.collect_list(entry).alias("entries"))
    )
    same_content = "entry.hash = content_hash"
    same_delivery = "entry.arrived_at = arrived_at AND entry.hash IN (content_hash, 0)"
    return (
        files.filter("loadable")
        .join(processed, "file_name", "left")
        .filter(
            f"exists(entries, entry -> file_size IS NULL OR {same_delivery}) IS NOT TRUE"
        )
        .withColumn(
            "is_repeat", F.expr(f"exists(entries, entry -> {same_content}) IS TRUE")
        )
        .drop("entries")
    )


def record_rejected_files(
    draft: Draft, rows: DataFrame, files: DataFrame | None = None
) -> None:
    """Record real feed files rejected as ``unreadable``, ``no_date`` or ``no_sheet``.

    ``files`` is an optional precomputed file inventory of ``rows``.
    """
    if is_from_real_files(rows):
        files = build_file_inventory(rows) if files is None else files
        fallback_reason = F.when(F.isnull("file_date"), "no_date").otherwise("no_sheet")
        rejected = files.filter("feed IS NOT NULL AND NOT loadable")
        rejected = rejected.withColumn(
            "problem", F.coalesce("problem", fallback_reason)
        )
        if n_files := draft.replace(REJECTED_FILES, rejected).count():
            message = (
                f"{n_files} files cannot be loaded; see the table {REJECTED_FILES.name}"
            )
            warnings.warn(message, RejectedFilesError, stacklevel=2)


def claim_pending_files(
    draft: Draft,
    rows: DataFrame,
    wanted: Column | None = None,
    ledger: Table = LOAD_LEDGER,
    files: DataFrame | None = None,
) -> DataFrame:
    """Record pending files in the draft's ledger and return their rows, skipping duplicate files.

    ``wanted`` is an optional filter on the file inventory. ``files`` is an optional precomputed
    file inventory of ``rows``.
    """
    batch_id = draft.notes[ledger.name] = draft.notes.get(ledger.name, 0) + 1
    pending = find_pending_files(draft, rows, ledger, files).withColumn(
        "sweep", F.lit(batch_id)
    )
    claimed = draft.append(
        ledger, pending if wanted is None else pending.filter(wanted)
    )
    new_files = claimed.filter("NOT is_repeat").select("file_name")
    return lookup_join(rows, new_files, "file_name", "left_semi")


@contextmanager
def consuming(
    site: JobContext, wanted: Column | None = None, ledger: Table = LOAD_LEDGER
) -> Iterator[tuple[Draft, DataFrame]]:
    """Yield a draft and the rows of its claimed files. On success, publish and then archive."""
    with site.warehouse.change() as draft:
        drop_rows = site.drop.rows()
        # Only real files can be rejected, so only their inventory is needed twice.
        files = (
            materialize(build_file_inventory(drop_rows))
            if is_from_real_files(drop_rows)
            else None
        )
        record_rejected_files(draft, drop_rows, files)
        yield draft, claim_pending_files(draft, drop_rows, wanted, ledger, files)
    site.drop.archive(draft.read(ledger))


def sweep_drop(site: JobContext, until: datetime | None = None) -> None:
    """Move raw rows from the drop folder into ``landed_rows`` for a ``DropTable`` to read.

    Ingests the loadable files that arrived by ``until``, or all of them if it is ``None``.
    """
    arrival_filter = (
        None if until is None else F.col("arrived_at") <= timestamp_literal(until)
    )
    with consuming(site, arrival_filter, LANDING_LEDGER) as (draft, rows):
        draft.append(LANDED_ROWS, rows)


def drop_archive(
    spark: SparkSession,
    location: str,
    cutoff_times: Sequence[datetime | None] = (datetime(2024, 3, 1, 0, 13), None, None),
) -> DataFrame:
    """Ingest one batch per cutoff time and return each file's batch number and final location."""
    site = create_dry_run_context(spark, location)
    for until in cutoff_times:
        sweep_drop(site, until)
    ledger = site.warehouse.read(LANDING_LEDGER).select("file_name", "sweep")
    archive_path = F.concat(F.lit("archive/"), "file_name", F.lit(BACKUP_SUFFIX))
    file_path = F.when(F.isnull("sweep"), F.col("file_name")).otherwise(archive_path)
    return (
        build_file_inventory(site.drop.rows())
        .join(ledger, "file_name", "left")
        .select("file_name", "sweep", file_path.alias("location"), "n_rows")
    )
