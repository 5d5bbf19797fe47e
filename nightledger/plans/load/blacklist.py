"""Load the passport blacklist from cumulative daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.plans.load.intake import consuming
from nightledger.schemas import BLACKLIST, Table
from nightledger.site import JobContext, create_dry_run_context
from nightledger.sources.feeds import BLACKLIST_FEED, blacklist_rows
from nightledger.storage.warehouse import Draft

STAGED_BLACKLIST = Table("stg_blacklist", BLACKLIST.ddl)
RECOVERED_ENTRIES = Table(
    "recovered_entries", f"{BLACKLIST.ddl}, first_file_date date, missed boolean"
)


def append_blacklist(draft: Draft, rows: DataFrame) -> None:
    """Append only entries whose date matches the file date, since the files are cumulative."""
    draft.append(
        BLACKLIST, blacklist_rows(rows).filter("entry_dt = file_date"), STAGED_BLACKLIST
    )


def load_blacklist(site: JobContext) -> None:
    with consuming(site, BLACKLIST_FEED.owns_file()) as (draft, rows):
        append_blacklist(draft, rows)


def recover_entries(site: JobContext) -> DataFrame:
    """Append and return entries found in delivered files but missing from the warehouse.

    ``missed`` flags entries absent from the files for their entry date. The nightly load never
    picks these up.
    """
    with site.warehouse.change() as draft:
        missing_entries = (
            blacklist_rows(site.drop.rows())
            .filter("passport_num IS NOT NULL AND entry_dt <= file_date")
            .groupBy(*BLACKLIST.columns)
            .agg(F.min("file_date").alias("first_file_date"))
            .join(draft.read(BLACKLIST).distinct(), BLACKLIST.columns, "left_anti")
            .withColumn("missed", F.col("first_file_date") > F.col("entry_dt"))
        )
        recovered = draft.replace(RECOVERED_ENTRIES, missing_entries)
        draft.append(BLACKLIST, recovered)
    return recovered


def blacklist_load(spark: SparkSession, location: str) -> DataFrame:
    """Return the blacklist after appending each pending file's entries for its file date."""
    site = create_dry_run_context(spark, location)
    load_blacklist(site)
    return site.warehouse.read(BLACKLIST)


def blacklist_catch_up(spark: SparkSession, location: str) -> DataFrame:
    """Return the blacklist entries recovered after a missed file or a backdated entry."""
    return recover_entries(create_dry_run_context(spark, location))
