"""Parse archived branch workbooks into typed rows for rebuilds and investigations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import parse_date
from nightledger.functions.text import array_item_or_null
from nightledger.schemas import ARCHIVED_WORKBOOKS, Table
from nightledger.site import create_scratch_warehouse
from nightledger.sources.bank import read_export
from nightledger.sources.feeds import (
    BACKUP_SUFFIX,
    BLACKLIST_FEED,
    TERMINAL_FEED,
    Feed,
    terminal_columns,
)
from nightledger.sources.workbooks import cell_number, serial_to_date, decode_sheet_rows
from nightledger.storage.warehouse import Warehouse


def scan_archive(
    warehouse: Warehouse, workbooks: DataFrame, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    """Decode a feed's dated backups once and commit the results to the warehouse.

    Returns the data rows with at least one non-null feed column, and the rejected files that are
    unreadable or missing the feed's sheet.
    """
    files = (
        workbooks.filter(feed.owns_file(BACKUP_SUFFIX))
        .withColumn("file_date", feed.file_date())
        .dropna(subset="file_date")
    )
    # Spark sizes input splits for scanning, but decoding costs far more per byte.
    parallelism = warehouse.spark.sparkContext.defaultParallelism
    if len(workbooks.inputFiles()) < parallelism:
        files = files.repartition(parallelism, "file_name")
    decoded_table = Table(
        f"decoded_{feed.name}",
        "file_name string, file_date date, row_no bigint, cells array<string>, "
        "is_number array<boolean>, problem string",
    )
    rejects_table = Table(
        f"rejected_{feed.name}", "file_name string, feed string, problem string"
    )
    with warehouse.change() as draft:
        decoded = draft.replace(decoded_table, decode_sheet_rows(files, feed.name))
        decode_errors = decoded.filter("problem IS NOT NULL").withColumn(
            "feed", F.lit(feed.name)
        )
        rejects = draft.replace(rejects_table, decode_errors)
    first_value = F.coalesce(
        *(array_item_or_null("cells", index) for index in range(len(feed.header)))
    )
    return decoded.filter((F.col("row_no") > 1) & first_value.isNotNull()), rejects


def _scan(
    spark: SparkSession, location: str, feed: Feed
) -> tuple[DataFrame, DataFrame]:
    workbooks = read_export(spark, location, ARCHIVED_WORKBOOKS)
    return scan_archive(create_scratch_warehouse(spark), workbooks, feed)


def terminal_workbooks_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows of all archived terminal workbooks, with dates parsed from the file names."""
    rows, _ = _scan(spark, location, TERMINAL_FEED)
    return rows.select("file_name", "row_no", *terminal_columns())


def blacklist_workbooks_scan(spark: SparkSession, location: str) -> DataFrame:
    """Return all archived blacklist entries, flagging those whose date matches the file date."""
    rows, _ = _scan(spark, location, BLACKLIST_FEED)
    entry_dt = F.coalesce(
        serial_to_date(cell_number(0)), parse_date(array_item_or_null("cells", 0))
    )
    return rows.select(
        "file_name",
        "row_no",
        entry_dt.alias("entry_dt"),
        array_item_or_null("cells", 1).alias("passport_num"),
        entry_dt.eqNullSafe(F.col("file_date")).alias("is_file_day"),
    )


def workbook_rejects(spark: SparkSession, location: str) -> DataFrame:
    """List archived workbooks unusable for a rebuild, with reasons, so the branch can resend them."""
    _, terminal_rejects = _scan(spark, location, TERMINAL_FEED)
    _, blacklist_rejects = _scan(spark, location, BLACKLIST_FEED)
    return terminal_rejects.union(blacklist_rejects)
