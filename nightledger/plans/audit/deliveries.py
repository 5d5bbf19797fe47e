"""Checks on delivered files, for review before the nightly load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import day, next_run_time
from nightledger.functions.payments import sum_amounts
from nightledger.operators.ordering import running_total
from nightledger.operators.skew import lookup_join
from nightledger.schemas import TRANSACTIONS
from nightledger.site import drop_rows, open_tables
from nightledger.sources.feeds import (
    TRANSACTION_FEED,
    check_headers,
    build_file_inventory,
    transaction_lines,
)
from nightledger.storage.scratch import materialize, with_size_stats


def drop_discover(spark: SparkSession, location: str) -> DataFrame:
    """List each delivered file with its feed, date, row count and load order within the feed.

    Day-first file names don't sort chronologically, so files are ordered by the parsed date.
    """
    files = build_file_inventory(drop_rows(spark, location))
    queued = files.withColumn("queue", F.when(F.col("loadable"), F.col("feed")))
    order_by = [F.asc_nulls_last("file_date"), "file_name"]
    load_order = (
        F.when(F.col("loadable"), F.col("running")).cast("int").alias("load_order")
    )
    return running_total(queued, "queue", order_by, F.lit(1)).select(
        "file_name", "feed", "file_date", "n_rows", "loadable", load_order
    )


def drop_header_check(spark: SparkSession, location: str) -> DataFrame:
    """Classify each feed file's header as ok, reordered, different or missing.

    Columns are mapped by position, so a reordered file would silently load incorrect data.
    """
    return check_headers(drop_rows(spark, location))


def drop_calendar(spark: SparkSession, location: str) -> DataFrame:
    """Report whether files were on time, late or missing for each day in a feed's date range."""
    deliveries = (
        build_file_inventory(drop_rows(spark, location))
        .dropna(subset="file_date")
        .groupBy("feed", "file_date")
        .agg(F.count("*").alias("n_files"), F.max("arrived_at").alias("last_arrival"))
    )
    # Fill date gaps by exploding each delivery into one row per day until the feed's next delivery.
    next_delivery = F.lead("file_date").over(
        Window.partitionBy("feed").orderBy("file_date")
    )
    is_delivered = F.col("later") == 0
    status = (
        F.when(~is_delivered, "missing")
        .when(F.col("last_arrival") > next_run_time("file_date"), "late")
        .otherwise("on_time")
    )
    return (
        deliveries.withColumn(
            "gap", F.zeroifnull(F.datediff(next_delivery, "file_date") - 1)
        )
        .withColumn("later", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "feed",
            F.date_add("file_date", "later").alias("file_date"),
            F.when(is_delivered, F.col("n_files")).otherwise(0).alias("n_files"),
            F.when(is_delivered, F.col("last_arrival")).alias("last_arrival"),
            status.alias("status"),
        )
    )


def file_control_totals(spark: SparkSession, location: str) -> DataFrame:
    """Compute control totals for reconciling each transaction file.

    Covers line counts, total amount, time range, late-arriving rows and already loaded IDs.
    """
    raw_rows = drop_rows(spark, location)
    required_cols = (
        "file_name",
        "file_date",
        "trans_id",
        "trans_date",
        "amt",
        "reason",
    )
    lines = materialize(transaction_lines(raw_rows).select(*required_cols))
    stored_ids = open_tables(spark, location).read(TRANSACTIONS).select("trans_id")
    # The fact table is far larger than the files, so filter to incoming IDs before deduplicating.
    known_ids = lookup_join(
        stored_ids, lines.select("trans_id").distinct(), "trans_id", "left_semi"
    )
    known_ids = with_size_stats(
        known_ids.distinct().withColumn("is_known", F.lit(True))
    )
    is_accepted = F.isnull("reason")
    file_totals = (
        lookup_join(lines, known_ids, "trans_id", "left")
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_accepted).alias("n_accepted"),
            F.count_if(~is_accepted).alias("n_rejected"),
            sum_amounts(F.when(is_accepted, F.col("amt"))).alias("amt_total"),
            F.min(F.when(is_accepted, F.col("trans_date"))).alias("first_dt"),
            F.max(F.when(is_accepted, F.col("trans_date"))).alias("last_dt"),
            F.count_if(is_accepted & (day("trans_date") < F.col("file_date"))).alias(
                "n_late"
            ),
            F.count_if(is_accepted & F.col("is_known")).alias("n_known"),
        )
    )
    metric_cols = (
        "n_lines",
        "n_accepted",
        "n_rejected",
        "amt_total",
        "n_late",
        "n_known",
    )
    return (
        raw_rows.filter(TRANSACTION_FEED.owns_file())
        .select("file_name")
        .distinct()
        .join(file_totals, "file_name", "left")
        .withColumns({name: F.zeroifnull(name) for name in metric_cols})
        .withColumn(
            "n_late", F.when(TRANSACTION_FEED.file_date().isNotNull(), F.col("n_late"))
        )
    )
