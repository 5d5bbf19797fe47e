"""Streaming jobs that monitor transactions: hourly terminal metrics and decline bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day, hour_start
from nightledger.functions.payments import is_failed, is_successful_payment
from nightledger.operators.timeline import merge_intervals
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.site import create_scratch_warehouse
from nightledger.storage.incremental import (
    merge_increments,
    append_unseen,
    collect_distinct_days,
)
from nightledger.storage.warehouse import Draft
from nightledger.streaming.runner import StreamJob, process_available_rows

TERMINAL_HOURS = Table(
    "terminal_hours",
    "terminal string, hour_start timestamp_ntz, n_operations bigint, n_failed bigint, "
    "payment_amt decimal(28,2)",
    day_of="hour_start",
)
FAILURES = Table(
    "failures",
    "card_num string, trans_id bigint, trans_date timestamp_ntz",
    day_of="trans_date",
)
# Store bursts of every size, because a late-arriving failure may extend or merge them.
BURSTS = Table(
    "decline_bursts",
    "card_num string, first_dt timestamp_ntz, last_dt timestamp_ntz, n_failures bigint",
    day_of="last_dt",
)
BURST_GAP = timedelta(minutes=20)


def _hourly_increments(operations: DataFrame) -> DataFrame:
    return operations.select(
        "terminal",
        hour_start("trans_date").alias("hour_start"),
        F.lit(1).alias("n_operations"),
        F.when(is_failed(), 1).otherwise(0).alias("n_failed"),
        F.zeroifnull(F.when(is_successful_payment(), F.col("amt"))).alias(
            "payment_amt"
        ),
    )


def _update_hourly_counts(draft: Draft, increments: DataFrame) -> None:
    merge_increments(draft, TERMINAL_HOURS, increments, ["terminal", "hour_start"])


def _filter_failures(operations: DataFrame) -> DataFrame:
    return FAILURES.conform(
        operations.filter(is_failed() & F.col("card_num").isNotNull())
    )


def _find_adjacent_bursts(
    stored_bursts: DataFrame, new_failures: DataFrame
) -> DataFrame:
    """Return stored bursts within ``BURST_GAP`` of the same card's daily range of new failures."""
    failed_at = F.col("trans_date")
    gap = F.lit(BURST_GAP)
    daily_ranges = new_failures.groupBy("card_num", day(failed_at).alias("day")).agg(
        F.min(failed_at).alias("earliest"), F.max(failed_at).alias("latest")
    )
    window_start = F.col("first_dt") - gap
    window_end = F.col("last_dt") + gap
    bursts_by_day = stored_bursts.withColumn(
        "day", F.explode(F.sequence(day(window_start), day(window_end)))
    )
    candidates = bursts_by_day.join(daily_ranges, ["card_num", "day"])
    return candidates.filter(
        (window_start <= F.col("latest")) & (F.col("earliest") <= window_end)
    )


def _extend_bursts(draft: Draft, failures: DataFrame) -> None:
    """Recompute bursts for the day partitions with new failures or bursts adjacent to them."""
    new_failures = append_unseen(draft, FAILURES, failures)
    if affected_days := collect_distinct_days(new_failures, "trans_date"):
        if candidate_days := [
            d for d in draft.days(BURSTS) if (min(affected_days) - d).days <= 1
        ]:
            affected_days = {
                *affected_days,
                *collect_distinct_days(
                    _find_adjacent_bursts(
                        draft.read(BURSTS, candidate_days), new_failures
                    ),
                    "last_dt",
                ),
            }
        new_intervals = new_failures.select(
            "card_num", "trans_date", "trans_date", F.lit(1)
        )
        intervals = draft.read(BURSTS, affected_days).union(new_intervals)
        draft.replace_days(
            BURSTS,
            merge_intervals(intervals, "card_num", "n_failures", BURST_GAP),
            affected_days,
        )


COUNT_TERMINAL_HOURS = StreamJob(
    "terminal_hours", _hourly_increments, _update_hourly_counts
)
TRACK_BURSTS = StreamJob("decline_bursts", _filter_failures, _extend_bursts)


def stream_terminal_hourly(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate transaction count, failure count and payment amount by terminal and clock hour."""
    warehouse = create_scratch_warehouse(spark)
    process_available_rows(COUNT_TERMINAL_HOURS, location, TRANSACTIONS, warehouse)
    return warehouse.read(TERMINAL_HOURS)


def stream_decline_bursts(
    spark: SparkSession, location: str, min_failures: int = 3
) -> DataFrame:
    """Return per-card bursts of at least ``min_failures`` failures with no gap over 20 minutes."""
    warehouse = create_scratch_warehouse(spark)
    process_available_rows(TRACK_BURSTS, location, TRANSACTIONS, warehouse)
    return warehouse.read(BURSTS).filter(F.col("n_failures") >= min_failures)
