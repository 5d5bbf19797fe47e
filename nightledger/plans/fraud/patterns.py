"""Detect suspicious per-card transaction patterns without sending a card's full history to one task."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day, slot
from nightledger.functions.payments import SUCCESS, is_failed, is_successful_payment
from nightledger.operators.ordering import find_matching_sequences, lower_median
from nightledger.operators.skew import lookup_join
from nightledger.operators.timeline import find_location_changes, trailing_counts
from nightledger.plans.links import with_city
from nightledger.schemas import TRANSACTIONS
from nightledger.site import open_tables
from nightledger.storage.scratch import materialize, with_size_stats
from nightledger.storage.warehouse import Release


def _read_card_transactions(tables: Release) -> DataFrame:
    return tables.read(TRANSACTIONS).filter("card_num IS NOT NULL")


def fraud_city_hop(
    spark: SparkSession, location: str, period: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Return transactions made within ``period`` after the same card was used in another city."""
    transaction_columns = ("card_num", "trans_id", "trans_date")
    tables = open_tables(spark, location)
    transactions = _read_card_transactions(tables).select(
        *transaction_columns, "terminal"
    )
    transactions_with_city = materialize(
        with_city(tables, transactions, "inner").drop("terminal")
    )
    city_changes = find_location_changes(
        transactions_with_city, "card_num", "trans_date", "city", period
    )
    return (
        lookup_join(
            transactions_with_city,
            with_size_stats(city_changes),
            ["card_num", "trans_date", "city"],
        )
        .select(*transaction_columns, "city", "other_dt")
        .distinct()
    )


def _prefilter_by_failure_count(
    transactions: DataFrame, min_failures: int, period: timedelta
) -> DataFrame:
    """Keep a card's time buckets that reach ``min_failures`` together with their adjacent buckets.

    Failures are rare, so few rows remain to sort. Buckets are kept whole, and two remaining
    transactions within ``period`` are in the same or adjacent buckets, so no row between them is lost.
    """
    bucketed = transactions.withColumn("slot", slot("trans_date", period))
    nearby_buckets = F.explode(F.sequence(F.col("slot") - 1, F.col("slot") + 1))
    failure_buckets = bucketed.filter(is_failed()).select(
        "card_num", nearby_buckets.alias("slot")
    )
    candidate_buckets = (
        failure_buckets.groupBy("card_num", "slot")
        .count()
        .filter(F.col("count") >= min_failures)
    )
    return lookup_join(
        bucketed, with_size_stats(candidate_buckets), ["card_num", "slot"], "left_semi"
    ).drop("slot")


def fraud_amount_guessing(
    spark: SparkSession,
    location: str,
    min_failures: int = 3,
    period: timedelta = timedelta(minutes=20),
) -> DataFrame:
    """Return successful transactions ending a run of failures with decreasing amounts within ``period``."""

    def is_amount_guessing(sequence: list[Column]) -> Column:
        first, last = sequence[0], sequence[-1]
        pair_conditions = (
            (attempt["oper_result"] != SUCCESS) & (next_attempt["amt"] < attempt["amt"])
            for attempt, next_attempt in pairwise(sequence)
        )
        is_within_period = last["trans_date"] - first["trans_date"] <= F.lit(period)
        return reduce(
            and_, pair_conditions, (last["oper_result"] == SUCCESS) & is_within_period
        )

    sort_columns = ("trans_date", "trans_id", "amt", "oper_result")
    attempts = (
        _read_card_transactions(open_tables(spark, location))
        .select("card_num", *sort_columns)
        .dropna()
    )
    candidates = _prefilter_by_failure_count(attempts, min_failures, period).distinct()
    first = F.col("series")[0]
    last = F.col("series")[min_failures]
    return find_matching_sequences(
        candidates, "card_num", sort_columns, min_failures + 1, is_amount_guessing
    ).select(
        *(
            last[name].alias(name)
            for name in ("card_num", "trans_id", "trans_date", "amt")
        ),
        first["trans_date"].alias("first_dt"),
        first["amt"].alias("first_amt"),
    )


def _prefilter_by_daily_activity(
    transactions: DataFrame, threshold: int, period: timedelta
) -> DataFrame:
    """Keep a card's transactions on days it could reach ``threshold`` and on each preceding day."""
    event_time = F.col("trans_date")
    affected_days = F.explode(
        F.array_distinct(F.array(day(event_time), day(event_time + F.lit(period))))
    )
    required_days = (
        transactions.select("card_num", affected_days.alias("day"))
        .groupBy("card_num", "day")
        .count()
        .filter(F.col("count") >= threshold)
        .select(
            "card_num", F.explode(F.array("day", F.date_sub("day", 1))).alias("day")
        )
    )
    transactions_with_day = transactions.withColumn("day", day(event_time))
    return lookup_join(
        transactions_with_day,
        with_size_stats(required_days),
        ["card_num", "day"],
        "left_semi",
    ).drop("day")


def card_velocity(
    spark: SparkSession,
    location: str,
    threshold: int = 5,
    period: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Return each card's peak on days it made at least ``threshold`` transactions within ``period``.

    Ties are broken by the earliest peak.
    """
    transactions = _read_card_transactions(open_tables(spark, location))
    candidates = _prefilter_by_daily_activity(
        transactions.select("card_num", "trans_id", "trans_date"), threshold, period
    )
    peak_sort_key = F.struct((-F.col("n_trailing")).alias("negated"), "trans_date")
    return (
        trailing_counts(candidates.distinct(), "card_num", "trans_date", period)
        .groupBy("card_num", day("trans_date").alias("trans_day"))
        .agg(
            F.min(peak_sort_key).alias("peak"), F.sum("n_events").alias("n_operations")
        )
        .select(
            "card_num",
            "trans_day",
            (-F.col("peak.negated")).alias("peak_count"),
            F.col("peak.trans_date").alias("peak_dt"),
            "n_operations",
        )
        .filter(F.col("peak_count") >= threshold)
    )


def amount_outliers(
    spark: SparkSession, location: str, factor: int = 10, min_payments: int = 10
) -> DataFrame:
    """Return payments over ``factor`` times the exact median of a card with at least ``min_payments``."""
    payments = (
        _read_card_transactions(open_tables(spark, location))
        .filter(is_successful_payment() & (F.col("amt") > 0))
        .select("card_num", "trans_id", "trans_date", "amt")
    )
    card_medians = lower_median(payments, "card_num", "amt").toDF(
        "card_num", "median_amt", "n_payments"
    )
    eligible_cards = card_medians.filter(F.col("n_payments") >= min_payments)
    is_outlier = F.col("amt") > F.col("median_amt") * factor
    return lookup_join(payments, with_size_stats(eligible_cards), "card_num").filter(
        is_outlier
    )
