"""Investigation reports on fraud findings by day, client, terminal and blacklist status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import day, start_of_day
from nightledger.functions.payments import is_successful_payment, sum_amounts
from nightledger.operators.sketches import selective_join
from nightledger.operators.skew import lookup_join
from nightledger.plans.fraud.rules import (
    any_rule,
    filter_at_risk_holders,
    is_blacklisted,
    contract_ended,
    is_passport_expired,
)
from nightledger.plans.links import (
    read_accounts,
    join_cardholders,
    cards,
    read_clients,
    read_clients_with_blacklist_date,
    get_terminal_cities,
    get_time_upper_bound,
)
from nightledger.schemas import BLACKLIST, TRANSACTIONS
from nightledger.site import open_tables
from nightledger.storage.scratch import with_size_stats
from nightledger.storage.warehouse import Release

REASONS = ("expired_passport", "ended_contract", "blacklisted")


def _payments(tables: Release) -> DataFrame:
    return tables.read(TRANSACTIONS).filter(is_successful_payment())


def find_suspicious_payments(
    tables: Release, columns: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return ``columns`` for each payment that violates a rule, with a flag for each of ``REASONS``.

    Cardholders are aggregated to their earliest dates per card number before the join, so multiple
    matching cards don't duplicate a payment. With ``per``, a payment yields one row per distinct
    value of those cardholder columns.
    """
    date_columns = ("passport_valid_to", "valid_to", "listed_since")
    at_risk_cards = with_size_stats(
        filter_at_risk_holders(
            join_cardholders(tables, read_clients_with_blacklist_date(tables)),
            get_time_upper_bound(tables),
            any_rule,
        )
        .groupBy("card_num", *per)
        .agg(*(F.min(name).alias(name) for name in date_columns))
    )
    paid_at = F.col("trans_date")
    checks = (is_passport_expired(paid_at), contract_ended(paid_at), is_blacklisted())
    flags = {
        reason: F.coalesce(check, F.lit(False))
        for reason, check in zip(REASONS, checks)
    }
    payments = _payments(tables).select("card_num", "trans_date", *columns)
    return (
        selective_join(payments, at_risk_cards, "card_num")
        .filter(any_rule(paid_at))
        .withColumns(flags)
    )


def fraud_daily_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize suspicious payments per day: counts by reason, overlap, amount and share of total."""
    tables = open_tables(spark, location)
    trans_day = day("trans_date").alias("trans_day")
    n_reasons = sum(F.col(reason).cast("int") for reason in REASONS)
    suspicious_stats = (
        find_suspicious_payments(tables, ["amt"])
        .groupBy(trans_day)
        .agg(
            *(F.count_if(reason).alias(f"n_{reason}") for reason in REASONS),
            F.count("*").alias("n_suspect"),
            F.count_if(n_reasons > 1).alias("n_several"),
            sum_amounts().alias("suspect_amt"),
        )
    )
    return (
        _payments(tables)
        .groupBy(trans_day)
        .agg(F.count("*").alias("n_payments"))
        .join(suspicious_stats, "trans_day", "left")
        .withColumns(
            {name: F.zeroifnull(name) for name in suspicious_stats.columns[1:]}
        )
        .withColumn("suspect_share", F.col("n_suspect") / F.col("n_payments"))
    )


def fraud_client_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Summarize suspicious payments per client: count, amount, date range and reasons."""
    return (
        find_suspicious_payments(
            open_tables(spark, location), ["amt", "terminal"], per=["client_id"]
        )
        .groupBy("client_id")
        .agg(
            F.count("*").alias("n_suspect"),
            sum_amounts().alias("suspect_amt"),
            F.min("trans_date").alias("first_dt"),
            F.max("trans_date").alias("last_dt"),
            F.count_distinct("terminal").alias("n_terminals"),
            *(F.bool_or(reason).alias(reason) for reason in REASONS),
        )
    )


def fraud_terminal_hotspots(
    spark: SparkSession, location: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` terminals in each city by number of suspicious payments.

    Spark also applies the limit on ``place`` before the window shuffle, so large cities stay cheap.
    """
    tables = open_tables(spark, location)
    payment_counts = (
        _payments(tables).groupBy("terminal").agg(F.count("*").alias("n_payments"))
    )
    rank_window = Window.partitionBy("city").orderBy(F.desc("n_suspect"), "terminal")
    return (
        find_suspicious_payments(tables, ["terminal"])
        .groupBy("terminal")
        .agg(F.count("*").alias("n_suspect"))
        .join(payment_counts, "terminal")
        .join(get_terminal_cities(tables), "terminal")
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("city", "place", "terminal", "n_suspect", "n_payments")
    )


def fraud_blacklist_effective(spark: SparkSession, location: str) -> DataFrame:
    """Return payments made on or after the passport's blacklist date, with the days since then."""
    tables = open_tables(spark, location)
    holders = join_cardholders(
        tables, read_clients_with_blacklist_date(tables).filter(is_blacklisted())
    )
    blacklisted_cards = with_size_stats(
        holders.select("card_num", "client_id", "passport_num", "listed_since")
    )
    payments = _payments(tables).select("card_num", "trans_id", "trans_date")
    return (
        selective_join(payments, blacklisted_cards, "card_num")
        .filter(F.col("trans_date") >= start_of_day("listed_since"))
        .select(
            "client_id",
            "trans_id",
            F.col("trans_date").alias("event_dt"),
            F.col("passport_num").alias("passport"),
            "listed_since",
            F.datediff(day("trans_date"), "listed_since").alias("days_listed"),
        )
        .distinct()
    )


def blacklisted_clients(spark: SparkSession, location: str) -> DataFrame:
    """Return clients with a blacklisted passport and the number of accounts and cards to block."""
    tables = open_tables(spark, location)
    blacklist_dates = (
        tables.read(BLACKLIST)
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("first_entry_dt"),
            F.max("entry_dt").alias("last_entry_dt"),
        )
    )
    holding_counts = (
        read_accounts(tables)
        .join(cards(tables).groupBy("account_num").count(), "account_num", "left")
        .groupBy("client_id")
        .agg(F.count("*").alias("n_accounts"), F.sum("count").alias("n_cards"))
    )
    return (
        lookup_join(read_clients(tables), blacklist_dates, "passport_num")
        .select("client_id", "passport_num", "phone", "first_entry_dt", "last_entry_dt")
        .join(holding_counts, "client_id", "left")
        .fillna(0, ["n_accounts", "n_cards"])
    )
