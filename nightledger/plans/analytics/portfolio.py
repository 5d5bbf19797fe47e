"""Reports on each client's accounts, cards and payment activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day, timestamp_literal
from nightledger.functions.payments import is_successful_payment, sum_amounts
from nightledger.operators.skew import skew_left_join, lookup_join
from nightledger.plans.links import (
    read_accounts,
    cards,
    read_clients,
    join_holdings,
    get_latest_transaction_time,
)
from nightledger.schemas import TRANSACTIONS
from nightledger.site import open_tables
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Release


def _card_usage(tables: Release) -> DataFrame:
    """Pre-aggregate successful payments to one row per card number to avoid join skew."""
    return (
        tables.read(TRANSACTIONS)
        .filter(is_successful_payment())
        .groupBy("card_num")
        .agg(
            F.count("*").alias("n_payments"),
            sum_amounts().alias("amt_total"),
            F.max("trans_date").alias("last_payment_dt"),
        )
    )


def client_portfolio(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each client's accounts, cards, idle cards and payments; totals default to zero."""
    tables = open_tables(spark, location)
    account_counts = (
        read_accounts(tables).groupBy("client_id").agg(F.count("*").alias("n_accounts"))
    )
    usage = (
        lookup_join(cards(tables), read_accounts(tables), "account_num")
        .groupBy("client_id", "card_num")
        .agg(F.count("*").alias("n_cards"))
        .join(_card_usage(tables), "card_num", "left")
        .groupBy("client_id")
        .agg(
            F.sum("n_cards").alias("n_cards"),
            F.sum(F.when(F.isnull("n_payments"), F.col("n_cards"))).alias(
                "n_idle_cards"
            ),
            F.sum("n_payments").alias("n_payments"),
            sum_amounts("amt_total").alias("amt_total"),
            F.max("last_payment_dt").alias("last_payment_dt"),
        )
    )
    metric_cols = ("n_accounts", "n_cards", "n_idle_cards", "n_payments", "amt_total")
    return (
        read_clients(tables)
        .join(account_counts, "client_id", "left")
        .join(usage, "client_id", "left")
        .select(
            "client_id",
            *(F.zeroifnull(name).alias(name) for name in metric_cols),
            "last_payment_dt",
        )
    )


def expiry_watchlist(spark: SparkSession, location: str, days: int = 30) -> DataFrame:
    """List accounts whose contract or owner's passport expires within the next ``days`` days.

    Days are counted from the latest transaction. The payment count helps prioritize which clients
    to contact before they start triggering the fraud rules.
    """
    tables = open_tables(spark, location)
    as_of_date = day(
        timestamp_literal(get_latest_transaction_time(tables.read(TRANSACTIONS)))
    )
    usage = (
        cards(tables)
        .select("account_num", "card_num")
        .distinct()
        .join(_card_usage(tables), "card_num")
        .groupBy("account_num")
        .agg(F.sum("n_payments").alias("n_payments"))
    )
    expiry_cols = [
        F.col("valid_to").alias("contract"),
        F.col("passport_valid_to").alias("passport"),
    ]
    return (
        lookup_join(read_accounts(tables), read_clients(tables), "client_id")
        .unpivot(
            ["account_num", "client_id", "phone"], expiry_cols, "reason", "ends_on"
        )
        .withColumn("days_left", F.datediff("ends_on", as_of_date))
        .filter(F.col("days_left").between(1, days))
        .join(usage, "account_num", "left")
        .fillna({"n_payments": 0})
        .select(
            "account_num",
            "reason",
            "client_id",
            "phone",
            "ends_on",
            "days_left",
            "n_payments",
        )
    )


def payments_left_chain(spark: SparkSession, location: str) -> DataFrame:
    """Left join clients to accounts, cards and payments, giving the rows the fraud rules search.

    A client, account or card without child records yields one row with nulls in the child columns.
    """
    tables = open_tables(spark, location)
    holding_cols = ("client_id", "account_num", "stored_card")
    payment_cols = ("trans_id", "trans_date", "amt")
    holdings = materialize(
        join_holdings(tables, read_clients(tables)).select(*holding_cols, "card_num")
    )
    payments = (
        tables.read(TRANSACTIONS)
        .filter(is_successful_payment())
        .select("card_num", *payment_cols)
    )
    return skew_left_join(holdings, payments, "card_num").select(
        *holding_cols, *payment_cols
    )
