"""A denormalized transaction table that saves analysts from repeating error-prone joins."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.skew import lookup_join
from nightledger.plans.links import (
    read_accounts,
    cards,
    read_clients_with_blacklist_date,
    get_terminal_cities,
)
from nightledger.schemas import TRANSACTIONS, Table
from nightledger.site import create_dry_run_warehouse
from nightledger.storage.scratch import with_size_stats
from nightledger.storage.warehouse import Release, Warehouse

WIDE_TRANSACTIONS = Table(
    "wide_transactions",
    f"{TRANSACTIONS.ddl}, account_num string, valid_to date, client_id string, "
    "passport_num string, passport_valid_to date, blacklisted boolean, city string",
    day_of="trans_date",
)


def enrich_transactions(tables: Release, transactions: DataFrame) -> DataFrame:
    """Left join account, client and terminal attributes, keeping exactly one row per transaction.

    Stored cards that differ only in padding are deduplicated, keeping the least padded.
    """
    deduplicated_cards = (
        cards(tables)
        .groupBy("card_num")
        .agg(F.min_by("account_num", F.length("stored_card")).alias("account_num"))
    )
    passport_cols = ("passport_num", "passport_valid_to", "listed_since")
    clients = read_clients_with_blacklist_date(tables).select(
        "client_id", *passport_cols
    )
    account_details = lookup_join(read_accounts(tables), clients, "client_id", "left")
    card_details = lookup_join(
        deduplicated_cards,
        account_details,
        "account_num",
        "left",
        profile=cards(tables),
    )
    with_card_details = lookup_join(
        transactions, with_size_stats(card_details), "card_num", "left"
    )
    enriched = lookup_join(
        with_card_details,
        get_terminal_cities(tables),
        "terminal",
        "left",
        profile=transactions,
    )
    return enriched.withColumn("blacklisted", F.col("listed_since").isNotNull())


def publish_wide_table(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> None:
    """Rebuild the whole wide table, or overwrite only the given days."""
    with warehouse.change() as draft:
        draft.replace_days(
            WIDE_TRANSACTIONS,
            enrich_transactions(draft, draft.read(TRANSACTIONS, days)),
            days,
        )


def transactions_enriched(spark: SparkSession, location: str) -> DataFrame:
    """Return every transaction with its account, client, blacklist status and city."""
    warehouse = create_dry_run_warehouse(spark, location)
    publish_wide_table(warehouse)
    return warehouse.read(WIDE_TRANSACTIONS)
