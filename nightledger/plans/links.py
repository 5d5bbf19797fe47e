"""Joins between the transaction, card, account, client, blacklist and terminal tables.

Dimensions are joined from client to account to card. The many side of each join is a stored table,
so its hot keys are cheap to detect, and the fact table is joined to the result only once.
"""

from __future__ import annotations

from datetime import datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.operators.skew import find_childless_parents, lookup_join
from nightledger.schemas import (
    ACCOUNTS,
    BLACKLIST,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
)
from nightledger.storage.warehouse import Release


def get_latest_transaction_time(transactions: DataFrame) -> datetime | None:
    """Return the latest transaction timestamp, which reports use as their as-of time."""
    return transactions.agg(F.max("trans_date")).first()[0]


def get_time_upper_bound(tables: Release) -> datetime | None:
    """Return an upper bound on stored transaction timestamps without scanning day partitions."""
    partition_ends = [
        datetime.combine(day, time.max) for day in tables.days(TRANSACTIONS)
    ]
    unpartitioned_max = (
        None
        if tables.is_divided(TRANSACTIONS)
        else get_latest_transaction_time(tables.undivided(TRANSACTIONS))
    )
    return max(filter(None, [*partition_ends, unpartitioned_max]), default=None)


def read_clients(tables: Release) -> DataFrame:
    return tables.read(CLIENTS.table).select(CLIENTS.key, *CLIENTS.attributes)


def read_accounts(tables: Release) -> DataFrame:
    client_id = F.col("client").alias("client_id")
    return tables.read(ACCOUNTS.table).select("account_num", "valid_to", client_id)


def cards(tables: Release) -> DataFrame:
    """Read cards with ``card_num`` right-trimmed as in transactions and the raw value in ``stored_card``.

    Cards that differ only in padding share a ``card_num``, so they join to the same transactions.
    """
    return tables.read(CARDS.table).select(
        F.rtrim("card_num").alias("card_num"),
        F.col("card_num").alias("stored_card"),
        "account_num",
    )


def with_blacklist_date(tables: Release, df: DataFrame) -> DataFrame:
    """Add ``listed_since``: the earliest blacklist date for each ``passport_num``, or null."""
    by_passport = tables.read(BLACKLIST).groupBy("passport_num")
    first_entries = by_passport.agg(F.min("entry_dt").alias("listed_since"))
    return lookup_join(df, first_entries, "passport_num", "left")


def read_clients_with_blacklist_date(tables: Release) -> DataFrame:
    return with_blacklist_date(tables, read_clients(tables))


def join_cardholders(tables: Release, clients: DataFrame) -> DataFrame:
    """Inner join cards to their accounts and to ``clients``, keeping the columns of all three."""
    client_accounts = lookup_join(read_accounts(tables), clients, "client_id")
    return lookup_join(cards(tables), client_accounts, "account_num")


def join_holdings(tables: Release, clients: DataFrame) -> DataFrame:
    """Like ``join_cardholders``, plus null-padded rows for clients with no account and accounts with no card."""
    all_accounts = read_accounts(tables)
    all_cards = cards(tables)
    client_accounts = lookup_join(all_accounts, clients, "client_id")
    return (
        lookup_join(all_cards, client_accounts, "account_num")
        .unionByName(
            find_childless_parents(client_accounts, all_cards, "account_num"),
            allowMissingColumns=True,
        )
        .unionByName(
            find_childless_parents(clients, all_accounts, "client_id"),
            allowMissingColumns=True,
        )
    )


def get_terminal_cities(tables: Release) -> DataFrame:
    """Return the ``city`` of each ``terminal`` that has one, taking the minimum if rows conflict."""
    terminals_with_city = tables.read(TERMINALS.table).dropna(
        subset=["terminal_id", "terminal_city"]
    )
    by_terminal = terminals_with_city.groupBy(F.col("terminal_id").alias("terminal"))
    return by_terminal.agg(F.min("terminal_city").alias("city"))


def with_city(tables: Release, transactions: DataFrame, how: str = "left") -> DataFrame:
    """Add each transaction's ``city``. An inner join drops transactions without one."""
    return lookup_join(transactions, get_terminal_cities(tables), "terminal", how)
