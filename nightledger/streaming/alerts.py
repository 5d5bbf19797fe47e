"""Streaming jobs that report fraud as data arrives, without waiting for the nightly run.

Each job builds its card-to-client lookup once at startup, so restart it after a nightly run.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.functions.dates import day
from nightledger.functions.payments import is_successful_payment
from nightledger.operators.skew import lookup_join
from nightledger.plans.fraud.rules import (
    CONTRACT_EVENT,
    PASSPORT_EVENT,
    any_rule,
    filter_at_risk_holders,
    bad_passport,
    contract_ended,
)
from nightledger.plans.links import (
    join_cardholders,
    read_clients,
    get_latest_transaction_time,
    read_clients_with_blacklist_date,
)
from nightledger.schemas import BLACKLIST, TRANSACTIONS, Table
from nightledger.session import run_concurrently
from nightledger.site import create_scratch_warehouse, open_tables
from nightledger.storage.incremental import (
    append_batch,
    append_unseen,
    collect_distinct_days,
)
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Release
from nightledger.streaming.runner import (
    StreamJob,
    process_available_files,
    read_table_stream,
    adapt_to_drop_rows,
    start,
)

ALERTS = Table(
    "fraud_alerts",
    "trans_id bigint, event_dt timestamp_ntz, client_id string, event_type string, "
    "passport string, phone string",
    day_of="event_dt",
)
MATCHES = Table(
    "blacklist_matches",
    f"{BLACKLIST.ddl}, trans_id bigint, trans_date timestamp_ntz",
    day_of="trans_date",
)
SEEN_ENTRIES = Table("seen_entries", BLACKLIST.ddl)
SEEN_PAYMENTS = Table(
    "seen_payments",
    "passport_num string, trans_id bigint, trans_date timestamp_ntz",
    day_of="trans_date",
)
LOOK_BACK_DAYS = 7


def _payments(operations: DataFrame) -> DataFrame:
    return operations.filter(is_successful_payment()).select(
        "card_num", "trans_id", "trans_date"
    )


def raise_alerts(tables: Release) -> StreamJob:
    """Build a job over drop rows that writes one alert per payment, client and violated rule."""
    holder_columns = (
        "client_id",
        "passport_num",
        "phone",
        "passport_valid_to",
        "valid_to",
        "listed_since",
    )
    holders = materialize(
        join_cardholders(tables, read_clients_with_blacklist_date(tables)).select(
            "card_num", *holder_columns
        )
    )
    paid_at = F.col("trans_date")
    event_types = F.array(
        F.when(bad_passport(paid_at), PASSPORT_EVENT),
        F.when(contract_ended(paid_at), CONTRACT_EVENT),
    )

    def process_batch(draft: Draft, payments: DataFrame) -> None:
        alerts = (
            lookup_join(
                payments,
                filter_at_risk_holders(
                    holders, get_latest_transaction_time(payments), any_rule
                ),
                "card_num",
            )
            .withColumn("event_type", F.explode(event_types))
            .dropna(subset="event_type")
            .withColumnsRenamed({"trans_date": "event_dt", "passport_num": "passport"})
        )
        append_unseen(draft, ALERTS, alerts)

    return adapt_to_drop_rows(StreamJob("fraud_alerts", _payments, process_batch))


def _explode_covered_days(entries: DataFrame) -> DataFrame:
    """Explode entries to one row per lookback ``day``, turning the range join into an equi-join."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(LOOK_BACK_DAYS)))
    return entries.withColumn("back", day_offset).withColumn(
        "day", F.date_sub("entry_dt", "back")
    )


def _join_blacklist_payments(entries: DataFrame, payments: DataFrame) -> DataFrame:
    payments_with_day = payments.withColumn("day", day("trans_date"))
    return MATCHES.conform(
        lookup_join(
            payments_with_day, _explode_covered_days(entries), ["passport_num", "day"]
        )
    )


def union_entries_and_transactions(
    entries: DataFrame, operations: DataFrame
) -> DataFrame:
    """Union blacklist entries and successful payments into one stream for ``match_blacklist``.

    Rows with a non-null ``entry_dt`` are blacklist entries.
    """
    return entries.unionByName(_payments(operations), allowMissingColumns=True)


def match_blacklist(tables: Release) -> StreamJob:
    """Build a job that joins each blacklist entry to that person's payments in the preceding week.

    The input comes from ``union_entries_and_transactions``. Both sides are stored deduplicated.
    A match is new if and only if its payment or entry is new, so matches can simply be appended.
    """
    card_passports = materialize(
        join_cardholders(tables, read_clients(tables)).select(
            "card_num", "passport_num"
        )
    )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        base_release = draft.base
        entries = (
            BLACKLIST.conform(batch_df)
            .dropna()
            .subtract(base_release.read(SEEN_ENTRIES))
        )
        payments = batch_df.filter("entry_dt IS NULL").drop(*BLACKLIST.columns)
        enriched_payments = lookup_join(payments, card_passports.dropna(), "card_num")
        append_entries = partial(append_batch, draft, SEEN_ENTRIES, entries)
        append_payments = partial(
            append_unseen, draft, SEEN_PAYMENTS, enriched_payments
        )
        new_entries, new_payments = run_concurrently(
            draft.spark, [append_entries, append_payments]
        )
        matches = _join_blacklist_payments(draft.read(SEEN_ENTRIES), new_payments)
        if base_release.has(SEEN_PAYMENTS):
            existing_payments = base_release.read(
                SEEN_PAYMENTS,
                collect_distinct_days(_explode_covered_days(new_entries), "day"),
            )
            matches = matches.union(
                _join_blacklist_payments(new_entries, existing_payments)
            )
        append_batch(draft, MATCHES, matches)

    return StreamJob("blacklist_matches", lambda df: df, process_batch)


def stream_fraud_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Apply both fraud rules to incoming transaction files and return the deduplicated alerts."""
    warehouse = create_scratch_warehouse(spark)
    process_available_files(
        raise_alerts(open_tables(spark, location)), location, warehouse
    )
    return warehouse.read(ALERTS)


def stream_blacklist_matches(spark: SparkSession, location: str) -> DataFrame:
    """Return each blacklisted person's payments in the week up to the entry date.

    The result does not depend on whether the entry or the payment arrives first.
    """
    warehouse = create_scratch_warehouse(spark)
    streams = (
        read_table_stream(spark, location, table) for table in (BLACKLIST, TRANSACTIONS)
    )
    job = match_blacklist(open_tables(spark, location))
    start(job, union_entries_and_transactions(*streams), warehouse).awaitTermination()
    return warehouse.read(MATCHES)
