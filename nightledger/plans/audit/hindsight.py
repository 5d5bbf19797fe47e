"""Point-in-time transaction checks, which need history that overwritten (SCD1) dimensions lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import day, start_of_day
from nightledger.functions.payments import is_successful_payment, sum_amounts
from nightledger.operators.marks import changed_since, read_watermarks
from nightledger.operators.sketches import selective_join
from nightledger.plans.fraud.rules import (
    filter_at_risk_holders,
    bad_passport,
    is_passport_expired,
)
from nightledger.plans.links import (
    join_cardholders,
    get_latest_transaction_time,
    with_blacklist_date,
)
from nightledger.plans.load.history import build_current_history
from nightledger.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    WATERMARKS,
    TERMINALS,
    TRANSACTIONS,
)
from nightledger.site import drop_rows, open_tables, create_dry_run_warehouse
from nightledger.sources.bank import BankExport
from nightledger.sources.feeds import (
    terminal_rows,
    transaction_lines,
    select_well_formed,
)
from nightledger.storage.incremental import collect_distinct_days
from nightledger.storage.scratch import materialize, with_size_stats


def fraud_point_in_time(spark: SparkSession, location: str) -> DataFrame:
    """Find stored or pending payments made while the client's passport was expired or blacklisted.

    Rule 1 checks the current passport, so a renewal erases the client's earlier findings. Here
    each client version applies until the next starts, and the first also covers earlier payments.
    Uses the stored cards and accounts, plus those the next load will insert.
    """
    bank = BankExport(spark, location)
    with create_dry_run_warehouse(spark, location).change() as tables:
        watermarks = read_watermarks(tables.read(WATERMARKS))
        for dimension in (CARDS, ACCOUNTS):
            staged = bank.read(dimension).filter(changed_since(watermarks[dimension]))
            tables.append(
                dimension.table,
                staged.join(tables.read(dimension.table), dimension.key, "left_anti"),
            )
    pending = TRANSACTIONS.conform(
        select_well_formed(transaction_lines(drop_rows(spark, location)))
    )
    transactions = tables.read(TRANSACTIONS).union(pending)
    window = Window.partitionBy("client_id").orderBy("version")
    versions = build_current_history(tables, bank, CLIENTS).select(
        "client_id",
        "version",
        "passport_num",
        "passport_valid_to",
        "effective_from",
        F.lead("effective_from").over(window).alias("replaced_at"),
    )
    holders = join_cardholders(tables, with_blacklist_date(tables, versions))
    holders = filter_at_risk_holders(
        holders, get_latest_transaction_time(transactions), bad_passport
    )
    payments = transactions.filter(is_successful_payment()).select(
        "card_num", "trans_id", "trans_date"
    )
    paid_at = F.col("trans_date")
    return (
        selective_join(payments, with_size_stats(holders), "card_num")
        .filter("version = 1 OR trans_date >= effective_from")
        .filter("replaced_at IS NULL OR trans_date < replaced_at")
        .select(
            "client_id",
            "version",
            "trans_id",
            paid_at.alias("event_dt"),
            F.col("passport_num").alias("passport"),
            is_passport_expired(paid_at).eqNullSafe(True).alias("expired"),
            (paid_at >= start_of_day("listed_since"))
            .eqNullSafe(True)
            .alias("blacklisted"),
        )
        .filter("expired OR blacklisted")
        .distinct()
    )


def unlisted_terminal_use(spark: SparkSession, location: str) -> DataFrame:
    """Report daily activity of terminals missing from the snapshot in effect that day.

    This indicates a closed terminal still in use, a forged ID or an incomplete snapshot. Covers
    the pending files. Days before their first snapshot are checked against the stored terminals
    and have a null ``snapshot_date``.
    """
    raw_rows = drop_rows(spark, location)
    snapshots = terminal_rows(raw_rows).select("terminal_id", "file_date")
    snapshots = materialize(snapshots.toDF("terminal", "snapshot_date").distinct())
    daily_usage = (
        select_well_formed(transaction_lines(raw_rows))
        .filter("terminal IS NOT NULL")
        .groupBy("terminal", day("trans_date").alias("trans_day"))
        .agg(F.count("*").alias("n_operations"), sum_amounts().alias("amt_total"))
    )
    dates = sorted(collect_distinct_days(snapshots, "snapshot_date"))
    date_array = F.lit([d.isoformat() for d in dates]).cast("array<date>")
    effective_snapshot_date = F.array_max(
        F.filter(date_array, lambda d: d <= F.col("trans_day"))
    )
    stored = (
        open_tables(spark, location)
        .read(TERMINALS.table)
        .select("terminal_id", F.lit(None))
    )
    known_terminals = snapshots.union(stored.distinct()).toDF("known", "known_on")
    is_listed = F.expr("terminal = known AND snapshot_date <=> known_on")
    return (
        daily_usage.withColumn("snapshot_date", effective_snapshot_date)
        .join(known_terminals, is_listed, "left_anti")
        .select("trans_day", "terminal", "snapshot_date", "n_operations", "amt_total")
    )
