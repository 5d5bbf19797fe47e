"""The fraud mart and its three write modes: full append, single-day overwrite and refresh."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.plans.fraud.rules import contract_findings, findings, passport_findings
from nightledger.plans.links import get_latest_transaction_time
from nightledger.schemas import FRAUD_MART, TRANSACTIONS, Table
from nightledger.site import create_dry_run_warehouse
from nightledger.storage.incremental import append_batch, collect_distinct_days
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft, Release, Warehouse

MART_CHANGES = Table(
    "rep_fraud_changes", f"{FRAUD_MART.ddl}, n_before bigint, n_after bigint"
)

Report = Callable[[Release], DataFrame]


def append_findings(draft: Draft, report: Report = findings) -> DataFrame:
    """Append full-history findings to the mart, keeping existing rows, and return the added rows."""
    return append_batch(draft, FRAUD_MART, report(draft))


def refresh_findings(draft: Draft) -> DataFrame:
    """Sync the mart with the current findings, overwriting only the day partitions that differ.

    Returns each finding whose row count changed, with ``n_before`` and ``n_after``.
    """
    current_findings = materialize(findings(draft))
    is_new = F.col("is_new")
    row_counts = (
        draft.read(FRAUD_MART)
        .withColumn("is_new", F.lit(False))
        .union(current_findings.withColumn("is_new", F.lit(True)))
        .groupBy(*FRAUD_MART.columns)
        .agg(F.count_if(~is_new).alias("n_before"), F.count_if(is_new).alias("n_after"))
    )
    changes = draft.replace(MART_CHANGES, row_counts.filter("n_before != n_after"))
    draft.replace_days(
        FRAUD_MART, current_findings, collect_distinct_days(changes, "event_dt")
    )
    return changes


def publish_daily_report(warehouse: Warehouse, business_day: date) -> None:
    """Compute findings from one day's facts and overwrite that day in the mart. Safe to rerun."""
    with warehouse.change() as draft:
        draft.replace_days(FRAUD_MART, findings(draft, [business_day]), [business_day])


def _dry_run_mart(spark: SparkSession, location: str, report: Report) -> DataFrame:
    with create_dry_run_warehouse(spark, location).change() as draft:
        return append_findings(draft, report)


def fraud_passport(spark: SparkSession, location: str) -> DataFrame:
    """Return the mart rows appended for payments made with an expired or blacklisted passport."""
    return _dry_run_mart(spark, location, passport_findings)


def fraud_contract(spark: SparkSession, location: str) -> DataFrame:
    """Return the mart rows appended for payments made after the account's contract ended."""
    return _dry_run_mart(spark, location, contract_findings)


def fraud_mart(spark: SparkSession, location: str) -> DataFrame:
    """Return the findings of both rules over the stored warehouse, published in one commit."""
    return _dry_run_mart(spark, location, findings)


def fraud_report_day(
    spark: SparkSession, location: str, business_day: date | None = None
) -> DataFrame:
    """Publish one day's report (the latest day by default), rerun it, and return the mart."""
    warehouse = create_dry_run_warehouse(spark, location)
    if business_day is None and (
        latest_time := get_latest_transaction_time(warehouse.read(TRANSACTIONS))
    ):
        business_day = latest_time.date()
    if business_day is not None:
        publish_daily_report(warehouse, business_day)
        publish_daily_report(warehouse, business_day)
    return warehouse.read(FRAUD_MART)
