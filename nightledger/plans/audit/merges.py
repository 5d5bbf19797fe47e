"""Previews of the next dimension merges, and audits of the source changes they will miss."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.operators.marks import change_time, changed_since, read_watermarks
from nightledger.operators.merge import diff_tables, find_deleted_keys
from nightledger.plans.load.trail import audit_table, field_changes
from nightledger.schemas import (
    BANK_DIMENSIONS,
    CLIENTS,
    WATERMARKS,
    TERMINALS,
    Dimension,
)
from nightledger.site import drop_rows, open_tables, create_dry_run_warehouse
from nightledger.sources.bank import Bank, BankExport
from nightledger.sources.feeds import terminal_rows
from nightledger.storage.warehouse import Release, Warehouse

_WILL_APPLY = "action = 'delete' OR (is_staged AND action != 'keep')"


def preview_merge(
    tables: Release, bank: Bank, dimension: Dimension, watermark: datetime | None
) -> DataFrame:
    """Diff a dimension against its full source; ``is_staged`` flags changes since the watermark."""
    diff = diff_tables(tables.read(dimension.table), bank.read(dimension), dimension)
    return diff.select("*", "new.create_dt", "new.update_dt").withColumns(
        {
            "change_dt": change_time(),
            "is_staged": F.coalesce(changed_since(watermark), F.lit(False)),
        }
    )


def _union_preview_reports(
    spark: SparkSession,
    location: str,
    build_report: Callable[[Dimension, DataFrame], DataFrame],
) -> DataFrame:
    tables = open_tables(spark, location)
    bank = BankExport(spark, location)
    watermarks = read_watermarks(tables.read(WATERMARKS))
    reports = (
        build_report(dim, preview_merge(tables, bank, dim, watermarks[dim]))
        for dim in BANK_DIMENSIONS
    )
    return reduce(DataFrame.union, reports)


def _identifier_columns(dimension: Dimension) -> tuple[Column, Column]:
    return F.lit(dimension.name).alias("table_name"), F.col(dimension.key).alias(
        "business_key"
    )


def dimension_merge_stats(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows each bank dimension merge would stage, insert, update and delete."""

    def count_actions(dimension: Dimension, preview: DataFrame) -> DataFrame:
        is_staged = F.col("is_staged")
        action = F.col("action")
        counts = preview.agg(
            F.lit(dimension.name).alias("table_name"),
            F.count("old").alias("n_before"),
            F.count_if(is_staged).alias("n_staged"),
            F.count_if(is_staged & (action == "insert")).alias("n_inserted"),
            F.count_if(is_staged & (action == "update")).alias("n_updated"),
            F.count_if(is_staged & (action == "keep")).alias("n_unchanged"),
            F.count_if(action == "delete").alias("n_deleted"),
        )
        return counts.withColumn("n_after", F.expr("n_before + n_inserted - n_deleted"))

    return _union_preview_reports(spark, location, count_actions)


def dimension_changes(spark: SparkSession, location: str) -> DataFrame:
    """List the keys the next bank dimension merges insert, update or delete, for replication."""

    def select_changes(dimension: Dimension, preview: DataFrame) -> DataFrame:
        change_kind = F.col("action").alias("change_kind")
        return preview.filter(_WILL_APPLY).select(
            *_identifier_columns(dimension), change_kind, "change_dt"
        )

    return _union_preview_reports(spark, location, select_changes)


def dimension_drift_audit(spark: SparkSession, location: str) -> DataFrame:
    """Find backdated or undated source rows that incremental loads will leave missing or stale."""

    def find_drift(dimension: Dimension, preview: DataFrame) -> DataFrame:
        problem = F.when(F.col("action") == "insert", "missing").otherwise("stale")
        missed_changes = preview.filter(
            "NOT is_staged AND action IN ('insert', 'update')"
        )
        return missed_changes.select(
            *_identifier_columns(dimension), problem.alias("problem"), "change_dt"
        )

    return _union_preview_reports(spark, location, find_drift)


def record_field_changes(
    warehouse: Warehouse, bank: Bank, dimension: Dimension
) -> DataFrame:
    """Create the dimension's audit table, to which later loads append field-level changes.

    Also writes the changes the next merge would append to a separate table, and returns them.
    """
    with warehouse.change() as draft:
        draft.create(audit_table(dimension))
        preview = preview_merge(
            draft, bank, dimension, read_watermarks(draft.read(WATERMARKS))[dimension]
        )
        pending = field_changes(preview.filter(_WILL_APPLY), dimension)
        return draft.replace(audit_table(dimension, "pending_audit"), pending)


def clients_change_feed(spark: SparkSession, location: str) -> DataFrame:
    """Return old and new values of each client field the next merge inserts, updates or deletes."""
    warehouse = create_dry_run_warehouse(spark, location)
    return record_field_changes(warehouse, BankExport(spark, location), CLIENTS)


def vanished_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the keys that the next load would delete from each dimension."""
    tables = open_tables(spark, location)
    bank = BankExport(spark, location)
    sources = {dimension: bank.read(dimension) for dimension in BANK_DIMENSIONS}
    watermark = read_watermarks(tables.read(WATERMARKS))[TERMINALS]
    snapshots = terminal_rows(drop_rows(spark, location)).filter(
        changed_since(watermark)
    )
    if not snapshots.isEmpty():
        sources[TERMINALS] = snapshots
    deleted_keys = (
        find_deleted_keys(tables.read(dim.table), source, dim.key).select(
            *_identifier_columns(dim), "n_rows"
        )
        for dim, source in sources.items()
    )
    return reduce(DataFrame.union, deleted_keys)
