"""Type 2 slowly changing dimensions (SCD2), built from change feeds or full snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import MIN_TIMESTAMP, timestamp_literal
from nightledger.operators.marks import change_time
from nightledger.operators.merge import differs
from nightledger.operators.ordering import latest_per_key
from nightledger.schemas import Dimension
from nightledger.session import create_small_df


def create_initial_versions(df: DataFrame, dimension: Dimension) -> DataFrame:
    """Initialize SCD2 history with each row as an open version 1, effective at its change time."""
    return df.select(
        dimension.key,
        F.lit(1).alias("version"),
        *dimension.attributes,
        F.coalesce(change_time(), timestamp_literal(MIN_TIMESTAMP)).alias(
            "effective_from"
        ),
        timestamp_literal(None).alias("effective_to"),
    )


def add_scd2_versions(
    history: DataFrame,
    staged: DataFrame,
    active_keys: DataFrame,
    dimension: Dimension,
    run_time: datetime | None,
) -> DataFrame:
    """Open a version for each staged row that is new, changed or reinserted after a deletion.

    A version never starts before its predecessor. An open version is closed when its successor
    starts, or at ``run_time`` if its key is no longer in ``active_keys``.
    """
    key = dimension.key
    attributes = dimension.attributes
    latest = F.col("last")
    latest_versions = latest_per_key(history, [key], ["version"]).select(
        key, F.struct("*").alias("last")
    )
    has_changed = differs(latest, F.struct(*attributes), attributes)
    effective_from = F.greatest(
        "effective_from", latest["effective_from"], latest["effective_to"]
    )
    new_versions = (
        create_initial_versions(staged, dimension)
        .join(latest_versions, key, "left")
        .filter(latest.isNull() | latest["effective_to"].isNotNull() | has_changed)
        .withColumns(
            {
                "version": F.zeroifnull(latest["version"]) + 1,
                "effective_from": effective_from,
            }
        )
        .drop("last")
    )
    deleted_at = F.when(F.col("alive").isNull(), timestamp_literal(run_time))
    return (
        history.join(
            new_versions.select(key, F.col("effective_from").alias("replaced_at")),
            key,
            "left",
        )
        .join(active_keys.select(key, F.lit(True).alias("alive")), key, "left")
        .withColumn(
            "effective_to", F.coalesce("effective_to", "replaced_at", deleted_at)
        )
        .select(*new_versions.columns)
        .union(new_versions)
        .withColumn("is_current", F.isnull("effective_to"))
    )


def _with_adjacent_dates(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Add the previous and next snapshot dates, broadcasting a lookup of just one row per date."""
    dates = sorted(dates)
    adjacent_dates = create_small_df(
        snapshots.sparkSession,
        zip(dates, [None, *dates], [*dates[1:], None]),
        "file_date date, previous_date date, next_date date",
    )
    return snapshots.join(F.broadcast(adjacent_dates), "file_date")


def snapshot_changes(
    snapshots: DataFrame, dates: Sequence[date], dimension: Dimension
) -> DataFrame:
    """Diff consecutive snapshots into added, removed and changed rows with ``old`` and ``new``.

    ``snapshots`` must have one row per key and ``file_date``; ``dates`` lists all snapshot dates.
    """
    key = dimension.key
    attributes = F.struct(*dimension.attributes)
    dated_snapshots = _with_adjacent_dates(snapshots, dates)
    new_rows = dated_snapshots.dropna(subset="previous_date").select(
        "file_date", key, "previous_date", attributes.alias("new")
    )
    old_rows = dated_snapshots.dropna(subset="next_date").select(
        F.col("next_date").alias("file_date"),
        key,
        F.col("file_date").alias("previous_date"),
        attributes.alias("old"),
    )
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(differs(old, new, dimension.attributes), "changed")
    )
    joined = old_rows.join(new_rows, ["file_date", key, "previous_date"], "full")
    return joined.withColumn("change_kind", change_kind).dropna(subset="change_kind")


def snapshot_periods(
    snapshots: DataFrame, dates: Sequence[date], dimension: Dimension
) -> DataFrame:
    """Collapse each key's consecutive snapshots with equal attributes into validity periods.

    Expects the same input as ``snapshot_changes``, so each window partition has at most one row
    per snapshot.
    """
    key = dimension.key
    attributes = F.struct(*dimension.attributes)
    window = Window.partitionBy(key).orderBy("file_date")
    was_absent = F.lag("file_date").over(window) != F.col("previous_date")
    has_changed = ~F.lag(attributes).over(window).eqNullSafe(attributes)
    return (
        _with_adjacent_dates(snapshots, dates)
        .withColumn("starts", was_absent | has_changed)
        .withColumn("period", F.count_if("starts").over(window))
        .groupBy(key, *dimension.attributes, "period")
        .agg(
            F.min("file_date").alias("effective_from"),
            F.max_by("next_date", "file_date").alias("effective_to"),
        )
        .drop("period")
    )
