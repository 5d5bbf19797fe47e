"""Skew-resistant lookback windows, sessionization and as-of joins.

Window partition sizes are bounded by time range rather than by event volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightledger.functions.dates import slot
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import with_size_stats

# With N lookback periods per slice, about 1/N of the rows are replicated to the next slice.
_PERIODS_PER_SLICE = 6


def _assign_time_slices(df: DataFrame, time_col: str, lookback: timedelta) -> DataFrame:
    """Assign each row to a time ``_slice``, replicating rows within the next slice's lookback.

    ``_own`` is true for the original row and false for the replica.
    """
    width = lookback * _PERIODS_PER_SLICE
    own_slice = slot(time_col, width)
    last_slice = slot(F.col(time_col) + F.lit(lookback), width)
    sliced = df.withColumn("_slice", F.explode(F.sequence(own_slice, last_slice)))
    return sliced.withColumn("_own", F.col("_slice") == own_slice)


def trailing_counts(
    events: DataFrame, key: str, time_col: str, lookback: timedelta
) -> DataFrame:
    """Count events per key and timestamp (``n_events``) and in its lookback (``n_trailing``).

    Both window bounds are inclusive. Subtracting two running sums takes linear time, whereas a
    sliding frame would recompute the sum for every row.
    """
    event_counts = events.groupBy(key, time_col).agg(F.count("*").alias("n_events"))
    running_sum_sql = (
        f"sum(n_events) OVER (PARTITION BY {key}, _slice ORDER BY {time_col} "
        "RANGE BETWEEN UNBOUNDED PRECEDING AND {})"
    )
    offset_seconds = (lookback + timedelta.resolution).total_seconds()
    running_sum = F.expr(running_sum_sql.format("CURRENT ROW"))
    sum_before_window = F.expr(
        running_sum_sql.format(f"INTERVAL '{offset_seconds:.6f}' SECOND PRECEDING")
    )
    return (
        _assign_time_slices(event_counts, time_col, lookback)
        .withColumn("n_trailing", running_sum - F.coalesce(sum_before_window, F.lit(0)))
        .filter("_own")
        .select(key, time_col, "n_events", "n_trailing")
    )


def find_location_changes(
    events: DataFrame, key: str, time_col: str, location_col: str, lookback: timedelta
) -> DataFrame:
    """Find events whose key was seen at a different location within the lookback window.

    ``other_dt`` is the latest time the key was seen elsewhere. Locations must not be null.
    Simultaneous events at different locations are both reported.
    """
    window = Window.partitionBy(key, "_slice").orderBy(time_col, location_col)
    event_time = F.col(time_col)
    # Use the next row if it is another location at the same timestamp; otherwise use the row
    # before the most recent location change.
    tied_at = F.when(F.lead(time_col).over(window) == event_time, event_time)
    left_at = F.when(
        F.lag(location_col).over(window) != F.col(location_col),
        F.lag(time_col).over(window),
    )
    return (
        _assign_time_slices(
            events.select(key, time_col, location_col).distinct(), time_col, lookback
        )
        .withColumns({"_tied": tied_at, "_left_at": left_at})
        .withColumn("other_dt", F.coalesce("_tied", F.max("_left_at").over(window)))
        .filter(F.col("_own") & (event_time - F.col("other_dt") <= F.lit(lookback)))
        .select(key, time_col, location_col, "other_dt")
    )


def merge_intervals(
    intervals: DataFrame, key: str, size_col: str, max_gap: timedelta
) -> DataFrame:
    """Merge a key's (``first_dt``, ``last_dt``) intervals up to ``max_gap`` apart, summing sizes.

    Intervals that start in the same ``max_gap``-wide time bucket always merge, so they are
    pre-aggregated before the shuffle. This leaves at most one row per bucket, even for hot keys.
    """
    aggregations = (
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum(size_col).alias(size_col),
    )
    buckets = intervals.groupBy(key, slot("first_dt", max_gap).alias("_slot")).agg(
        *aggregations
    )
    window = Window.partitionBy(key).orderBy("_slot")
    previous_end = F.max("last_dt").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn("_breaks", F.col("first_dt") - previous_end > F.lit(max_gap))
        .withColumn("_session", F.count_if("_breaks").over(window))
        .groupBy(key, "_session")
        .agg(*aggregations)
        .drop("_session")
    )


def join_as_of_day(
    df: DataFrame, versions: DataFrame, key: str, date_col: str, version_date_col: str
) -> DataFrame:
    """Left join each row to its key's latest version on or before the row's date.

    ``versions`` must have one row per key and date. The lookup runs once per distinct key and date.
    """
    value_cols = [name for name in versions.columns if name != key]
    lookup_keys = df.select(key, date_col).distinct().withColumn("_asked", F.lit(True))
    version_rows = versions.select(
        key,
        F.col(version_date_col).alias(date_col),
        F.lit(False).alias("_asked"),
        F.struct(*value_cols).alias("_version"),
    )
    window = Window.partitionBy(key).orderBy(date_col, "_asked")
    as_of_versions = (
        version_rows.unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("_version", F.last("_version", ignorenulls=True).over(window))
        .filter("_asked")
        .select(key, date_col, "_version.*")
    )
    return lookup_join(df, with_size_stats(as_of_versions), [key, date_col], "left")
