"""Ordered computations over groups of any size.

A window function processes each group in a single task. These operators instead range-partition
the rows evenly, regardless of group, and handle the few rows at partition boundaries separately.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from nightledger.session import shuffle_partitions
from nightledger.storage.scratch import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Implemented as an aggregation, so each task shuffles at most one row per key.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def _assign_range_partitions(
    df: DataFrame, order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    Partition boundaries are nondeterministic, so evaluate the result only once.
    """
    return df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())


def running_total(
    df: DataFrame, key: str, order_by: Sequence[str | Column], weight: Column
) -> DataFrame:
    """Add the cumulative sum (``running``) and total (``overall``) of ``weight`` per key.

    Weights must not be negative. With a weight of 1, ``running`` is the row number.
    """
    partitioned = materialize(
        _assign_range_partitions(df.withColumn("_weight", weight), [key, *order_by])
    )
    key_window = Window.partitionBy("_key")
    # Only a partition's first and last keys can span partitions: at most two rows per partition.
    boundary_offsets = (
        partitioned.groupBy(
            F.col(key).alias("_key"), F.col("_range").alias("_key_range")
        )
        .agg(F.sum("_weight").alias("_own"))
        .select(
            "_key",
            "_key_range",
            (
                F.sum("_own").over(key_window.orderBy("_key_range")) - F.col("_own")
            ).alias("_before"),
            (F.sum("_own").over(key_window) - F.col("_own")).alias("_elsewhere"),
        )
        .filter("_elsewhere > 0")
    )
    join_condition = [
        F.col(key).eqNullSafe(F.col("_key")),
        F.col("_range") == F.col("_key_range"),
    ]
    local_window = Window.partitionBy(key, "_range")
    running_window = local_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return partitioned.join(
        F.broadcast(boundary_offsets), join_condition, "left"
    ).select(
        *df.columns,
        (F.sum("_weight").over(running_window) + F.zeroifnull("_before")).alias(
            "running"
        ),
        (F.sum("_weight").over(local_window) + F.zeroifnull("_elsewhere")).alias(
            "overall"
        ),
    )


def lower_median(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact lower ``median`` and ``n_values`` per key. Values must not be null."""
    counts = df.groupBy(key, value_col).count()
    median_rank = F.expr("(overall + 1) div 2")
    return (
        running_total(counts, key, [value_col], F.col("count"))
        .filter(
            median_rank.between(F.col("running") - F.col("count") + 1, F.col("running"))
        )
        .select(
            key, F.col(value_col).alias("median"), F.col("overall").alias("n_values")
        )
    )


def find_matching_sequences(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    length: int,
    predicate: Callable[[list[Column]], Column],
) -> DataFrame:
    """Find all sequences of ``length`` consecutive rows per key that satisfy ``predicate``.

    Each match is returned as a ``series`` array. ``order_by`` must be unique within a key.
    ``predicate`` receives the rows as structs, oldest first.
    """
    max_lag = length - 1
    row = F.struct(*df.columns)
    elements = [F.col("series")[position] for position in range(length)]
    is_match = (elements[0][key] == elements[-1][key]) & predicate(elements)

    def build_sequence(window: WindowSpec) -> Column:
        preceding_rows = (
            F.lag(row, offset).over(window) for offset in range(max_lag, 0, -1)
        )
        return F.array(*preceding_rows, row).alias("series")

    partition_window = Window.partitionBy("_range").orderBy(key, *order_by)
    candidates = materialize(
        _assign_range_partitions(df, [key, *order_by])
        .repartitionById(shuffle_partitions(df.sparkSession), "_range")
        .select(
            build_sequence(partition_window),
            F.lag("_range", max_lag).over(partition_window).isNull().alias("_head"),
            F.lead("_range", max_lag).over(partition_window).isNull().alias("_tail"),
        )
        .filter(is_match | F.col("_head") | F.col("_tail"))
    )
    # A sequence that spans partitions uses only the first and last few rows of each partition.
    cross_partition = (
        candidates.filter("_head OR _tail")
        .select(*(elements[-1][name].alias(name) for name in df.columns), "_head")
        .select(build_sequence(Window.partitionBy(key).orderBy(*order_by)), "_head")
        .filter("_head")
    )
    within_partition = candidates.filter("NOT _head")
    return (
        within_partition.select("series")
        .union(cross_partition.select("series"))
        .filter(is_match)
    )
