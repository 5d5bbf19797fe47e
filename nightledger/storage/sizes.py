"""DataFrame size estimates from Spark's query plan statistics. No data is read."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _get_sql_conf(df: DataFrame):
    return df.sparkSession._jsparkSession.sessionState().conf()


def _largest_input_bytes(df: DataFrame) -> int:
    inputs = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        inputs.apply(index).stats().sizeInBytes() for index in range(inputs.size())
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def all_inputs_fit_broadcast(df: DataFrame) -> bool:
    """Return whether every input is small enough to broadcast, making data skew irrelevant."""
    return _largest_input_bytes(df) <= _get_sql_conf(df).autoBroadcastJoinThreshold()


def all_inputs_fit_one_split(df: DataFrame) -> bool:
    """Return whether each input fits in one split (``spark.sql.files.maxPartitionBytes``)."""
    return _largest_input_bytes(df) <= _get_sql_conf(df).filesMaxPartitionBytes()
