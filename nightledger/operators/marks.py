"""High watermarks for incremental loads: select changed rows and track where to resume."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.functions.dates import MIN_TIMESTAMP, timestamp_literal
from nightledger.schemas import DIMENSIONS, Dimension

# The watermark table is shared with other systems; loads use only this system's rows.
SOURCE_SYSTEM = "BANK"

_log = logging.getLogger(__name__)


def change_time() -> Column:
    """Return ``update_dt`` if set, even if it precedes ``create_dt``; otherwise ``create_dt``."""
    return F.coalesce("update_dt", "create_dt")


def read_watermarks(watermarks: DataFrame) -> dict[Dimension, datetime | None]:
    """Return the watermark for each dimension's next load, or None if it has no watermark row."""
    table_names = [dimension.name for dimension in DIMENSIONS]
    source_watermarks = watermarks.filter(
        (F.col("table_db") == SOURCE_SYSTEM) & F.col("table_name").isin(table_names)
    )
    watermark_by_table = {
        row.table_name: row.last_update_dt or MIN_TIMESTAMP
        for row in source_watermarks.collect()
    }
    if missing := [name for name in table_names if name not in watermark_by_table]:
        _log.warning(
            "no mark for %s: none of their rows will be staged", ", ".join(missing)
        )
    return {
        dimension: watermark_by_table.get(dimension.name) for dimension in DIMENSIONS
    }


def changed_since(watermark: datetime | None) -> Column:
    """Build a predicate for rows changed at or after the watermark. None matches no rows.

    Avoids ``coalesce`` so that a database can evaluate the predicate using its indexes.
    """
    if watermark is None:
        return F.lit(False)
    updated = F.col("update_dt")
    created = F.col("create_dt")
    return (updated >= timestamp_literal(watermark)) | (
        updated.isNull() & (created >= timestamp_literal(watermark))
    )


def advance_watermarks(
    watermarks: DataFrame, staged: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Advance watermarks to the latest staged change, adding ``previous_dt`` and ``n_staged``.

    A watermark with no staged rows keeps its value, and no new watermark rows are inserted.
    """
    combined = watermarks.withColumn("is_mark", F.lit(True))
    for dimension, df in staged.items():
        changes = df.select(F.lit(SOURCE_SYSTEM), F.lit(dimension.name), change_time())
        renamed = changes.toDF("table_db", "table_name", "changed")
        combined = combined.unionByName(renamed, allowMissingColumns=True)
    return (
        combined.groupBy("table_db", "table_name")
        .agg(
            F.max("last_update_dt").alias("previous_dt"),
            F.coalesce(F.max("changed"), F.max("last_update_dt")).alias(
                "last_update_dt"
            ),
            F.count("changed").alias("n_staged"),
            F.bool_or("is_mark").alias("is_mark"),
        )
        .filter("is_mark")
        .drop("is_mark")
    )
