"""What overwriting would forget: a dimension's dated versions and its audit trail.

Both are optional. Once either table exists, every job that rewrites the dimension extends it in
the same release.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.merge import compare
from nightledger.operators.versions import add_versions
from nightledger.schemas import Dimension, Table
from nightledger.storage.scratch import materialize
from nightledger.storage.warehouse import Draft


def history_table(dimension: Dimension) -> Table:
    """A bank dimension's versions. ``effective_to`` is exclusive, and null while current."""
    types = dimension.table.types
    attributes = ", ".join(f"{name} {types[name]}" for name in dimension.attributes)
    return Table(
        f"hist_{dimension.name.lower()}",
        f"{dimension.key} string, version int, {attributes}, "
        "effective_from timestamp_ntz, effective_to timestamp_ntz, is_current boolean",
    )


def audit_table(dimension: Dimension, prefix: str = "audit") -> Table:
    return Table(
        f"{prefix}_{dimension.name.lower()}",
        f"{dimension.key} string, column_name string, change_kind string, "
        "old_value string, new_value string",
    )


def field_changes(paired: DataFrame, dimension: Dimension) -> DataFrame:
    """Audit rows for each field that differs between the ``old`` and ``new`` of ``compare``."""
    names = [dimension.key, *dimension.attributes]

    def values(side: str) -> Column:
        return F.array(*(F.col(side)[name].cast("string") for name in names))[
            F.col("position")
        ]

    return (
        paired.select("*", F.posexplode(F.lit(names)).alias("position", "column_name"))
        .withColumns({"old_value": values("old"), "new_value": values("new")})
        .filter("old_value IS DISTINCT FROM new_value")
        .withColumnRenamed("action", "change_kind")
    )


def store_dimension(draft: Draft, dimension: Dimension, rows: DataFrame) -> None:
    """Replace a bank dimension, and extend the history and the audit trail that it has."""
    before = draft.read(dimension.table)
    after = draft.replace(dimension.table, rows)
    history = history_table(dimension)
    audit = audit_table(dimension)
    if not (draft.has(history) or draft.has(audit)):
        return
    changes = materialize(compare(before, after, dimension).filter("action != 'keep'"))
    if draft.has(audit):
        draft.append(audit, field_changes(changes, dimension))
    if draft.has(history):
        versions = draft.read(history)
        is_deleted = F.col("action") == "delete"
        keys = versions.select(dimension.key).distinct()
        live = keys.join(changes.filter(is_deleted), dimension.key, "left_anti")
        changed = changes.filter(~is_deleted).select("new.*")
        draft.replace(
            history, add_versions(versions, changed, live, dimension, datetime.now())
        )
