"""Overwriting merges (slowly changing dimensions of type 1), from old state to new state."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.skew import lookup_join
from nightledger.schemas import Dimension


def differs(old: Column, new: Column, attributes: Sequence[str]) -> Column:
    """Whether two structs differ in an attribute. Null equals only null."""
    return reduce(or_, (~old[name].eqNullSafe(new[name]) for name in attributes))


def _packed(rows: DataFrame, dimension: Dimension, name: str) -> DataFrame:
    return rows.select(dimension.key, F.struct(*dimension.table.columns).alias(name))


def compare(stored: DataFrame, source: DataFrame, dimension: Dimension) -> DataFrame:
    """Pair the rows of two tables with unique keys as structs ``old`` and ``new``.

    ``action`` is what would turn one into the other: insert, update, delete or keep.
    """
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "insert")
        .when(new.isNull(), "delete")
        .when(differs(old, new, dimension.attributes), "update")
        .otherwise("keep")
    )
    olds = _packed(stored, dimension, "old")
    news = _packed(source, dimension, "new")
    return olds.join(news, dimension.key, "full").withColumn("action", action)


def _overwrite(stored: DataFrame, staged: DataFrame, dimension: Dimension) -> DataFrame:
    """The stored side is only probed, so it is not shuffled when the night's changes are few."""
    join = DataFrame.join if dimension.has_primary_key else lookup_join
    old = F.struct(*dimension.table.columns)
    new = F.col("new")
    is_changed = new.isNotNull() & differs(old, new, dimension.attributes)
    return (
        join(stored, _packed(staged, dimension, "new"), dimension.key, "left")
        .select(F.when(is_changed, new).otherwise(old).alias("row"))
        .select("row.*")
    )


def _newcomers(stored: DataFrame, staged: DataFrame, dimension: Dimension) -> DataFrame:
    key = dimension.key
    if dimension.has_primary_key:
        return staged.join(stored, key, "left_anti")
    return lookup_join(staged, stored.select(key).distinct(), key, "left_anti")


def _survivors(stored: DataFrame, live: DataFrame, dimension: Dimension) -> DataFrame:
    key = dimension.key
    if dimension.has_primary_key:
        return stored.join(live, key, "left_semi")
    alive = lookup_join(stored, live.select(key).distinct(), key, "left_semi")
    return alive.unionByName(stored.filter(F.isnull(key)))


def upsert(stored: DataFrame, staged: DataFrame, dimension: Dimension) -> DataFrame:
    """Insert staged rows with a new key, and overwrite stored rows whose attributes differ.

    A row whose attributes are equal keeps its old dates. ``staged`` holds each key once. Null keys
    match nothing: staged ones are all inserted and stored ones stay.
    """
    return _overwrite(stored, staged, dimension).unionByName(
        _newcomers(stored, staged, dimension)
    )


def synchronise(
    stored: DataFrame, staged: DataFrame, live: DataFrame, dimension: Dimension
) -> DataFrame:
    """``upsert``, and delete the stored rows whose key is neither null nor found in ``live``."""
    kept = _overwrite(_survivors(stored, live, dimension), staged, dimension)
    return kept.unionByName(_newcomers(stored, staged, dimension))


def vanished(stored: DataFrame, live: DataFrame, key: str) -> DataFrame:
    """The keys that ``synchronise`` deletes, each with its ``n_rows``."""
    counts = stored.dropna(subset=key).groupBy(key).agg(F.count("*").alias("n_rows"))
    return counts.join(live.select(key).distinct(), key, "left_anti")
