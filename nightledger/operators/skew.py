"""Salted joins that distribute hot keys across tasks.

Adaptive query execution splits skewed joins only for certain plan shapes, and not when one side is
an aggregate, which is the usual case here. These joins therefore salt hot keys explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.session import shuffle_partitions
from nightledger.storage.scratch import materialize
from nightledger.storage.sizes import fits_broadcast, all_inputs_fit_broadcast

SALT = "_salt"
# Fraction of rows sampled to detect hot keys. Affects only partitioning, never results.
PROBE_SETTING = "spark.nightledger.skew.probeFraction"
# Salts are hash-partitioned, so the load is balanced only if each partition gets several.
_SHARES_PER_PARTITION = 8


class HotKeys:
    """Detects skewed keys in ``rows`` and determines how many salts each one needs.

    The row count is divided into a fixed number of equal shares, and a key gets one salt per share
    it occupies. There are always fewer hot keys than shares, which bounds the broadcast size
    regardless of data volume.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._keys = list(keys)
        self._ways = None if all_inputs_fit_broadcast(rows) else self._measure(rows)

    def __bool__(self) -> bool:
        return self._ways is not None

    def _measure(self, rows: DataFrame) -> DataFrame | None:
        spark = rows.sparkSession
        n_shares = shuffle_partitions(spark) * _SHARES_PER_PARTITION
        sample = rows.select(*self._keys).sample(
            float(spark.conf.get(PROBE_SETTING, "0.01")), 0
        )
        key_counts = sample.groupBy(*self._keys).count()
        sample_size = key_counts.agg(F.sum("count")).scalar()
        salt_counts = key_counts.select(
            *(F.col(key).alias(f"_hot_{key}") for key in self._keys),
            F.ceil(F.col("count") / sample_size * n_shares).cast("int").alias("_ways"),
        )
        hot_keys = materialize(salt_counts.filter("_ways > 1"))
        return None if hot_keys.isEmpty() else hot_keys

    def _with_ways(self, df: DataFrame) -> DataFrame:
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_hot_{key}")) for key in self._keys
        ]
        return df.join(F.broadcast(self._ways), join_condition, "left").fillna(
            {"_ways": 1}
        )

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign each row one of its key's salts.

        Salts are stable across task retries, and vary by partition to spread out duplicate rows.
        """
        if not self:
            return rows.withColumn(SALT, F.lit(0))
        # Spark cannot hash map columns, so convert them to JSON first.
        hashable_cols = (
            F.to_json(name) if "map<" in dtype else name for name, dtype in rows.dtypes
        )
        row_hash = F.hash(*hashable_cols).cast("bigint") + F.spark_partition_id()
        return self._with_ways(rows).select(
            *rows.columns, F.pmod(row_hash, "_ways").alias(SALT)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate each lookup row once for each of its key's salts."""
        if not self:
            return lookup.withColumn(SALT, F.lit(0))
        salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
        return self._with_ways(lookup).select(*lookup.columns, salts.alias(SALT))


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Perform ``rows.join(lookup, on, how)``, handling skewed keys in ``rows``, including null.

    A lookup within the broadcast threshold is left for Spark to broadcast. Larger lookups use a
    shuffle join with hot keys salted. ``profile`` is an optional DataFrame for hot key detection
    that has the same keys as ``rows`` but is cheaper to compute.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the replicated lookup rows")
    join_keys = [on] if isinstance(on, str) else list(on)
    profile = rows if profile is None else profile
    can_skew = not (all_inputs_fit_broadcast(profile) or fits_broadcast(lookup))
    if can_skew and (hot_keys := HotKeys(profile, join_keys)):
        return (
            hot_keys.scatter(rows)
            .join(hot_keys.replicate(lookup), [*join_keys, SALT], how)
            .drop(SALT)
        )
    return rows.join(lookup, join_keys, how)


def find_childless_parents(
    parents: DataFrame, children: DataFrame, on: str
) -> DataFrame:
    """Return parents with no children. Parent keys must be unique; child keys may be skewed."""
    return parents.join(children.select(on).distinct(), on, "left_anti")


def skew_left_join(parents: DataFrame, children: DataFrame, on: str) -> DataFrame:
    """Perform ``parents.join(children, on, "left")``, handling skewed keys in ``children``."""
    unmatched_parents = lookup_join(
        parents, children.select(on).distinct(), on, "left_anti"
    )
    return unmatched_parents.unionByName(
        lookup_join(children, parents, on), allowMissingColumns=True
    )
