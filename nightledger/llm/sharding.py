"""Sharding by weighted rendezvous hashing.

Each shard is scored from a hash of the record key and the shard id, and the record goes to the
highest-scoring shard. Scores don't depend on which other shards exist, so adding a shard, or
changing the weight of one, moves records only into or out of that shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import pack_rows, unpack_rows
from nightledger.operators.ordering import running_total

# Number of hash bits that a double can still represent exactly after adding 0.5.
_UNIFORM_BITS = 52


def shard_for_key(key: str | Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard id for a key. Shard ``n`` receives keys in proportion to ``weights[n]``.

    A weight of 0 disables a shard without renumbering the others. Keys are hashed as strings, so
    widening their type doesn't change assignments. Equal keys share a shard, and so do null keys.
    """
    if not weights or min(weights) < 0 or max(weights) == 0:
        raise ValueError("shards need weights of at least 0, and one above 0")
    key = (F.col(key) if isinstance(key, str) else key).cast("string")

    def score_shard(weight: Column, shard: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), key, shard), 64 - _UNIFORM_BITS
        )
        exponential_sample = -F.log((hash_bits + 0.5) / float(2**_UNIFORM_BITS))
        return F.struct(
            (weight / exponential_sample).alias("bid"), shard.alias("shard")
        )

    return F.array_max(F.transform(F.lit([float(w) for w in weights]), score_shard))[
        "shard"
    ]


def assign_shards(
    df: DataFrame, weights: Sequence[float], *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index per shard ordered by key hash.

    Slots are computed with prefix sums over equal-sized ranges, so no task holds a whole shard.
    Rows with duplicate or null keys get adjacent slots in an unspecified order. Empty input returns
    an empty DataFrame.
    """
    sharded = pack_rows(
        df,
        shard=shard_for_key(key, weights, seed),
        draw=F.xxhash64(F.lit(seed), F.col(key).cast("string")),
        key=F.col(key),
        # Allows a skewed key to be split across range partitions.
        origin=F.spark_partition_id(),
    )
    numbered = running_total(sharded, "shard", ["draw", "key", "origin"], F.lit(1))
    return unpack_rows(numbered, shard=F.col("shard"), slot=F.col("running") - 1)


def find_reassigned_rows(
    df: DataFrame,
    old_weights: Sequence[float],
    new_weights: Sequence[float],
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Return the rows reassigned by the new weights, with their ``old_shard`` and ``new_shard``."""
    packed = pack_rows(
        df,
        old=shard_for_key(key, old_weights, seed),
        new=shard_for_key(key, new_weights, seed),
    )
    return unpack_rows(
        packed.filter("old != new"), old_shard=F.col("old"), new_shard=F.col("new")
    )


def write_shards(
    df: DataFrame,
    path: str,
    weights: Sequence[float],
    *,
    key: str = "doc_id",
    seed: int = 0,
) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Multiple tasks can write each shard."""
    sharded = df.withColumn("shard", shard_for_key(key, weights, seed))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
