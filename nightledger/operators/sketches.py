"""Sketches with known error bounds that Spark does not provide in distributed form."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce
from operator import and_

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize
from nightledger.storage.sizes import fits_broadcast

# Sixteen values per block of four 64-bit words gives a false positive rate of about 0.15%.
BLOOM_WORDS = ("word_0", "word_1", "word_2", "word_3")
_VALUES_PER_BLOCK = 16
_COUNTS_PER_MERGE = 200_000

# Drops rows that cannot match a lookup table, with no false negatives.
KeyPrefilter = Callable[[DataFrame], DataFrame]


def frequent_values(df: DataFrame, share: float, error: float) -> DataFrame:
    """Find each string column's heavy hitters: values that occur in at least ``share`` of the rows.

    Each task keeps a Misra-Gries summary of ``1 / error`` counters, and only those are shuffled.
    ``n_estimate`` never overcounts, and undercounts by at most ``error * n_total``. Values with a
    frequency as low as ``share - error`` may also be returned.
    """
    columns = df.columns
    n_counters = math.ceil(1 / error)
    merge_threshold = _COUNTS_PER_MERGE

    def merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(partial_counts)
            .group_by("value", False)
            .aggregate([("n", "sum")])
        )
        counts = sums["n_sum"]
        if len(counts) > n_counters:
            decrement = pc.min(counts.take(pc.top_k_unstable(counts, n_counters + 1)))
            counts = pc.subtract(counts, decrement)
        return pa.table({"value": sums["value"], "n": counts}).filter(
            pc.greater(counts, 0)
        )

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts_by_column: dict[str, list[pa.Table]] = {}
        for batch in batches:
            for column in columns:
                counts = batch[column].drop_null().value_counts().flatten()
                partial_counts = counts_by_column.setdefault(column, [])
                partial_counts.append(pa.table(counts, names=["value", "n"]))
                if sum(map(len, partial_counts)) > merge_threshold:
                    counts_by_column[column] = [merge_counts(partial_counts)]
        for column, partial_counts in counts_by_column.items():
            summary = merge_counts(partial_counts)
            yield from summary.append_column(
                "name", pa.repeat(column, len(summary))
            ).to_batches()

    n_total = df.count()
    return (
        df.mapInArrow(summarise_partition, "value string, n bigint, name string")
        .groupBy("name", "value")
        .agg(F.sum("n").alias("n_estimate"))
        .filter(F.col("n_estimate") >= (share - error) * n_total)
        .withColumn("n_total", F.lit(n_total).cast("bigint"))
    )


def bloom_block_count(n_values: int) -> int:
    """Return the number of Bloom filter blocks needed for ``n_values`` distinct values."""
    return n_values // _VALUES_PER_BLOCK + 1


def _bloom_block_index(column: str, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(n_blocks))


def _bloom_bit_masks(column: str) -> dict[str, Column]:
    """Return masks for the two bits that a value sets in each word of its block."""
    hash_expr = f"xxhash64({column}, 'bits')"

    def build_bit_expr(index: int) -> str:
        return f"shiftleft(1L, int(shiftright({hash_expr}, {6 * index}) & 63))"

    return {
        word: F.expr(f"{build_bit_expr(2 * i)} | {build_bit_expr(2 * i + 1)}")
        for i, word in enumerate(BLOOM_WORDS)
    }


def build_bloom_filter(df: DataFrame, column: str, n_blocks: int) -> DataFrame:
    """Build a split-block Bloom filter as a table of ``block`` and its words (2.5 bytes per value).

    The table is distributed and probed with joins, so it need not fit in one machine's memory.
    """
    blocks = df.dropna(subset=column).groupBy(
        _bloom_block_index(column, n_blocks).alias("block")
    )
    return blocks.agg(
        *(F.bit_or(mask).alias(word) for word, mask in _bloom_bit_masks(column).items())
    )


def probe_bloom_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, n_blocks: int
) -> DataFrame:
    """Add ``maybe_present``: true for inserted values and rare false positives, false for null."""
    word_matches = (
        F.col(word).bitwiseAND(mask) == mask
        for word, mask in _bloom_bit_masks(column).items()
    )
    indexed = df.withColumn(
        "block", F.when(F.col(column).isNotNull(), _bloom_block_index(column, n_blocks))
    )
    return lookup_join(indexed, bloom_filter, "block", "left").select(
        *df.columns,
        F.coalesce(reduce(and_, word_matches), F.lit(False)).alias("maybe_present"),
    )


def build_key_prefilter(
    lookup: DataFrame, on: str, folder: str | None = None, store: bool = False
) -> KeyPrefilter:
    """Build a join key prefilter for a materialized lookup, valid while scratch ``folder`` exists.

    A Bloom filter is about 20 times smaller than its lookup. If the lookup is too large to
    broadcast but the filter fits, it drops non-matching rows before the shuffle. Otherwise the
    prefilter is a no-op.

    With ``store``, rows that pass the filter are written to scratch storage. A join then reads only
    those rows to detect hot keys, instead of filtering the full input a second time.
    """

    def filter_candidates(df: DataFrame) -> DataFrame:
        probed = probe_bloom_filter(df, on, bloom_filter, n_blocks)
        candidates = probed.filter("maybe_present").drop("maybe_present")
        return materialize(candidates) if store else candidates

    if not fits_broadcast(lookup):
        n_blocks = bloom_block_count(lookup.count())
        bloom_filter = materialize(
            build_bloom_filter(lookup, on, n_blocks), folder=folder
        )
        if fits_broadcast(bloom_filter):
            return filter_candidates
    return lambda df: df


def selective_join(
    df: DataFrame, lookup: DataFrame, on: str, prefilter: KeyPrefilter | None = None
) -> DataFrame:
    """Perform an exact inner join with a materialized lookup that most rows do not match.

    Joins against the same lookup can share a prefilter from ``build_key_prefilter``.
    """
    prefilter = prefilter or build_key_prefilter(lookup, on)
    return lookup_join(prefilter(df), lookup, on)
