"""An exact edit-distance self-join that uses blocking to avoid all-pairs comparison.

If a string is split into three segments, two edits leave at least one intact (Li, Deng, Wang and
Feng, "Pass-Join"). Strings are therefore grouped into *blocks* by segment and compared only within
a block. Names share segments far more often than random text, so oversized blocks are split
recursively: with the shared segment removed, a matching pair is still within two edits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

MAX_EDITS = 2
# Blocks with more candidate pairs than this are split further.
PAIRS_PER_BLOCK = 1024


def _build_block_entries(texts: DataFrame) -> DataFrame:
    """Emit each string as a pair's shorter side, and as its longer side per length difference.

    ``extra`` holds the length difference, from 0 to ``MAX_EDITS``.
    """
    roles = [(True, 0), *((False, length_diff) for length_diff in range(MAX_EDITS + 1))]
    role = F.inline(
        F.array(
            *(
                F.struct(F.lit(is_shorter), F.lit(length_diff))
                for is_shorter, length_diff in roles
            )
        )
    )
    shorter_length = F.length("text") - F.col("extra")
    return (
        texts.select("group", "text", role.alias("is_shorter", "extra"))
        .filter(shorter_length >= 0)
        .withColumns(
            {"block": F.xxhash64("group", shorter_length), "rest": F.col("text")}
        )
    )


def _split_blocks(entries: DataFrame) -> DataFrame:
    """Explode each entry into one sub-block per segment and offset that edits can shift it to."""
    remainder = F.col("rest")
    length_diff = F.col("extra")
    length = F.length(remainder) - length_diff
    first_split = (length / 3).cast("int")
    second_split = (length * 2 / 3).cast("int")

    def build_segment(
        index: int, start: Column, size: Column, is_valid: Column
    ) -> Column:
        fields = {
            "number": F.lit(index),
            "start": start,
            "size": size,
            "possible": is_valid,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    # The middle segment is needed only when each end has one edit, which shifts it by at most one.
    middle_segments = (
        build_segment(
            1,
            first_split + shift,
            second_split - first_split,
            F.when(F.col("is_shorter"), shift == 0).otherwise(
                F.abs(length_diff - shift) <= 1
            ),
        )
        for shift in (-1, 0, 1)
    )
    prefix = build_segment(0, F.lit(0), first_split, F.lit(True))
    suffix = build_segment(
        2, second_split + length_diff, length - second_split, F.lit(True)
    )
    position = F.col("start") + 1
    return (
        entries.select("*", F.inline(F.array(prefix, *middle_segments, suffix)))
        .filter("possible AND start >= 0")
        .withColumn(
            "block",
            F.xxhash64("block", "number", F.substr(remainder, position, "size")),
        )
        .withColumn("rest", F.overlay(remainder, F.lit(""), position, "size"))
        .select(*entries.columns)
    )


def _prune_blocks(entries: DataFrame, pairs_per_block: int) -> DataFrame:
    """Drop blocks with no candidate pairs, and flag those that need splitting as ``crowded``."""
    n_pairs = F.count_if("is_shorter").cast("double") * F.count_if(~F.col("is_shorter"))
    is_splittable = F.max(F.length("rest") - F.col("extra")) > MAX_EDITS
    blocks = entries.groupBy("block").agg(
        ((n_pairs > 0) & (F.min("text") != F.max("text"))).alias("promising"),
        ((n_pairs > pairs_per_block) & is_splittable).alias("crowded"),
    )
    return materialize(
        lookup_join(entries, blocks.filter("promising").drop("promising"), "block")
    )


def _common_prefix_length(text: Column) -> Column:
    """Compute a group's longest common prefix length by comparing its min and max strings."""
    min_chars = F.split(F.min(text), "")
    max_chars = F.split(F.max(text), "")
    char_matches = F.zip_with(min_chars, max_chars, lambda a, b: a.eqNullSafe(b))
    return F.array_position(F.array_append(char_matches, False), False) - 1


def _trim_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip each block's common prefix and suffix, which preserves edit distances.

    Segments taken from a common affix would duplicate the block instead of splitting it.
    """
    remainder = F.col("rest")
    min_length = F.min(F.length(remainder) - F.col("extra"))
    prefix_length = F.least(_common_prefix_length(remainder), min_length)
    suffix_length = F.least(
        _common_prefix_length(F.reverse(remainder)), min_length - prefix_length
    )
    affix_lengths = entries.groupBy("block").agg(
        prefix_length.alias("head"), suffix_length.alias("tail")
    )
    trimmed_text = F.expr(
        "substr(rest, int(head + 1), int(length(rest) - head - tail))"
    )
    trimmed = lookup_join(entries, affix_lengths, "block").withColumn(
        "rest", trimmed_text
    )
    return trimmed.select(*entries.columns).distinct()


def _find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return the pairs in each block whose remaining text is at most ``MAX_EDITS`` edits apart."""
    shorter = entries.filter("is_shorter").selectExpr(
        "block", "group", "text text_a", "rest rest_a"
    )
    longer = entries.filter("NOT is_shorter").withColumnRenamed("text", "text_b")
    return (
        lookup_join(longer, shorter, ["block", "group"])
        .filter("extra > 0 OR text_a < text_b")
        .filter(F.levenshtein("rest_a", "rest", MAX_EDITS) >= 0)
        .select("group", "text_a", "text_b")
    )


def find_similar_pairs(
    texts: DataFrame, pairs_per_block: int = PAIRS_PER_BLOCK
) -> DataFrame:
    """Find all unique pairs of strings in the same group with an edit distance of one or two.

    ``texts`` must contain distinct (``group``, ``text``) rows. Returns ``group``, ``text_a``,
    ``text_b`` and ``distance``. ``pairs_per_block`` trades block splitting against pairwise
    comparison and does not affect the result.
    """
    pending = _build_block_entries(texts)
    candidate_dfs = []
    while True:
        entries = _prune_blocks(_split_blocks(pending), pairs_per_block)
        candidate_dfs.append(_find_candidate_pairs(entries.filter("NOT crowded")))
        oversized = entries.filter("crowded").drop("crowded")
        if oversized.isEmpty():
            break
        pending = _trim_common_affixes(oversized)
    # Materialize first so full strings are compared once per pair, not once per shared block.
    pairs = materialize(reduce(DataFrame.union, candidate_dfs).distinct())
    distance = F.levenshtein("text_a", "text_b", MAX_EDITS)
    return pairs.withColumn("distance", distance).filter("distance > 0")
