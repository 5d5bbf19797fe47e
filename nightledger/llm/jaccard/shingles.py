"""Word shingle sets, represented as sorted arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_128_digest

from nightledger.llm.arrays import (
    hash_values,
    hash_windows,
    lengths_to_run_ids,
    run_starts,
    split_words,
)

ShingleSets = Sequence[np.ndarray]
# Maximum number of cells in an indicator matrix block that is multiplied at once.
_MATRIX_CELLS = 1 << 22


def shingle_sets(texts: pa.StringArray, width: int) -> list[np.ndarray]:
    """Return the hashes of each text's distinct ``width``-word shingles, after ASCII lowercasing.

    A text with fewer words yields one shingle, and a text without words yields none.
    """
    vocabulary, codes, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    # Zero-pad after each text so that a short text still forms one full shingle.
    gaps = (width - 1) * np.arange(len(texts) + 1)
    padded = np.zeros(len(codes) + gaps[-1], np.uint64)
    padded[np.arange(len(codes)) + np.repeat(gaps[:-1], n_words)] = hash_values(
        vocabulary
    )[codes]
    shingles = hash_windows(padded, width)
    starts = (offsets + gaps)[:-1]
    ends = starts + np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    ordered = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[run_starts(hashes)] for hashes in ordered]


def set_digests(sets: ShingleSets) -> pa.BinaryArray:
    return pa.array([xxh3_128_digest(hashes) for hashes in sets], pa.binary())


def set_sizes(sets: ShingleSets) -> np.ndarray:
    return np.fromiter(map(len, sets), np.int64, len(sets))


def intersection_sizes(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the exact intersection size of every left set with every right set.

    Computed as the product of two indicator matrices, with a column per shingle on both sides.
    """
    shingles = np.concatenate([*left, *right])
    order = np.argsort(shingles)
    set_idx = lengths_to_run_ids(set_sizes([*left, *right]))[order]
    starts = run_starts(shingles[order])
    first = np.minimum.reduceat(set_idx, starts)
    last = np.maximum.reduceat(set_idx, starts)
    shared = np.flatnonzero((first < len(left)) & (last >= len(left)))
    # Order columns by the first set containing them, so each block involves few unrelated sets.
    columns = np.full(len(starts), -1)
    columns[shared[np.argsort(first[shared])]] = np.arange(len(shared))
    columns = np.repeat(columns, np.diff(starts, append=len(shingles)))
    order = np.argsort(columns)
    set_idx, columns = set_idx[order], columns[order]

    counts = np.zeros((len(left), len(right)), np.int32)
    width = max(min(_MATRIX_CELLS // (len(left) + len(right)), len(shared)), 1)
    for start, end in pairwise(
        np.searchsorted(columns, range(0, len(shared) + width, width))
    ):
        in_block = np.bincount(set_idx[start:end], minlength=len(left) + len(right)) > 0
        block = np.zeros((in_block.sum(), width), np.float32)
        block[
            np.cumsum(in_block)[set_idx[start:end]] - 1, columns[start:end] % width
        ] = 1
        left_block, right_block = np.split(block, [in_block[: len(left)].sum()])
        counts[np.ix_(*np.split(in_block, [len(left)]))] += (
            left_block @ right_block.T
        ).astype(np.int32)
    return counts


def jaccard_similarities(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Return the Jaccard similarity of every left-right pair. All sets must be non-empty.

    Division is correctly rounded, so a similarity of exactly 4/5 meets a threshold of 0.8.
    """
    intersections = intersection_sizes(left, right)
    unions = np.add.outer(set_sizes(left), set_sizes(right), dtype=float)
    unions -= intersections
    return np.divide(intersections, unions, out=unions)
