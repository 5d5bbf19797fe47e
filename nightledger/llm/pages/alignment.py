"""Align two pages' lines by longest common subsequence (LCS), in linear space."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def _lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == line)), out=row[1:]
        )
    return row


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the length of the common prefix."""
    min_length = min(len(left), len(right))
    return int(np.argmax(np.append(left[:min_length] != right[:min_length], True)))


def _hirschberg_align(
    left: np.ndarray, right: np.ndarray, offset: int
) -> Iterator[int]:
    """Yield LCS positions using Hirschberg's algorithm, matching common prefix and suffix first."""
    n_prefix = _common_prefix_length(left, right)
    n_suffix = _common_prefix_length(left[n_prefix:][::-1], right[n_prefix:][::-1])
    yield from range(offset, offset + n_prefix)
    left = left[n_prefix : len(left) - n_suffix]
    right = right[n_prefix : len(right) - n_suffix]
    offset = offset + n_prefix
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and len(right):
        mid = len(left) // 2
        split = np.argmax(
            _lengths(left[:mid], right) + _lengths(left[mid:][::-1], right[::-1])[::-1]
        )
        yield from _hirschberg_align(left[:mid], right[:split], offset)
        yield from _hirschberg_align(left[mid:], right[split:], offset + mid)
    yield from range(offset + len(left), offset + len(left) + n_suffix)


def lcs_positions(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the positions in ``left`` of an LCS of two lists of line hashes."""
    if not (common := set(left).intersection(right)):
        return []
    positions = [position for position, line in enumerate(left) if line in common]
    right_common = np.array([line for line in right if line in common])
    return [
        positions[i]
        for i in _hirschberg_align(
            np.array([left[i] for i in positions]), right_common, 0
        )
    ]
