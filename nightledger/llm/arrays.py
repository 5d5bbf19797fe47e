"""NumPy and Arrow helpers shared by the operators' executor-side code."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# The two multipliers of the SplitMix64 finaliser.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


class EncodedSplits(NamedTuple):
    """Dictionary-encoded text splits: text ``n`` is ``distinct[codes[offsets[n]:offsets[n + 1]]]``.

    Python code only needs to process the distinct pieces, which are a small fraction of the total.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, pieces: pa.Array, offsets: np.ndarray) -> EncodedSplits:
        encoded = pieces.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def totals(self, piece_values: np.ndarray) -> np.ndarray:
        """Sum the values of each text's pieces, given one integer per distinct piece."""
        return np.diff(lengths_to_offsets(piece_values[self.codes])[self.offsets])


def split_words(texts: pa.StringArray) -> EncodedSplits:
    """Split texts into words on ASCII whitespace (U+0020 and U+0009 to U+000D)."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return EncodedSplits.of(
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:])
    return np.flatnonzero(is_first)


def positions_in_runs(values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    starts = run_starts(values)
    return np.arange(len(values)) - np.repeat(
        starts, np.diff(starts, append=len(values))
    )


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary view of the values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_python_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_values(values: pa.Array) -> np.ndarray:
    """Hash each string or binary value to a uint64 that is stable across processes."""
    items = to_python_list(values.cast(pa.binary()))
    return np.fromiter(map(xxh3_64_intdigest, items), np.uint64, len(items))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``width`` hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for shift in range(1, width):
        combined *= _MIX_MULTIPLIERS[0]
        combined += hashes[shift : shift + n_windows]
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that decorrelates 64-bit integers."""
    mixed = values.astype(np.uint64)
    for multiplier, shift in zip(_MIX_MULTIPLIERS, (30, 27)):
        mixed = (mixed ^ (mixed >> shift)) * multiplier
    return mixed ^ (mixed >> 31)


def with_columns(table: pa.Table, **columns) -> pa.Table:
    """Return a table with the given columns appended, or replaced at their existing positions."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
