"""Pre-tokenization: split text into the segments that a byte-level BPE encodes independently."""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from functools import cache
from inspect import ismethod
from itertools import islice
from typing import Generic, TypeVar
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from nightledger.llm.arrays import EncodedSplits, pack_runs

T = TypeVar("T")

# The regex that the vocabularies were trained with. ``Pretokenizer`` produces the same splits.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)
# Maximum number of bytes read past a position.
_LOOKAHEAD = 3


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    Uses the tokenizer library's regex engine because Python's uses a different Unicode version.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for class_id, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for chunk in np.array_split(code_points, 32):
            matched = class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
            classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = class_id
    return classes


class Pretokenizer:
    """Vectorised equivalent of ``SPLIT_PATTERN`` that avoids per-match Python overhead."""

    def __init__(self) -> None:
        self._classes = _character_classes()

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each UTF-8 byte to the class of the character it belongs to."""
        classes = self._classes[:256][data]
        lead_positions = np.flatnonzero(data >= 0xC0)
        lengths = 2 + (data[lead_positions] >= 0xE0) + (data[lead_positions] >= 0xF0)
        for length in (2, 3, 4):
            starts = lead_positions[lengths == length]
            code_points = (data[starts] & (0x7F >> length)).astype(np.int32)
            for i in range(1, length):
                code_points = code_points << 6 | data[starts + i] & 0x3F
            classes[starts[:, None] + np.arange(length)] = self._classes[
                code_points, None
            ]
        return classes

    def split(self, texts: pa.StringArray) -> EncodedSplits:
        """Split a batch of non-null texts into pre-tokens, returned as UTF-8 bytes."""
        _, offsets, data_buffer = texts.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
        size = offsets[-1] - offsets[0]
        data = np.zeros(size + _LOOKAHEAD, np.uint8)
        data[:size] = np.frombuffer(data_buffer, np.uint8, size, offsets[0])
        offsets = offsets - offsets[0]
        classes = self._byte_classes(data)
        is_text_boundary = np.zeros(len(data), bool)
        is_text_boundary[offsets] = True

        # Start a new pre-token wherever the character class changes.
        is_split = is_text_boundary.copy()
        is_split[1:] |= classes[1:] != classes[:-1]
        # Split off the last character of a whitespace run. An ASCII space joins the next pre-token.
        is_space = classes == _SPACE
        last_spaces = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:]
        )
        is_split[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
        while (is_continuation := data[last_spaces] & 0xC0 == 0x80).any():
            last_spaces -= is_continuation
        is_split[last_spaces] = True
        # An apostrophe that starts a pre-token is grouped with its contraction suffix.
        apostrophes = np.flatnonzero(is_split & (data == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (data[matches + i] == letter) & ~is_text_boundary[matches + i]
                ]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

        splits = np.flatnonzero(is_split[: size + 1])
        return EncodedSplits.of(
            pack_runs(data, splits), np.searchsorted(splits, offsets)
        )


class PretokenCache(Generic[T]):
    """Per-worker cache of values computed for short pre-tokens, up to ``capacity`` entries."""

    _LONGEST = 48

    def __init__(self, compute: Callable[[list[bytes]], Sequence[T]], capacity: int):
        # A reference cycle with the owner would keep both alive in a reused worker after the job.
        self._compute = WeakMethod(compute) if ismethod(compute) else lambda: compute
        self._capacity = capacity
        self._known: dict[bytes, T] = {}

    def get(self, pretokens: list[bytes]) -> list[T]:
        """Return the values for a list of distinct pre-tokens, computing any cache misses."""
        values = list(map(self._known.get, pretokens))
        compute = self._compute()
        misses = [i for i, value in enumerate(values) if value is None]
        for i, value in zip(
            misses, compute([pretokens[i] for i in misses]), strict=True
        ):
            values[i] = value
            if len(pretokens[i]) <= self._LONGEST:
                self._known[pretokens[i]] = value
        if len(self._known) > self._capacity:
            # Frequent pre-tokens tend to appear first, so keep the older half and evict the rest.
            self._known = dict(islice(self._known.items(), self._capacity // 2))
        return values
