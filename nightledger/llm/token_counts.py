"""Exact, partition-local token counting for a byte-level BPE tokenizer.

A text's token count is the sum of its pre-tokens' token counts, which are looked up in two tiers: a
broadcast hash table of the corpus's frequent pre-tokens, then a per-worker cache. Only pre-tokens
that miss both are encoded. Neither texts nor their pre-tokens are shuffled.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nightledger.llm.arrays import (
    EncodedSplits,
    hash_values,
    lengths_to_offsets,
    to_python_list,
)
from nightledger.llm.frames import map_texts, slice_text_batches, sanitize_text
from nightledger.llm.pretokens import PretokenCache, Pretokenizer
from nightledger.storage.scratch import ship_package

# Byte-level BPE vocabularies map these bytes to themselves, and the rest to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_UNPRINTABLE_BYTE_MAP = {
    byte: 0x100 + n
    for n, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
}
# Longer pre-tokens are excluded from the table so that each token count fits in a byte.
_MAX_TABLE_PRETOKEN_LENGTH = 48
_SUMMARIES_PER_MERGE = 4


class LengthTable:
    """Open-addressing hash table from 64-bit pre-token hash to token count.

    Uses nine bytes per slot and a load factor of at most 0.5.
    """

    def __init__(self, pretokens: pa.Array, lengths: Iterable[int]):
        self._mask = (1 << (2 * len(pretokens) - 1).bit_length()) - 1
        self._keys = np.zeros(self._mask + 1, np.uint64)
        # No pre-token is empty, so a length of 0 marks a free slot.
        self._lengths = np.zeros(self._mask + 1, np.uint8)
        for key, length in zip(hash_values(pretokens).tolist(), lengths, strict=True):
            slot = key & self._mask
            while self._lengths[slot]:
                slot = (slot + 1) & self._mask
            self._keys[slot], self._lengths[slot] = key, length

    def get(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token, or 0 if it is not in the table."""
        keys = hash_values(pretokens)
        result = np.zeros(len(pretokens), np.int64)
        pending = np.arange(len(keys))
        slots = keys & self._mask
        while len(pending):
            lengths = self._lengths[slots]
            is_hit = self._keys[slots] == keys[pending]
            result[pending[is_hit]] = lengths[is_hit]
            is_collision = ~is_hit & (lengths > 0)
            pending = pending[is_collision]
            slots = (slots[is_collision] + 1) & self._mask
        return result


class TokenCounter:
    """A picklable token counter that loads its ``tokenizer.json`` definition once per worker."""

    def __init__(self, tokenizer_json: str, cache_size: int = 400_000):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            config["normalizer"]
            or (config["model"].get("type"), pre_tokenizer.get("type"))
            != ("BPE", "ByteLevel")
            or config["model"].get("dropout")
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(
                tok["single_word"] or tok["lstrip"] or tok["rstrip"]
                for tok in added_tokens
            )
        ):
            raise ValueError(
                "only a plain byte-level BPE can be counted pre-token by pre-token"
            )
        self._definition = tokenizer_json
        self._cache_size = cache_size
        self._splitter = Pretokenizer()
        self._special = sorted(
            (tok["content"] for tok in added_tokens), key=len, reverse=True
        )

    @classmethod
    def from_file(cls, path: str | Path) -> TokenCounter:
        """Load a ``tokenizer.json`` file. Executors don't need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def __getstate__(self) -> dict:
        return {k: v for k, v in vars(self).items() if k not in ("_model", "_cache")}

    @cached_property
    def _model(self):
        return Tokenizer.from_str(self._definition).model

    @cached_property
    def _cache(self) -> PretokenCache[int]:
        return PretokenCache(self.measure, self._cache_size)

    def measure(self, pretokens: list[bytes]) -> list[int]:
        """Encode each pre-token and return its token count."""
        tokenize = self._model.tokenize
        return [
            len(tokenize(p.decode("latin-1").translate(_UNPRINTABLE_BYTE_MAP)))
            for p in pretokens
        ]

    def split(self, texts: pa.StringArray) -> tuple[EncodedSplits, np.ndarray]:
        """Return each text's pre-tokens, excluding special tokens, and its special token count."""
        if not any(
            pc.any(pc.match_substring(texts, tok)).as_py() for tok in self._special
        ):
            return self._splitter.split(texts), np.zeros(len(texts), np.int64)
        special_pattern = re.compile("|".join(map(re.escape, self._special)))
        parts_per_text = [special_pattern.split(text) for text in to_python_list(texts)]
        n_parts = np.array([len(parts) for parts in parts_per_text])
        splits = self._splitter.split(pa.array(parts_per_text).values)
        return (
            splits._replace(offsets=splits.offsets[lengths_to_offsets(n_parts)]),
            n_parts - 1,
        )

    def count(self, texts: pa.StringArray, table: LengthTable) -> np.ndarray:
        pretokens, n_special = self.split(texts)
        lengths = table.get(pretokens.distinct)
        is_miss = lengths == 0
        lengths[is_miss] = self._cache.get(
            to_python_list(pretokens.distinct.filter(is_miss))
        )
        return pretokens.totals(lengths) + n_special


def _merge_top_counts(
    counts: Iterable[pa.Table], size: int
) -> Iterator[pa.RecordBatch]:
    """Merge (``pretoken``, ``n``) tables into one row of the approximate top ``size`` counts."""

    def merge_top_k(tables: list[pa.Table]) -> pa.Table:
        sums = (
            pa.concat_tables(tables)
            .group_by("pretoken", False)
            .aggregate([("n", "sum")])
        )
        top = sums.take(pc.top_k_unstable(sums["n_sum"], size))
        return pa.table({"pretoken": top["pretoken"], "n": top["n_sum"]})

    pending: list[pa.Table] = []
    for partial_counts in filter(len, counts):
        pending.append(partial_counts)
        if len(pending) > _SUMMARIES_PER_MERGE:
            pending = [merge_top_k(pending)]
    if pending:
        top = merge_top_k(pending)
        lists = [
            pa.ListArray.from_arrays([0, len(top)], c.combine_chunks())
            for c in top.columns
        ]
        yield pa.record_batch(lists, top.column_names)


def build_length_table(
    docs: DataFrame, counter: TokenCounter, *, text: str = "text", size: int = 1 << 16
) -> LengthTable:
    """Build a lookup table of the approximate top ``size`` pre-tokens, reusable across runs.

    Each task emits one summary of at most ``size`` counts, and these are merged by tree
    aggregation. The table's contents affect only the lookup hit rate, never the token counts.
    """
    spark = docs.sparkSession
    schema = "pretoken array<binary>, n array<bigint>"
    ship_package(spark)
    counter_bc = spark.sparkContext.broadcast(counter)

    def count_pretokens(texts: pa.StringArray) -> pa.Table:
        (distinct, codes, _), _ = counter_bc.value.split(texts.cast(pa.string()))
        counts = pa.table({"pretoken": distinct, "n": np.bincount(codes)})
        return counts.filter(
            pc.less_equal(pc.binary_length(distinct), _MAX_TABLE_PRETOKEN_LENGTH)
        )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_top_counts(
            (count_pretokens(batch[0]) for batch in slice_text_batches(batches)), size
        )

    def merge_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        tables = (
            pa.table({"pretoken": pretokens.values, "n": n.values})
            for pretokens, n in rows
        )
        return _merge_top_counts(tables, size)

    summaries = docs.select(sanitize_text(text).alias("text")).mapInArrow(
        summarise, schema
    )
    for n_partitions in (spark.sparkContext.defaultParallelism, 1):
        summaries = summaries.repartition(n_partitions).mapInArrow(
            merge_summaries, schema
        )
    top_pretokens = (
        summaries.select(F.explode("pretoken")).toArrow()[0].combine_chunks()
    )
    return LengthTable(top_pretokens, counter.measure(to_python_list(top_pretokens)))


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    *,
    text: str = "text",
    table: LengthTable | None = None,
) -> DataFrame:
    """Add an ``n_tokens`` column for each full text. If omitted, ``table`` is built from ``docs``.

    No BOS or EOS tokens are added, and each special token in a text counts as one token. Null and
    empty texts have 0 tokens. Rows are counted independently, so duplicates are preserved and empty
    input returns an empty DataFrame.
    """
    table = table or build_length_table(docs, counter, text=text)
    state_bc = docs.sparkSession.sparkContext.broadcast((counter, table))

    def count_batch(texts: pa.StringArray) -> list[pa.Array]:
        worker_counter, length_table = state_bc.value
        return [pa.array(worker_counter.count(texts, length_table))]

    return map_texts(docs, text, count_batch, "n_tokens bigint")
