"""Helpers for adding columns to a DataFrame without column name collisions."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from nightledger.storage.scratch import ship_package

# Bytes of text processed at a time. This bounds task memory regardless of Spark's batch size.
_SLICE_BYTES = 4 << 20
# Per-row overhead added to the text size, which caps a slice at 8,192 rows.
_ROW_BYTES = 512


def pack_rows(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid collisions, and add working columns."""
    aliased_cols = (column.alias(name) for name, column in working_cols.items())
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_rows(df: DataFrame, **added: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``added``, replacing columns of the same name."""
    passthrough_names = (
        name for name in df.schema["row"].dataType.names if name.lower() not in added
    )
    # Use a separate select so input column names can't shadow those in the added expressions.
    computed_df = df.select(
        "row", *(column.alias(name) for name, column in added.items())
    )
    return computed_df.select(
        *(computed_df["row"][name].alias(name) for name in passthrough_names), *added
    )


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _release_memory() -> None:
    """Return freed memory held by the Arrow and libc allocators to the OS."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of a few megabytes on row boundaries. The last column must be text.

    Workers are reused, so memory is released before and after to keep one task's peak usage from
    carrying over to the next.
    """
    _release_memory()
    for batch in batches:
        row_sizes = pc.binary_length(batch.columns[-1]).to_numpy() + _ROW_BYTES
        slice_ids = np.cumsum(row_sizes) // _SLICE_BYTES
        slice_starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*slice_starts, len(batch)]):
            yield batch.slice(start, end - start)
    _release_memory()


def map_texts(
    df: DataFrame,
    text: str | Column,
    transform: Callable[[pa.StringArray], Sequence[pa.Array]],
    added: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns ``transform`` returns for each text slice; ``added`` is their DDL schema."""

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[pa.Array]]:
        for batch in slice_text_batches(batches):
            *passthrough_cols, texts = batch.columns
            yield [*passthrough_cols, *transform(texts.cast(pa.string()))]

    return map_last_column(df, sanitize_text(text), transform_batches, added, drop)


def map_last_column(
    df: DataFrame,
    input_col: Column,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[list[pa.Array]]],
    added: str,
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append ``input_col``, then apply ``transform`` to replace it with the ``added`` columns.

    Columns in ``drop`` are pruned before the rows are sent to Python.
    """
    ship_package(df.sparkSession)
    added_schema = StructType.fromDDL(added)
    passthrough_indices = [
        i
        for i, name in enumerate(df.columns)
        if name.lower() not in (*added_schema.names, *drop)
    ]
    fields = [*(df.schema[i] for i in passthrough_indices), *added_schema]
    positional_schema = StructType(
        [StructField(f"c{i}", field.dataType) for i, field in enumerate(fields)]
    )
    source_df = df.select("*", input_col).toDF(
        *(f"c{i}" for i in range(len(df.columns))), "given"
    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(columns, positional_schema.names)

    result_df = source_df.select(
        *(f"c{i}" for i in passthrough_indices), "given"
    ).mapInArrow(map_batches, positional_schema)
    return result_df.toDF(*(field.name for field in fields))
