"""Two-pass PII detection: fit the span model on a corpus, then apply it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import (
    pack_rows,
    map_texts,
    slice_text_batches,
    unpack_rows,
    sanitize_text,
)
from nightledger.llm.pii.labelers import LABELERS, N_TRAITS, extract_evidence
from nightledger.llm.pii.model import SpanModel, Statistic
from nightledger.llm.pii.spans import PII_PREFILTER_PATTERN, Span, find_spans
from nightledger.storage.scratch import materialize, scratch_scope, ship_package

_SPANS_DDL = "spans array<struct<kind: string, start: int, end: int, is_base: boolean>>"
_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
        }
    )
)
# Training on this many evidence rows (about 20 MB) in one process is faster than starting a job.
_ROWS_PER_PROCESS = 250_000


def _iter_candidate_texts(texts: pa.StringArray) -> Iterator[tuple[int, str]]:
    """Yield the position and content of each text that passes the PII prefilter."""
    for position in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER_PATTERN)
    ).to_pylist():
        yield position, texts[position].as_py()


def _count_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        texts = (text for _, text in _iter_candidate_texts(batch[0]))
        counts = Counter(
            extract_evidence(text, span) for text in texts for span in find_spans(text)
        )
        rows = pa.array(list(counts), pa.list_(pa.int32()))
        yield pa.record_batch(
            {"evidence": rows, "n": pa.array(counts.values(), pa.int64())}
        )


def _as_arrays(counted: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    rows = pc.list_flatten(counted["evidence"]).to_numpy()
    return rows.reshape(-1, len(LABELERS) + N_TRAITS), counted["n"].to_numpy()


def _sum_statistic(counted: DataFrame, statistic: Statistic) -> np.ndarray:
    """Sum a statistic over the evidence counts without collecting them to the driver."""
    size = len(statistic(np.zeros((0, len(LABELERS) + N_TRAITS), int), np.zeros(0)))
    statistic_bc = counted.sparkSession.sparkContext.broadcast(statistic)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (statistic_bc.value(*_as_arrays(batch)) for batch in batches),
            np.zeros(size),
        )
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "part": sums[indices]})

    partial_sums = counted.mapInArrow(sum_partition, "place bigint, part double")
    try:
        totals = (
            partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
        )
    finally:
        statistic_bc.destroy()
    return np.bincount(totals["place"].to_numpy(), totals["total"].to_numpy(), size)


def fit_span_model(
    docs: DataFrame, *, text: str = "text", rows_per_process: int = _ROWS_PER_PROCESS
) -> SpanModel:
    """Fit the span model on all spans in the corpus, without sampling or truncation.

    The texts are scanned once to count each combination of votes and features. If the result has at
    most ``rows_per_process`` rows, it is collected to the driver. Otherwise each training step is a
    distributed pass that collects only fixed-size sums. Both paths produce the same model.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(sanitize_text(text).alias("text"))
    partial_counts = texts.mapInArrow(_count_evidence, "evidence array<int>, n bigint")
    with scratch_scope(docs.sparkSession):
        counted = materialize(
            partial_counts.groupBy("evidence").agg(F.sum("n").alias("n"))
        )
        if (n_rows := counted.count()) <= rows_per_process:
            return SpanModel.fit(*_as_arrays(counted.toArrow()))
        coalesced = counted.coalesce(ceil(n_rows / rows_per_process))
        return SpanModel.fit_totals(partial(_sum_statistic, coalesced))


def detect_pii_spans(text: str, model: SpanModel) -> list[Span]:
    """Return all base spans, plus model-accepted candidates not covered by another span."""
    spans, accepted, max_end = find_spans(text), [], 0
    if not (candidates := [span for span in spans if not span.is_base]):
        return spans
    probs = dict(
        zip(
            candidates,
            model.chances(np.array([extract_evidence(text, s) for s in candidates])),
        )
    )
    for span in spans:
        if span.is_base or (probs[span] >= 0.5 and span.end > max_end):
            accepted.append(span)
            max_end = max(max_end, span.end)
    return accepted


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, max_end = [], 0
    for span in spans:
        if span.start >= max_end:
            parts += [text[max_end : span.start], f"[{span.kind.upper()}]"]
        max_end = max(max_end, span.end)
    return "".join([*parts, text[max_end:]])


def find_personal_data(
    docs: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Add the ``spans`` (kind, start, end, is_base) in each full text, sorted by start and kind.

    Offsets are in code points, and spans may overlap. Null or empty text has no spans. Rows are
    processed independently, so duplicates are preserved and empty input returns no rows.
    """

    def detect_batch(texts: pa.StringArray) -> list[pa.Array]:
        spans_by_row = {
            position: detect_pii_spans(content, model)
            for position, content in _iter_candidate_texts(texts)
        }
        return [
            pa.array(
                [spans_by_row.get(position, []) for position in range(len(texts))],
                _SPANS_TYPE,
            )
        ]

    return map_texts(docs, text, detect_batch, _SPANS_DDL)


def redact_personal_data(
    docs: DataFrame, model: SpanModel, *, text: str = "text"
) -> DataFrame:
    """Replace each PII span with its kind, e.g. ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's kind. Null and PII-free texts are unchanged.
    """

    def redact_batch(texts: pa.StringArray) -> list[pa.Array]:
        redacted = [None] * len(texts)
        for position, content in _iter_candidate_texts(texts):
            if spans := detect_pii_spans(content, model):
                redacted[position] = _redact_spans(content, spans)
        return [pa.array(redacted, pa.string())]

    original = F.col("row")[text]
    rows = map_texts(pack_rows(docs), original, redact_batch, "redacted string")
    redacted_row = F.col("row").withField(text, F.coalesce("redacted", original))
    return unpack_rows(rows.withColumn("row", redacted_row))
