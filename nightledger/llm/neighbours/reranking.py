"""Rerank each query's candidates by exact score within a single task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from nightledger.llm.arrays import lengths_to_run_ids, positions_in_runs, run_starts
from nightledger.llm.vectors import as_matrix

MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_NUMBERS_PER_STEP = 1 << 20
# Matmul rounding depends on position, so scores this close to a cutoff are recomputed per pair.
_TOLERANCE = 1e-9


def _prune_duplicate_vectors(entries: pa.Table, k: int) -> pa.Table:
    """Keep each distinct vector's k + 1 smallest ids (no others can rank) and sort by bucket."""
    matrix = as_matrix(entries["vector"])
    ids = entries["id"].to_numpy()
    _, group_ids = np.unique(
        matrix.view(f"V{matrix[0].nbytes}").ravel(), return_inverse=True
    )
    distinct, rows = np.unique(
        np.stack([group_ids, ids], axis=1), axis=0, return_index=True
    )
    return entries.take(rows[positions_in_runs(distinct[:, 0]) <= k]).sort_by("bucket")


def _iter_probe_batches(
    buckets: np.ndarray, probes: pa.ChunkedArray
) -> Iterator[tuple[np.ndarray, slice]]:
    """Yield batches of query indices with the slice of sorted entries to probe. Null scans all."""
    probe_keys = np.asarray(pc.list_flatten(probes))
    order = np.argsort(probe_keys)
    probe_queries = lengths_to_run_ids(
        pc.list_value_length(probes).fill_null(0).to_numpy()
    )[order]
    starts = run_starts(buckets)
    lefts, rights = (
        probe_keys[order].searchsorted(buckets[starts], side)
        for side in ("left", "right")
    )
    bucket_queries = [probe_queries[left:right] for left, right in zip(lefts, rights)]
    full_scan = np.flatnonzero(pc.is_null(probes).to_numpy()), (0, len(buckets))
    for query_rows, (start, end) in [
        full_scan,
        *zip(bucket_queries, pairwise([*starts, len(buckets)])),
    ]:
        batch_size = max(_NUMBERS_PER_STEP // (end - start), 1)
        for offset in range(0, len(query_rows), batch_size):
            yield query_rows[offset : offset + batch_size], slice(start, end)


def _score_candidates(
    probes: pa.Table, entries: pa.Table, k: int
) -> Iterator[pa.Table]:
    """Yield scored top-k candidates, raising each query's threshold as better matches are found."""
    queries = as_matrix(probes["vector"])
    vectors = as_matrix(entries["vector"])
    query_ids = probes["id"].to_numpy()
    ids = entries["id"].to_numpy()
    thresholds = probes["floor"].fill_null(-math.inf).to_numpy().copy()
    margins = _TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(vectors).max()
    # This many rows always contain k distinct ids, even with duplicates.
    min_rows = k + len(ids) - len(np.unique(ids))
    batch_size = max(_NUMBERS_PER_STEP // vectors.shape[1], 1)
    for query_rows, entry_slice in _iter_probe_batches(
        entries["bucket"].to_numpy(), probes["buckets"]
    ):
        scores = queries[query_rows] @ vectors[entry_slice].T
        scores[query_ids[query_rows, None] == ids[entry_slice]] = -math.inf
        if scores.shape[1] >= min_rows:
            cutoffs = np.partition(scores, -min_rows, axis=1)[:, -min_rows]
            thresholds[query_rows] = np.maximum(thresholds[query_rows], cutoffs)
        rows, columns = np.nonzero(
            scores > (thresholds[query_rows] - margins[query_rows])[:, None]
        )
        for i in range(0, len(rows), batch_size):
            query_idx = query_rows[rows[i : i + batch_size]]
            entry_idx = entry_slice.start + columns[i : i + batch_size]
            # Adding zero normalises -0.0 to 0.0, which would otherwise sort differently.
            exact_scores = (queries[query_idx] * vectors[entry_idx]).sum(axis=1) + 0.0
            yield pa.table(
                [query_ids[query_idx], ids[entry_idx], exact_scores],
                schema=MATCH_SCHEMA,
            )


def _select_top_k(matches: list[pa.Table], k: int) -> pa.Table:
    sort_keys = [
        ("query_id", "ascending"),
        ("score_max", "descending"),
        ("vec_id", "ascending"),
    ]
    pairs = pa.concat_tables(matches).group_by(
        ["query_id", "vec_id"], use_threads=False
    )
    ranked = (
        pairs.aggregate([("score", "max")])
        .sort_by(sort_keys)
        .rename_columns(MATCH_SCHEMA.names)
    )
    return ranked.filter(positions_in_runs(ranked["query_id"].to_numpy()) < k)


def rerank(probes: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top k entries from its probed buckets, by exact inner product.

    ``probes`` has the columns ``id``, ``vector``, ``buckets`` and ``floor``, a nullable lower bound
    on useful scores. ``entries`` has the columns ``id``, ``vector`` and ``bucket``.
    """
    matches = [MATCH_SCHEMA.empty_table()]
    n_pending = 0
    if len(probes) and len(entries):
        for candidates in _score_candidates(
            probes, _prune_duplicate_vectors(entries, k), k
        ):
            matches.append(candidates)
            if (n_pending := n_pending + len(candidates)) > _NUMBERS_PER_STEP:
                matches = [_select_top_k(matches, k)]
                n_pending = 0
    return _select_top_k(matches, k)
