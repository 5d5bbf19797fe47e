"""Multi-probe LSH planning: order each query's buckets by estimated success probability.

Candidates are divided by their maximum norm before hashing. If a scaled vector has inner product s
with a unit query, each of its projections is normally distributed with mean s times the query's
projection and variance at most 1 - s^2. This gives the probability that each bucket contains the
vector (Lv, Josephson, Wang, Charikar and Li, "Multi-probe LSH"; Joly and Buisson, "A posteriori
multi-probe locality sensitive hashing").
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from nightledger.llm.arrays import lengths_to_offsets
from nightledger.llm.vectors import StableHashes, unit_rows

_INITIAL_PROBES = 8
# Longer probe sequences are only computed if this many probes miss the target recall.
_TYPICAL_PROBES = 64
# The similarity s assumed for the initial probes, and the upper bound on s used in planning.
_SCOUTED_NEARNESS, _GREATEST_NEARNESS = 0.9, 0.99


def _normal_cdf(z: np.ndarray) -> np.ndarray:
    """Approximate the standard normal CDF to three decimal places."""
    return (1 + np.tanh(math.sqrt(2 / math.pi) * (z + 0.044715 * z**3))) / 2


def probe_order(
    means: np.ndarray, stddevs: np.ndarray, multipliers: np.ndarray, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and probabilities of each query's top ``limit`` buckets in a table, best first.

    ``means`` is a neighbour's expected projection for each hash function, and ``stddevs`` its
    standard deviation. Only the expected slot and its two adjacent slots are considered per hash.
    """
    slots = np.floor(means).astype(np.int64)[:, :, None] + np.arange(-1, 3)
    slot_probs = np.diff(
        _normal_cdf((slots - means[:, :, None]) / stddevs[:, None, None])
    )
    keys = np.zeros((len(means), 1), np.int64)
    probs = np.ones((len(means), 1))
    for i, multiplier in enumerate(multipliers):
        keys = (keys[:, :, None] + slots[:, None, i, :-1] * multiplier).reshape(
            len(keys), -1
        )
        probs = (probs[:, :, None] * slot_probs[:, None, i]).reshape(len(keys), -1)
        # Probabilities multiply, so every top bucket extends a top prefix and pruning is safe.
        top = np.argsort(-probs, axis=1)[:, :limit]
        keys = np.take_along_axis(keys, top, 1)
        probs = np.take_along_axis(probs, top, 1)
    return keys, probs


def _build_probe_plans(
    keys: np.ndarray, probe_mask: np.ndarray, scan_mask: np.ndarray
) -> pa.ListArray:
    """Build the list of keys to probe per query and table. Null means a full table scan."""
    offsets = lengths_to_offsets(probe_mask.sum(axis=2).ravel())
    key_lists = pa.ListArray.from_arrays(
        offsets, keys[probe_mask], mask=pa.array(scan_mask.ravel())
    )
    return pa.ListArray.from_arrays(
        np.arange(0, len(key_lists) + 1, keys.shape[1]), key_lists
    )


@dataclass(frozen=True)
class Prober:
    """Probe planner for LSH tables whose maximum candidate norm is ``longest``."""

    hashes: StableHashes
    longest: float

    def _likeliest(
        self,
        unit_queries: np.ndarray,
        similarity: np.ndarray,
        n_tables: int,
        limit: int,
    ) -> list[np.ndarray]:
        """Return bucket keys and probabilities, indexed by query, table and probe rank."""
        means = self.hashes.project(unit_queries * similarity[:, None])
        stddevs = np.sqrt(1 - similarity**2) / self.hashes.width
        multipliers = self.hashes.multipliers(unit_queries.shape[1])
        orders = (
            probe_order(means[:, i], stddevs, multipliers[i], limit)
            for i in range(n_tables)
        )
        return [np.stack(arrays, axis=1) for arrays in zip(*orders)]

    def scouting_plans(self, queries: np.ndarray) -> pa.ListArray:
        """Plan the initial probes: a few buckets near each query in the first table."""
        similarity = np.full(len(queries), _SCOUTED_NEARNESS)
        keys, _ = self._likeliest(unit_rows(queries), similarity, 1, _INITIAL_PROBES)
        return _build_probe_plans(
            keys, np.ones(keys.shape, bool), np.zeros(keys.shape[:2], bool)
        )

    def plans(
        self,
        queries: np.ndarray,
        thresholds: np.ndarray,
        recall: float,
        max_probes: int,
    ) -> pa.ListArray:
        """Plan probes that find a candidate at each query's score threshold with the given recall.

        A query falls back to a full scan of the first table if it needs more than ``max_probes``
        probes per table, or if its threshold is unknown or not positive.
        """
        unit_queries = unit_rows(queries)
        n_tables = self.hashes.n_tables
        max_scores = (queries * unit_queries).sum(axis=1) * self.longest
        similarity = np.clip(
            np.nan_to_num(thresholds / max_scores), 0, _GREATEST_NEARNESS
        )
        table_recall = 1 - (1 - recall) ** (1 / n_tables)
        for limit in sorted({min(_TYPICAL_PROBES, max_probes), max_probes}):
            keys, probs = self._likeliest(unit_queries, similarity, n_tables, limit)
            cum_probs = probs.cumsum(axis=2)
            if not (
                below_target := (cum_probs[:, :, -1] < table_recall).any(axis=1)
            ).any():
                break
        scan_mask = np.zeros(keys.shape[:2], bool)
        scan_mask[:, 0] = below_target | ~(thresholds > 0)
        return _build_probe_plans(
            keys,
            (cum_probs - probs < table_recall) & ~scan_mask[:, :1, None],
            scan_mask,
        )
