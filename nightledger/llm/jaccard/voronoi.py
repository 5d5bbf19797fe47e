"""Task-local metric-space join using pivot-based Voronoi partitioning.

A region joins its *left* members with its *right* members; initially, every document is on both
sides. A split assigns each member of the larger side to one home cell. Members of the other side
are replicated to every cell where the triangle inequality allows a match. Each matching pair
therefore appears in exactly one of the new regions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from nightledger.llm.arrays import mix64
from nightledger.llm.jaccard.shingles import ShingleSets, jaccard_similarities
from nightledger.operators.graph import local_connected_components

MAX_PIVOTS = 16
# Regions with at most this many pairs are compared by brute force.
_MAX_LEAF_PAIRS = 1024
# A task-local split is only worthwhile if it leaves at most this fraction of the pairs.
_MAX_SPLIT_COST_RATIO = 0.75
_TOLERANCE = 1e-9


def assign_voronoi_cells(
    distances: np.ndarray, hashes: np.ndarray, radius: float, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return two member-by-pivot masks: each member's home cell, and cells that may hold a match.

    The home is chosen by hash among pivots within ``slack`` of the nearest, to spread dense
    clusters evenly. If x has home pivot h, and y is within ``radius`` of x and nearest to pivot n:
    d(y,h) <= d(x,h) + radius <= d(x,n) + slack + radius <= d(y,n) + slack + 2 radius.
    """
    excess_distance = distances - distances.min(axis=1, keepdims=True)
    eligible = excess_distance <= slack
    chosen = (hashes % eligible.sum(axis=1).astype(np.uint64)).astype(np.int64)
    home_mask = eligible & (eligible.cumsum(axis=1) == chosen[:, None] + 1)
    return home_mask, excess_distance <= slack + 2 * radius + _TOLERANCE


def assign_core_pivots(
    sets: ShingleSets, pivots: ShingleSets, threshold: float
) -> np.ndarray:
    """Map each set linked to the largest connected component of pivots to its first pivot's index.

    These sets form the core and share one pivot, as they are not compared later. Others get -1.
    """
    _, components = local_connected_components(
        *np.nonzero(jaccard_similarities(pivots, pivots) >= threshold)
    )
    largest = np.bincount(components).argmax()
    linked = (jaccard_similarities(sets, pivots) >= threshold) & (components == largest)
    return np.where(linked.any(axis=1), largest, -1)


def join_in_task(
    sets: ShingleSets, left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Join the sets at the given indices, yielding (left indices, right indices, match mask)."""

    def take_sets(positions: np.ndarray) -> ShingleSets:
        return [sets[position] for position in positions]

    n_pairs = len(left) * len(right)
    if n_pairs > _MAX_LEAF_PAIRS:
        split_left = len(left) >= len(right)
        partitioned, replicated = (left, right) if split_left else (right, left)
        members = np.union1d(left, right)
        pivots = np.random.default_rng(n_pairs).permutation(partitioned)[:MAX_PIVOTS]
        distances = 1 - jaccard_similarities(take_sets(members), take_sets(pivots))
        home_mask, replica_mask = assign_voronoi_cells(
            distances, mix64(members), 1 - threshold, slack=0
        )
        home_mask = home_mask[members.searchsorted(partitioned)]
        replica_mask = replica_mask[members.searchsorted(replicated)]
        if (
            home_mask.sum(axis=0) @ replica_mask.sum(axis=0)
            <= _MAX_SPLIT_COST_RATIO * n_pairs
        ):
            for is_home, is_replica in zip(home_mask.T, replica_mask.T):
                sides = partitioned[is_home], replicated[is_replica]
                yield from join_in_task(
                    sets, *(sides if split_left else sides[::-1]), threshold
                )
            return
    if n_pairs:
        yield left, right, jaccard_similarities(
            take_sets(left), take_sets(right)
        ) >= threshold
