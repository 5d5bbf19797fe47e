"""Distributed metric-space join that splits regions until each fits in a task.

The larger a loose cluster is, the more regions its members are replicated to. Split regions thus
hold only references to members. Shingles are stored once and joined back in batches (waves).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import hash_values, to_python_list, mix64, with_columns
from nightledger.llm.jaccard.shingles import ShingleSets, jaccard_similarities
from nightledger.llm.jaccard.voronoi import (
    MAX_PIVOTS,
    assign_core_pivots,
    assign_voronoi_cells,
    join_in_task,
)
from nightledger.operators.graph import local_connected_components
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

# Added to a member's shingle count to get its weight, so a weight limit also bounds the pair count.
MEMBER_WEIGHT = 1_000
TASK_WEIGHT = 4_000_000
# A region is stalled if it retains more than this fraction of its parent's weight.
_STALL_RATIO = 0.9
_ROWS_PER_MERGE = 32
# Approximate shuffle size of a member's other columns, measured in shingles.
_ROW_OVERHEAD_SHINGLES = 10

PivotStep = Callable[[pa.Table, pa.Table], pa.Table]


def _estimate_shuffle_size(members: DataFrame) -> int:
    """Estimate the shuffle size of the members, measured in shingles."""
    return (
        members.agg(F.sum(F.col("n_shingles") + _ROW_OVERHEAD_SHINGLES)).first()[0] or 0
    )


@dataclass(frozen=True)
class _ShingleStore:
    """Lookup table of ``shingles`` by ``digest``, with a target shuffle size per wave."""

    sets: DataFrame
    wave_volume: int

    def in_waves(
        self,
        members: DataFrame,
        keys: list[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Join members to their shingles and apply ``transform`` in waves of whole key groups."""
        n_waves = _estimate_shuffle_size(members) // self.wave_volume + 1
        wave_id = F.pmod(F.xxhash64(*keys), F.lit(n_waves))
        # Force a sort-merge join: both tables compress too well to infer broadcast size from files.
        sets = self.sets.hint("merge")
        waves = (
            members.filter(wave_id == n).join(sets, "digest") for n in range(n_waves)
        )
        return reduce(DataFrame.union, (materialize(transform(wave)) for wave in waves))


def _unpack_shingle_sets(members: pa.Table) -> ShingleSets:
    return [
        np.frombuffer(packed, np.uint64)
        for packed in to_python_list(members["shingles"])
    ]


def _merge_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, linked: np.ndarray
):
    """Return each member's component root after merging the linked pairs.

    Merging in small row batches skips most edges of a dense cluster, as they are already redundant.
    """
    for start in range(0, len(left), _ROWS_PER_MERGE):
        rows = slice(start, start + _ROWS_PER_MERGE)
        a, b = np.nonzero(linked[rows] & (roots[left[rows], None] != roots[right]))
        endpoints = np.r_[np.arange(len(roots)), left[rows][a]], np.r_[roots, right[b]]
        _, roots = local_connected_components(*endpoints)
    return roots


def _join_within_regions(members: DataFrame, threshold: float) -> DataFrame:
    def join_region(region: pa.Table) -> pa.Table:
        ids = region["id"].to_numpy()
        copies = region["copies"].to_numpy()
        sides = (
            np.flatnonzero(region[side].to_numpy()) for side in ("is_left", "is_right")
        )
        indices = np.arange(len(region))
        roots = indices
        n_links = np.zeros(len(region), np.int64)
        for left, right, linked in join_in_task(
            _unpack_shingle_sets(region), *sides, threshold
        ):
            linked &= left[:, None] != right
            n_links[left] += linked @ copies[right]
            roots = _merge_roots(roots, left, right, linked)
        result = with_columns(
            region.select(["id", "digest"]), root=ids[roots], n_links=n_links
        )
        return result.filter((n_links > 0) | (roots != indices))

    schema = "id bigint, digest binary, root bigint, n_links bigint"
    return members.groupBy("region").applyInArrow(join_region, schema)


def _find_oversized_regions(members: DataFrame, task_weight: int) -> DataFrame:
    """Return the regions that exceed ``task_weight``, with a split plan for each."""
    # Cap member weight so an oversized region has enough members to split, however long its texts.
    weight = F.least(F.col("n_shingles") + MEMBER_WEIGHT, F.lit(task_weight / 8))
    left, right = (
        F.sum(weight * F.col(side).cast("int")) for side in ("is_left", "is_right")
    )
    n_pivots = F.ceil(3 * F.greatest(left, right) / task_weight)
    regions = members.groupBy("region").agg(
        (left + right).alias("weight"),
        (left * right > 0).alias("has_pairs"),
        (left >= right).alias("split_left"),
        (left + right > _STALL_RATIO * F.max("parent_weight")).alias("stalled"),
        F.least(n_pivots, F.lit(MAX_PIVOTS)).alias("n_pivots"),
        F.ceil(
            F.least(n_pivots, F.lit(MAX_PIVOTS)) * (left + right) / task_weight
        ).alias("n_parts"),
    )
    return materialize(regions.filter(F.col("weight") > task_weight))


def _apply_with_pivots(
    members: DataFrame,
    store: _ShingleStore,
    oversized: DataFrame,
    depth: int,
    step: PivotStep,
) -> DataFrame:
    """Sample pivots per oversized region and call ``step`` with them on each of its partitions."""
    columns = members.columns
    schema = members.schema
    keys = ["region", "part"]
    plans = lookup_join(members, oversized.filter("has_pairs"), "region")
    row_hash = F.xxhash64("id", "digest", F.lit(depth))
    pivots = (
        plans.filter("IF(split_left, is_left, is_right)")
        .groupBy(*oversized.columns, F.pmod(row_hash, "n_pivots").alias("number"))
        .agg(F.min_by(F.struct("id", "digest", "n_shingles"), row_hash).alias("pivot"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .select(
            "region", "part", "number", "pivot.*", "weight", "split_left", "stalled"
        )
    )
    parts = plans.select(*columns, F.pmod(row_hash, "n_parts").alias("part"))
    combined = materialize(parts.unionByName(pivots, allowMissingColumns=True))

    def apply_step(rows: pa.Table) -> pa.Table:
        part = rows.filter(pc.is_null(rows["number"])).select([*columns, "shingles"])
        region_pivots = rows.filter(pc.is_valid(rows["number"])).sort_by("number")
        return (step(part, region_pivots) if len(part) else part).select(columns)

    return store.in_waves(
        combined, keys, lambda wave: wave.groupBy(keys).applyInArrow(apply_step, schema)
    )


def _make_split_step(threshold: float) -> PivotStep:
    def split(part: pa.Table, pivots: pa.Table) -> pa.Table:
        plan = pivots.select(["weight", "split_left", "stalled"]).to_pylist()[0]
        pivot_numbers = np.arange(1, len(pivots) + 1, dtype=np.uint64)
        regions = mix64(mix64(pivots["region"].to_numpy()) + pivot_numbers)
        hashes = mix64(hash_values(part["digest"]) ^ regions[0])
        # A slack of 1 spreads members across all pivots, so even a stalled region shrinks.
        slack = 1 if plan["stalled"] else 1 - threshold
        distances = 1 - jaccard_similarities(
            _unpack_shingle_sets(part), _unpack_shingle_sets(pivots)
        )
        sides = assign_voronoi_cells(distances, hashes, 1 - threshold, slack)
        left, right = sides if plan["split_left"] else sides[::-1]
        left &= part["is_left"].to_numpy()[:, None]
        right &= part["is_right"].to_numpy()[:, None]
        member_idx, pivot_idx = np.nonzero(left | right)
        return with_columns(
            part.drop_columns("shingles").take(member_idx),
            region=regions[pivot_idx].view(np.int64),
            is_left=left[member_idx, pivot_idx],
            is_right=right[member_idx, pivot_idx],
            parent_weight=np.full(len(member_idx), plan["weight"]),
        )

    return split


def _settle(threshold: float) -> PivotStep:
    """Build a step that links a region's core to its pivots, so pairs within it can be skipped."""

    def connect_core(part: pa.Table, pivots: pa.Table) -> pa.Table:
        pivot_idx = assign_core_pivots(
            _unpack_shingle_sets(part), _unpack_shingle_sets(pivots), threshold
        )
        roots = pivots["id"].take(pa.array(pivot_idx, mask=pivot_idx < 0))
        return with_columns(part, root=roots, is_left=pc.is_null(roots))

    return connect_core


def join_regions(
    sets: DataFrame, threshold: float, count_links: bool, task_weight: int = TASK_WEIGHT
) -> DataFrame:
    """Self-join rows of (``region``, ``id``, ``digest``, ``copies``, ``shingles``) per region.

    Returns ``id`` to ``root`` edges with the same connected components as the similarity graph.
    With ``count_links``, a digest's ``n_links`` sum to the copies of the other sets it links to.
    Otherwise, each member of a near-duplicate cluster needs only one comparison with the pivots.

    Each wave shuffles roughly the input's shingle count, or ``task_weight`` per core if larger.
    """
    initial_cols = {
        "n_shingles": (F.length("shingles") / 8).cast("bigint"),
        "is_left": F.lit(True),
        "is_right": F.lit(True),
        "parent_weight": F.lit(None).cast("double"),
        "root": F.lit(None).cast("bigint"),
    }
    members = materialize(sets.withColumns(initial_cols))
    join_fn = partial(_join_within_regions, threshold=threshold)
    oversized = _find_oversized_regions(members, task_weight)
    matches = materialize(
        join_fn(lookup_join(members, oversized, "region", "left_anti"))
    )
    if oversized.isEmpty():
        return matches

    to_split = lookup_join(members, oversized, "region", "left_semi")
    to_split = materialize(to_split.dropDuplicates(["digest"]))
    cores = sets.sparkSession.sparkContext.defaultParallelism
    wave_volume = max(_estimate_shuffle_size(members), cores * task_weight)
    store = _ShingleStore(to_split.select("digest", "shingles"), wave_volume)
    members = to_split.drop("shingles")
    for depth in count():
        if depth or count_links:
            members = _apply_with_pivots(
                members, store, oversized, depth, _make_split_step(threshold)
            )
        else:
            with_max_pivots = oversized.withColumn("n_pivots", F.lit(MAX_PIVOTS))
            members = _apply_with_pivots(
                members, store, with_max_pivots, depth, _settle(threshold)
            )
            core = members.dropna(subset="root")
            matches = matches.union(core.select("id", "digest", "root", F.lit(0)))
        oversized = _find_oversized_regions(members, task_weight)
        to_join = materialize(lookup_join(members, oversized, "region", "left_anti"))
        matches = matches.union(store.in_waves(to_join, ["region"], join_fn))
        if oversized.filter("has_pairs").isEmpty():
            return materialize(matches)
