"""Find near-duplicate embeddings with p-stable LSH on unit vectors, then exact cosine similarity.

Pairs are never shuffled. Each task emits only per-vector link counts and a spanning forest of the
links. A pair is counted only in the first hash table in which it collides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import run_starts, with_columns
from nightledger.llm.frames import pack_rows, unpack_rows
from nightledger.llm.vectors import (
    StableHashes,
    as_matrix,
    collision_probability,
    estimate_hash_count,
    is_valid_vector,
    unit_rows,
)
from nightledger.operators.graph import connected_components, local_connected_components
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

_BUCKET_SIZE = 256
# A bucket width of this multiple of the maximum link distance roughly minimises the table count.
_WIDTH_IN_RADII = 4


def plan_hashes(
    n_vectors: int, threshold: float, miss_chance: float, seed: int
) -> StableHashes:
    """Choose enough hashes for small buckets and enough tables for the target recall at the threshold."""
    radius = math.sqrt(2 - 2 * threshold)
    width = _WIDTH_IN_RADII * max(radius, 0.01)
    n_hashes = estimate_hash_count(n_vectors, _BUCKET_SIZE, width)
    table_miss_prob = max(1 - collision_probability(radius, width) ** n_hashes, 0.01)
    return StableHashes(
        math.ceil(math.log(miss_chance, table_miss_prob)), n_hashes, width, seed
    )


def _assign_tiles(hashed_df: DataFrame, block_rows: int) -> DataFrame:
    """Explode vectors by hash table and assign them to comparison tiles.

    Oversized buckets are split into blocks, with one tile for each pair of blocks.
    """
    entries_df = hashed_df.select(
        "*", F.posexplode("buckets").alias("table", "key")
    ).select(
        *hashed_df.drop("buckets", "scope").columns,
        "table",
        F.xxhash64("scope", F.size("vector"), "table", "key").alias("bucket"),
        F.slice("buckets", 1, "table").alias("earlier"),
    )
    sizes_df = entries_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("n_blocks")
    )
    entries_df = lookup_join(
        entries_df, materialize(sizes_df.filter("n_blocks > 1")), "bucket", "left"
    )
    n_blocks = F.coalesce("n_blocks", F.lit(1))
    block_cols = ("block", "other")
    return (
        entries_df.withColumn("block", F.pmod(F.xxhash64("mark"), n_blocks))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .withColumn(
            "tile", F.xxhash64("bucket", F.least(*block_cols), F.greatest(*block_cols))
        )
        .withColumn("is_diagonal", F.col("block") == F.col("other"))
        .drop("bucket", "n_blocks", "other")
    )


def _find_new_links(
    tiles: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's linked row pairs, excluding those that collided in an earlier hash table.

    ``tiles`` must be sorted by tile and block.
    """
    unit_vectors = unit_rows(as_matrix(tiles["vector"]))
    blocks = tiles["block"].to_numpy()
    is_diagonal = tiles["is_diagonal"].to_numpy()
    earlier_keys = (
        np.asarray(pc.list_flatten(tiles["earlier"])).reshape(len(tiles), -1).T
    )
    for start, end in pairwise([*run_starts(tiles["tile"].to_numpy()), len(tiles)]):
        first_end = start + blocks[start:end].searchsorted(blocks[start], "right")
        second_start = start if is_diagonal[start] else first_end
        a, b = np.nonzero(
            unit_vectors[start:first_end] @ unit_vectors[second_start:end].T
            >= threshold
        )
        a, b = a + start, b + second_start
        if (is_ordered := a < b).any():
            a, b = a[is_ordered], b[is_ordered]
            for keys in earlier_keys:
                no_collision = keys[a] != keys[b]
                a, b = a[no_collision], b[no_collision]
            yield a, b


def _compare_within_tiles(
    entries_df: DataFrame, threshold: float, n_cells: int
) -> DataFrame:
    """Compare vectors within each tile, returning link counts and local component roots.

    Most buckets are tiny, so each hash table's tiles are batched into cells, one per UDF call.
    """

    def compare_cell(cell: pa.Table) -> pa.Table:
        tiles = cell.sort_by([("tile", "ascending"), ("block", "ascending")])
        copy_counts = tiles["copies"].to_numpy()
        roots = np.arange(len(tiles))
        n_links = np.zeros(len(tiles), np.int64)
        for a, b in _find_new_links(tiles, threshold):
            np.add.at(n_links, np.r_[a, b], copy_counts[np.r_[b, a]])
            nodes, component_roots = local_connected_components(a, b)
            roots[nodes] = component_roots
        result = tiles.select(["id", "mark"])
        result = with_columns(result, root=tiles["id"].take(roots), n_links=n_links)
        return result.filter(n_links > 0)

    group_keys = {"length": F.size("vector"), "cell": F.pmod("tile", F.lit(n_cells))}
    cells = entries_df.withColumns(group_keys).groupBy("table", *group_keys)
    schema = "id bigint, mark array<bigint>, root bigint, n_links bigint"
    return materialize(cells.applyInArrow(compare_cell, schema))


def link_embeddings(
    df: DataFrame,
    *,
    threshold: float = 0.93,
    within: str | None = None,
    miss_chance: float = 0.001,
    block_rows: int = 1_000,
    seed: int = 0,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicate embeddings, adding ``n_links``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest integer id in the row's connected component. Rows are linked
    if they share a ``within`` value and their cosine similarity, in double precision, is at least
    ``threshold``. There are no false positives. A pair exactly at the threshold is missed with
    probability ``miss_chance`` regardless of input size, and more similar pairs far less often.
    Identical vectors are compared only once, and a task compares blocks of about ``block_rows``
    vectors against each other.

    A row has no links if its id or ``within`` is null, or if its vector is null, zero or contains
    a null or non-finite value. Vectors of different dimensions are never linked. Duplicate rows
    link to each other, and rows with the same id share a component. Empty input returns an empty
    result.
    """
    if not (-1 < threshold <= 1 and 0 < miss_chance < 1):
        raise ValueError(
            "the threshold must lie in (-1, 1] and the chance of a miss in (0, 1)"
        )
    scope = F.col(within) if within else F.lit(0)
    is_valid = is_valid_vector(vector) & scope.isNotNull() & F.col(vec_id).isNotNull()
    # 128-bit fingerprint of the vector and its scope.
    fingerprint = F.when(
        is_valid, F.array(*(F.xxhash64(F.lit(i), scope, vector) for i in range(2)))
    )
    id_col = F.col(vec_id).cast("bigint")
    packed_df = pack_rows(
        df, id=id_col, mark=fingerprint, scope=scope, vector=F.col(vector)
    )
    valid_df = packed_df.dropna(subset="mark")
    distinct_df = materialize(
        valid_df.groupBy("mark", "scope").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )
    sizes_df = distinct_df.groupBy("scope").count().agg(F.max("count"), F.sum("count"))
    max_scope_size, n_vectors = (size or 0 for size in sizes_df.first())
    hashes = plan_hashes(max_scope_size, threshold, miss_chance, seed)
    hashed_df = materialize(hashes.with_buckets(distinct_df, unit_rows))
    matches_df = _compare_within_tiles(
        _assign_tiles(hashed_df, block_rows), threshold, n_vectors // block_rows + 1
    )

    duplicates_df = distinct_df.filter("copies > 1").selectExpr(
        "mark", "id AS root", "copies - 1 AS n_links"
    )
    duplicate_edges_df = lookup_join(
        valid_df.select("id", "mark"), duplicates_df, "mark"
    ).select("id", "root")
    components_df = connected_components(
        duplicate_edges_df.union(matches_df.select("id", "root"))
    )
    link_counts_df = matches_df.select("mark", "n_links").union(
        duplicates_df.select("mark", "n_links")
    )
    link_counts_df = link_counts_df.groupBy("mark").agg(
        F.sum("n_links").alias("n_links")
    )
    result_df = lookup_join(packed_df, link_counts_df, "mark", "left")
    result_df = lookup_join(
        result_df,
        components_df.toDF("id", "component"),
        "id",
        "left",
        profile=packed_df,
    )
    component = F.coalesce("component", "id")
    return unpack_rows(
        result_df,
        n_links=F.zeroifnull("n_links"),
        component_id=component,
        kept=component.eqNullSafe(F.col("id")),
    )
