"""Graph algorithms over *memberships*: bipartite (``member``, ``hub``) edges, e.g. client to phone.

Members that share a hub are neighbours. The clique is never expanded into pairwise edges, so a hub
with a million members needs only a million rows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from nightledger.operators.ordering import running_total
from nightledger.operators.skew import SALT, HotKeys, lookup_join
from nightledger.storage.scratch import materialize, ship_package

# Number of edges that safely fit in a single task's memory.
MAX_EDGES_PER_TASK = 500_000
_EDGES_PER_PARTITION = 2_000_000
_STEPS_PER_CHECKPOINT = 3
_PATH_DDL = "struct<hops: int, source: string>"
_REACHED_SCHEMA = pa.schema(
    {
        "hops": "int32",
        "source": "string",
        "is_hub": "bool",
        "node": "string",
        "piece": "int64",
    }
)


def shared_memberships(memberships: DataFrame) -> DataFrame:
    """Keep memberships of multi-member hubs, adding each hub's minimum member as ``anchor``."""
    hubs = memberships.groupBy("hub").agg(
        F.min("member").alias("anchor"), F.count("*").alias("n")
    )
    return materialize(lookup_join(memberships, hubs.where("n > 1").drop("n"), "hub"))


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each ``node``'s ``leader`` from itself and its neighbours by lowest seeded hash."""

    def rank_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(node_col, F.lit(seed)).alias("rank"),
            F.col(node_col).alias("node"),
        )

    min_endpoint = F.least(rank_node("a"), rank_node("b")).alias("first")
    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), min_endpoint)
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, leaders.toDF("a", "x"), "a")
    relabelled = lookup_join(
        relabelled, leaders.toDF("b", "y"), "b", profile=edges
    ).where("x != y")
    return relabelled.select(
        F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")
    ).distinct()


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and the minimum node in each one's component.

    The result is a forest with the same components, so a task can emit it in place of its edges.
    """
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    src, dst, parent = (
        endpoints[: len(src)],
        endpoints[len(src) :],
        np.arange(len(nodes)),
    )
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        roots_differ = parent[src] != parent[dst]
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
    return nodes, nodes[parent]


def _local_component_labels(edges: pa.Table) -> list[np.ndarray]:
    return list(
        local_connected_components(edges["a"].to_numpy(), edges["b"].to_numpy())
    )


def _dfs_positions(edges: pa.Table) -> list[list]:
    """Return the nodes and their DFS positions, an order that tends to keep neighbours close."""
    neighbours, positions = defaultdict(list), {}
    for src, dst in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        neighbours[src].append(dst)
        neighbours[dst].append(src)
    stack = list(neighbours)
    while stack:
        if (node := stack.pop()) not in positions:
            positions[node] = len(positions)
            stack += neighbours[node]
    return [list(positions), list(positions.values())]


def _contract_graph(
    edges: DataFrame, task_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Contract the graph until at most ``task_edges`` edges remain.

    Returns those edges and a ``node`` to ``leader`` mapping, which is None if no pass was needed.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis"):
    each pass merges nodes into a neighbour, so the graph shrinks by a constant factor and even a
    long chain takes O(log n) passes.
    """
    edges = materialize(edges.toDF("a", "b").where("a != b"))
    leaders_by_pass = []
    while edges.count() > task_edges:
        # Reusing a seed for two passes collapses a star graph of any size.
        leaders_by_pass.append(
            materialize(_select_leaders(edges, seed=len(leaders_by_pass) // 2))
        )
        edges = materialize(_contract_edges(edges, leaders_by_pass[-1]))
    final_leaders = leaders_by_pass.pop() if leaders_by_pass else None
    for leaders in reversed(leaders_by_pass):
        joined = lookup_join(
            leaders, final_leaders.toDF("leader", "last"), "leader", "left"
        )
        final_leaders = materialize(
            joined.select("node", F.coalesce("last", "leader").alias("leader"))
        )
    return edges, final_leaders


def _label_in_task(
    edges: DataFrame, label_fn: Callable[[pa.Table], list], label_type: str
) -> DataFrame:
    """Run ``label_fn`` in a single task to assign a ``label`` to each node of a contracted graph."""
    ship_package(edges.sparkSession)
    schema = StructType.fromDDL(f"node {edges.dtypes[0][1]}, label {label_type}")
    arrow_schema = to_arrow_schema(schema)

    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                label_fn(pa.Table.from_batches(batches)), schema=arrow_schema
            )

    return materialize(edges.coalesce(1).mapInArrow(label_nodes, schema))


def connected_components(
    edges: DataFrame, task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, ignoring self-loops."""
    contracted_edges, leaders = _contract_graph(edges, task_edges)
    labels = _label_in_task(
        contracted_edges, _local_component_labels, contracted_edges.dtypes[0][1]
    )
    if leaders is None:
        return labels.toDF("node", "component")
    labels = lookup_join(leaders, labels.toDF("leader", "label"), "leader", "left")
    labels = materialize(
        labels.select("node", F.coalesce("label", "leader").alias("label"))
    )
    component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
    return materialize(
        lookup_join(labels, component_ids, "label").select("node", "component")
    )


def member_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` from ``shared_memberships`` with its ``component``'s minimum member."""
    return connected_components(memberships.select("anchor", "member")).toDF(
        "member", "component"
    )


def _partition_graph(memberships: DataFrame, task_edges: int) -> DataFrame:
    """Assign memberships by member to bounded-size graph partitions (``piece``) in DFS order."""
    contracted_edges, leaders = _contract_graph(
        memberships.select("anchor", "member"), task_edges
    )
    positions = _label_in_task(contracted_edges, _dfs_positions, "bigint").toDF(
        "leader", "position"
    )
    if leaders is None:
        positions = positions.withColumn("node", F.col("leader"))
    else:
        positions = lookup_join(leaders, positions, "leader", "left")
    members = (
        memberships.groupBy(F.col("member").alias("node"))
        .count()
        .join(positions, "node")
    )
    order_by = ["position", "leader", "node"]
    running_counts = running_total(
        members.withColumn("all", F.lit(0)), "all", order_by, F.col("count")
    )
    assignments = running_counts.selectExpr(
        "node AS member", f"running div {task_edges} AS piece"
    )
    return memberships.select("member", "hub").join(assignments, "member")


def _search_partition(memberships: pa.Table, offers: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra to completion within one graph partition.

    The search starts from the partition's own sources and from ``offers``, the paths to hubs found
    by other partitions. Moving from a member to a hub costs no hops; from a hub to a member, one.
    """
    neighbours = defaultdict(list)
    heap = []
    visited = {}
    for row in memberships.to_pylist():
        neighbours[False, row["member"]].append(row["hub"])
        neighbours[True, row["hub"]].append(row["member"])
        if row["is_source"]:
            heap.append((0, row["member"], False, row["member"]))
    heap += [
        (row["hops"], row["source"], True, row["hub"]) for row in offers.to_pylist()
    ]
    heapify(heap)
    while heap:
        hops, source, is_hub, node = entry = heappop(heap)
        if visited.setdefault((is_hub, node), entry) is entry:
            for neighbour in neighbours[is_hub, node]:
                heappush(heap, (hops + is_hub, source, not is_hub, neighbour))
    rows = [(*entry, memberships["piece"][0].as_py()) for entry in visited.values()]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_REACHED_SCHEMA)))


def nearest_sources(
    memberships: DataFrame,
    sources: DataFrame,
    task_edges: int = MAX_EDGES_PER_TASK // 5,
) -> DataFrame:
    """Return the nearest ``source`` and its distance in ``hops`` for each reachable member.

    ``sources`` must contain distinct members. Ties go to the smallest source. The graph is split
    into partitions of about ``task_edges`` memberships. Each iteration fully searches the active
    partitions, then exchanges only improved paths to their shared hubs. The iteration count
    therefore depends on how many partitions a path crosses, not on its number of hops.
    """
    source_flags = sources.select("member", F.lit(True).alias("is_source"))
    partitioned = materialize(
        _partition_graph(memberships, task_edges).join(source_flags, "member", "left")
    )
    path = F.struct("hops", "source")
    source_paths = sources.selectExpr("member AS node", "0 AS hops", "member AS source")
    unreached = (
        partitioned.select("piece", "hub")
        .distinct()
        .withColumn("known", F.lit(None).cast(_PATH_DDL))
    )
    hub_paths = unreached
    updates = unreached.select("piece", "hub", "known.*").limit(0)
    member_paths = [source_paths]
    active = partitioned
    while True:
        cogrouped = active.groupBy("piece").cogroup(
            materialize(updates).groupBy("piece")
        )
        reached = materialize(
            cogrouped.applyInArrow(
                _search_partition, from_arrow_schema(_REACHED_SCHEMA)
            )
        )
        member_paths.append(reached.where("NOT is_hub").select(*source_paths.columns))
        candidate_paths = hub_paths.union(
            reached.where("is_hub").select("piece", "node", path)
        )
        hub_paths = materialize(
            candidate_paths.groupBy("piece", "hub").agg(F.min("known").alias("known"))
        )
        best_paths = hub_paths.groupBy("hub").agg(
            F.min("known").alias("best"), F.count("*").alias("n")
        )
        hub_paths = materialize(
            lookup_join(hub_paths, best_paths.where("n > 1"), "hub")
        )
        updates = hub_paths.where("best IS DISTINCT FROM known").select(
            "piece", "hub", "best.*"
        )
        if updates.isEmpty():
            break
        active = lookup_join(
            partitioned, updates.select("piece").distinct(), "piece", "left_semi"
        )
        hub_paths = hub_paths.select("piece", "hub", "known")
    shortest_paths = (
        reduce(DataFrame.union, member_paths)
        .groupBy("node")
        .agg(F.min(path).alias("way"))
    )
    return shortest_paths.select(F.col("node").alias("member"), "way.*")


def propagate_scores(
    memberships: DataFrame, n_iterations: int, restart_prob: float
) -> DataFrame:
    """Propagate members' ``base`` scores to the hubs and return ``hub`` and ``score``.

    In each iteration, a hub's score is the mean of its members' scores. A member's score is then
    ``restart_prob * base + (1 - restart_prob) * mean(hub scores)``. Memberships are cached once
    partitioned by hub and once by member, with hot keys salted, so iterations shuffle only scores.
    """
    spark = memberships.sparkSession
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        memberships.count() // _EDGES_PER_PARTITION,
    )
    hot_keys_by_side = {
        side: HotKeys(memberships, [side]) for side in ("hub", "member")
    }
    memberships_by_side = {
        side: hot_keys.scatter(memberships)
        .repartition(n_partitions, side, SALT)
        .sortWithinPartitions(side, SALT)
        .persist()
        for side, hot_keys in hot_keys_by_side.items()
    }

    def join_scores(scores: DataFrame, side: str) -> DataFrame:
        return memberships_by_side[side].join(
            hot_keys_by_side[side].replicate(scores), [side, SALT]
        )

    hubs = memberships.groupBy("hub").agg(F.avg("base").alias("score"))
    member_score = restart_prob * F.max("base") + (1 - restart_prob) * F.avg("score")
    try:
        for remaining in reversed(range(n_iterations - 1)):
            members = (
                join_scores(hubs, "hub")
                .groupBy("member")
                .agg(member_score.alias("score"))
            )
            hubs = (
                join_scores(members, "member")
                .groupBy("hub")
                .agg(F.avg("score").alias("score"))
            )
            if remaining % _STEPS_PER_CHECKPOINT == 0:
                hubs = materialize(hubs)
        return hubs
    finally:
        for cached_df in memberships_by_side.values():
            cached_df.unpersist()
