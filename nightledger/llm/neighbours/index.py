"""LSH tables stored as a Spark table, and the shuffles that route queries to their buckets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.frames import map_last_column
from nightledger.llm.neighbours.probing import Prober
from nightledger.llm.neighbours.reranking import MATCH_SCHEMA, rerank
from nightledger.llm.vectors import (
    StableHashes,
    estimate_hash_count,
    is_valid_vector,
    slice_vector_batches,
)
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import materialize

_SLOT_WIDTH = 3.0
_BUCKET_SIZE = 256
# Target vector components per task, for candidates and queries each; the maximum is twice this.
TASK_COMPONENTS = 1 << 21

# Builds probe plans from query vectors and their score lower bounds (``floor``).
ProbePlanner = Callable[[np.ndarray, np.ndarray], pa.Array]


def _select_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector")
    )
    return vectors.where(F.col("id").isNotNull() & is_valid_vector("vector"))


def _with_probe_plans(queries: DataFrame, planner: ProbePlanner) -> DataFrame:
    """Add a ``plans`` column with the buckets to probe per table, or null for a full scan."""

    def plan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
        for rows, matrix in slice_vector_batches(batches):
            yield [
                *rows.columns[:-1],
                planner(matrix, rows[0].to_numpy(zero_copy_only=False)),
            ]

    inputs = queries.select("floor", "id", "vector")
    plans_schema = "plans array<array<bigint>>"
    return materialize(
        map_last_column(inputs, F.col("vector"), plan_batches, plans_schema)
    )


def _replicate_across_grid(
    df: DataFrame, grids: DataFrame, salt_axis: str, replica_axis: str
) -> GroupedData:
    """Salt rows along one axis of their join key's grid, and replicate them along the other."""
    return (
        lookup_join(df, grids, "place")
        .withColumn(salt_axis, F.pmod(F.xxhash64("id"), f"n_{salt_axis}s"))
        .withColumn(
            replica_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_axis}s") - 1)),
        )
        .drop("n_rows", "n_columns")
        .groupBy("place", "row", "column")
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    by_pair = matches.repartition("query_id").groupBy("query_id", "vec_id")
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        by_pair.agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .where(F.col("rank") <= k)
    )


@dataclass(frozen=True)
class NeighbourIndex:
    """A reusable LSH index that stores every valid candidate with its bucket in each table.

    A table's buckets are hash-partitioned into roughly task-sized cells. The join key ``place`` is
    (table, cell, vector dimension). A query is sent once per key, however many buckets it probes.
    """

    hashed: DataFrame
    prober: Prober
    n_cells: int
    task_components: int

    @classmethod
    def build(
        cls,
        candidates: DataFrame,
        *,
        n_tables: int = 4,
        task_components: int = TASK_COMPONENTS,
        seed: int = 0,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> NeighbourIndex:
        """Build an index from rows with an integer id and a vector; other columns are ignored.

        A row is skipped if its id is null, or its vector is null, zero or contains a null or
        non-finite value.
        """
        valid = _select_valid_vectors(candidates, vec_id, vector)
        norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: F.hypot(acc, x))
        count, n_components, max_norm = valid.agg(
            F.count("*"),
            F.zeroifnull(F.sum(F.size("vector"))),
            F.coalesce(F.max(norm), F.lit(1)),
        ).first()
        n_hashes = estimate_hash_count(count, _BUCKET_SIZE, _SLOT_WIDTH)
        hashes = StableHashes(n_tables, n_hashes, _SLOT_WIDTH, seed)
        hashed = materialize(
            hashes.with_buckets(valid, lambda matrix: matrix / max_norm)
        )
        n_cells = n_components // task_components + 1
        return cls(hashed, Prober(hashes, max_norm), n_cells, task_components)

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        max_probes: int = 1_024,
        vec_id: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the double-precision inner product of the original vectors; ties go to the
        smaller id. Candidates with the query's id or a different dimension are skipped. A query
        falls back to a full scan if ``max_probes`` per table can't reach ``recall``, or the initial
        probes find fewer than k positive scores. With fewer than k candidates, all are returned.

        Queries are validated like candidates. For duplicate ids, the greatest query vector and the
        highest-scoring candidate are used. The result is empty if either input is empty.
        """
        if k < 1 or not 0 < recall < 1:
            raise ValueError("k must be at least 1, and the recall must lie in (0, 1)")
        prober = self.prober
        unique_queries = (
            _select_valid_vectors(queries, vec_id, vector)
            .groupBy("id")
            .agg(F.max("vector").alias("vector"))
        )
        initial_queries = unique_queries.withColumn("floor", F.lit(None).cast("double"))
        initial_plans = _with_probe_plans(
            initial_queries, lambda vectors, _: prober.scouting_plans(vectors)
        )
        initial_matches = materialize(_rank_top_k(self._visit(initial_plans, 1, k), k))

        lower_bounds = initial_matches.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        planner = partial(prober.plans, recall=recall, max_probes=max_probes)
        probe_plans = _with_probe_plans(
            unique_queries.join(lower_bounds, "id", "left"), planner
        )
        matches = self._visit(probe_plans, prober.hashes.n_tables, k)
        return _rank_top_k(matches.union(initial_matches.drop("rank")), k)

    def _cell(self, bucket: Column) -> Column:
        return F.pmod(F.xxhash64(bucket), F.lit(self.n_cells))

    def _visit(self, probe_plans: DataFrame, n_tables: int, k: int) -> DataFrame:
        """Cogroup queries with their buckets' candidates and score them in bounded-size tasks."""
        join_key = F.array("table", "cell", F.size("vector")).alias("place")
        all_cells = F.sequence(F.lit(0).cast("bigint"), F.lit(self.n_cells - 1))
        cells = F.coalesce(
            F.array_distinct(F.transform("buckets", self._cell)), all_cells
        )
        cell_buckets = F.filter(
            "buckets", lambda bucket: self._cell(bucket) == F.col("cell")
        )
        probes = (
            probe_plans.select("*", F.posexplode("plans").alias("table", "buckets"))
            .withColumn("cell", F.explode(cells))
            .select(join_key, "id", "vector", "floor", cell_buckets.alias("buckets"))
        )
        tables = F.posexplode(F.slice("buckets", 1, n_tables)).alias("table", "bucket")
        entries = (
            self.hashed.select("*", tables)
            .withColumn("cell", self._cell(F.col("bucket")))
            .select(join_key, "id", "vector", "bucket")
        )
        # Split skewed keys into a grid, with queries across rows and candidates across columns.
        n_parts = F.ceil(F.sum(F.size("vector")) / (2 * self.task_components))
        grid_rows = probes.groupBy("place").agg(n_parts.alias("n_rows"))
        grid_columns = entries.groupBy("place").agg(n_parts.alias("n_columns"))
        grids = materialize(grid_rows.join(grid_columns, "place"))
        query_groups = _replicate_across_grid(probes, grids, "row", "column")
        cogrouped = query_groups.cogroup(
            _replicate_across_grid(entries, grids, "column", "row")
        )
        return cogrouped.applyInArrow(
            lambda queries, candidates: rerank(queries, candidates, k),
            from_arrow_schema(MATCH_SCHEMA),
        )
