"""Test LSH embedding deduplication and nearest-neighbour search against brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from nightledger.llm.embedding_dedup import link_embeddings, plan_hashes
from nightledger.llm.neighbours import NeighbourIndex
from nightledger.llm.neighbours.probing import probe_order
from nightledger.llm.queries import embedding_duplicates, nearest_embeddings
from nightledger.llm.vectors import unit_rows
from nightledger.session import create_small_df
from tests.llm.support import (
    assert_columns_survive,
    corpus_database,
    min_reachable_ids,
    with_clashing_columns,
)
from tests.support import to_multiset

EMBEDDING_DDL = "vec_id bigint, embedding array<float>, label int"
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def round_to_float32(matrix):
    """Round to float32 precision so values can be stored losslessly in a float column."""
    return matrix.astype(np.float32).astype(float)


def make_embeddings(spark, vectors):
    return create_small_df(
        spark, [(n, vector, n % 2) for n, vector in enumerate(vectors)], EMBEDDING_DDL
    )


def brute_force_links(matrix, labels):
    unit_vectors = unit_rows(matrix)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    links = np.argwhere(np.triu(adjacency, 1)).tolist()
    component_ids = min_reachable_ids(range(len(matrix)), links)
    n_links = Counter(node for link in links for node in link)
    return [
        (n, n_links[n], component_ids[n], component_ids[n] == n)
        for n in range(len(matrix))
    ]


def compute_recall(neighbours_df, matrix, query_ids, k):
    """Validate ranks and scores, then return the mean recall@k."""
    rows_by_query, hits = defaultdict(list), 0
    for row in sorted(neighbours_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(query_ids)
    for query_id, rows in rows_by_query.items():
        scores = matrix @ matrix[query_id]
        ids = [row.vec_id for row in rows]
        scores[query_id] = -math.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            scores[ids].tolist(), rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(set(ids) & set(np.argsort(-scores.round(9), kind="stable")[:k]))
    return hits / k / len(rows_by_query)


def test_links_match_brute_force_for_clusters_duplicates_and_chains(stressed):
    rng = np.random.default_rng(1)
    angles = np.arange(24)[:, None] * 0.12
    matrix = round_to_float32(
        np.vstack(
            [
                rng.normal(size=(150, 16)),
                (rng.normal(size=16) + rng.normal(size=(120, 16)) * 0.1) * 1e30,
                np.tile(rng.normal(size=16), (40, 1)),
                np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1],
            ]
        )
    )
    linked_df = link_embeddings(
        make_embeddings(stressed, matrix.tolist()), within="label", block_rows=16
    )
    result_df = linked_df.select("vec_id", "n_links", "component_id", "kept")
    assert to_multiset(result_df) == to_multiset(
        brute_force_links(matrix, np.arange(len(matrix)) % 2)
    )


@pytest.mark.parametrize("n_vectors", [100, 10**7])
def test_pairs_at_threshold_share_a_bucket_at_any_corpus_size(n_vectors):
    rng = np.random.default_rng(2)
    left, orthogonal = (unit_rows(rng.normal(size=(4_000, 64))) for _ in range(2))
    orthogonal = unit_rows(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = 0.93 * left + math.sqrt(1 - 0.93**2) * orthogonal
    hashes = plan_hashes(n_vectors, 0.93, miss_chance=0.001, seed=0)
    assert (hashes.buckets(left) == hashes.buckets(right)).any(axis=1).mean() >= 0.997


def test_link_embeddings_handles_edge_case_rows(spark):
    unlinked_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)
    ]
    unlinked_rows += [
        (4, [1.0, 1.0], None),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0, 0.0], 1),
    ]
    unlinked_rows += [(None, [1.0, 1.0], 1)]
    rows = [(2, [1.0, 1.0], 1), (2, [1.0, 1.0], 1), (3, [5.0, 6.0], 1), *unlinked_rows]
    input_df = with_clashing_columns(create_small_df(spark, rows, EMBEDDING_DDL))
    linked_df = link_embeddings(input_df, within="label")
    assert to_multiset(
        linked_df.select("vec_id", "n_links", "component_id", "kept")
    ) == to_multiset(
        [
            (2, 2, 2, True),
            (2, 2, 2, True),
            (3, 2, 2, False),
            *((n, 0, n, True) for n, *_ in unlinked_rows),
        ]
    )
    assert_columns_survive(linked_df, "kept", "n_links")
    assert link_embeddings(make_embeddings(spark, [])).isEmpty()


def test_sample_queries_match_brute_force(spark, sample):
    rows = corpus_database(sample).execute("FROM embeddings ORDER BY vec_id").fetchall()
    matrix, labels = (np.array([row[column] for row in rows]) for column in (1, 2))
    assert to_multiset(embedding_duplicates(spark, sample)) == to_multiset(
        brute_force_links(matrix, labels)
    )
    query_ids = range(0, len(rows), 20)
    assert (
        compute_recall(nearest_embeddings(spark, sample), matrix, query_ids, 20) >= 0.95
    )


def test_recall_holds_with_varying_norms_and_one_third_duplicates(stressed):
    rng = np.random.default_rng(3)
    matrix = round_to_float32(
        rng.normal(size=(3_000, 24)) * rng.lognormal(0, 0.3, (3_000, 1))
    )
    matrix[::3] = matrix[0]
    vectors_df = make_embeddings(stressed, matrix.tolist())
    index = NeighbourIndex.build(vectors_df, task_components=1_000)
    neighbours_df = index.search(vectors_df.filter("vec_id % 10 = 0"), 10)
    assert compute_recall(neighbours_df, matrix, range(0, 3_000, 10), 10) >= 0.95


def test_falls_back_to_exact_search_when_probes_are_exhausted(spark):
    matrix = round_to_float32(np.random.default_rng(4).normal(size=(2_000, 32)))
    vectors_df = make_embeddings(spark, matrix.tolist())
    neighbours_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id < 50"), 5, max_probes=1
    )
    assert compute_recall(neighbours_df, matrix, range(50), 5) == 1


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_id(spark):
    rows = [
        (0, [1.0, 0.0], 1),
        (3, [2.0, 1.0], 1),
        (1, [2.0, -5.0], None),
        (1, [2.0, -5.0], None),
    ]
    rows += [(2, [-4.0, 0.0], 1), (None, [9.0, 9.0], 1), (4, [1.0, 1.0, 1.0], 1)]
    rows += [(-1 - n, vector, 1) for n, vector in enumerate(INVALID_VECTORS)]
    vectors_df = with_clashing_columns(create_small_df(spark, rows, EMBEDDING_DDL))
    neighbours_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.filter("vec_id <= 0"), 20
    )
    assert sorted(neighbours_df.collect()) == [
        (0, 1, 1, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, -4.0),
    ]
    assert (
        NeighbourIndex.build(make_embeddings(spark, []))
        .search(vectors_df, 20)
        .isEmpty()
    )


def test_probes_start_at_query_bucket_and_cross_nearest_boundary_first():
    mean = np.array([[0.9, 5.3, 2.5]])
    spread = np.array([0.3])
    keys, probabilities = probe_order(mean, spread, np.array([100, 10, 1]), limit=4)
    assert keys.tolist() == [[52, 152, 42, 142]]
    assert (
        probabilities.tolist()
        == probe_order(mean, spread, np.ones(3, int), 27)[1][:, :4].tolist()
    )
