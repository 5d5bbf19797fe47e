"""Test the metric-space Jaccard join against a brute-force all-pairs comparison."""

import random
import re
import time
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nightledger.llm.jaccard import drop_near_copies, jaccard_join
from nightledger.llm.jaccard.shingles import intersection_sizes
from nightledger.llm.jaccard.voronoi import assign_core_pivots, join_in_task
from nightledger.llm.queries import near_copy_classes
from nightledger.session import create_small_df
from nightledger.storage.scratch import scratch_path, scratch_scope
from tests.llm.support import (
    DOCUMENT_DDL,
    EDGE_CASE_TEXTS,
    assert_columns_survive,
    corpus_database,
    make_documents,
    min_reachable_ids,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset


def brute_force_components(texts):
    """Return (ID, shingle count, component ID, link count) rows by comparing all pairs sharing a shingle."""
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles[doc_id] = {tuple(words[start : start + 5]) for start in starts}
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    links = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 9 * n >= 4 * (len(shingles[a]) + len(shingles[b]))
    ]
    component_ids = min_reachable_ids(texts, links)
    n_links = Counter(node for link in links for node in link)
    return [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id], n_links[doc_id])
        for doc_id in texts
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Return texts with exact duplicates, tight and loose clusters, a chain, a shared passage and edge cases."""
    base = generate_text(1, 200)
    passage = generate_text(2, 60)
    chain_words = generate_text(3, 700).split()
    numbered_words = [f"w{n}" for n in range(15)]
    texts = [
        *[generate_text(4, 30)] * 40,
        *(apply_random_edits(base, seed, 1 + seed % 4) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 9)),
        *(f"{generate_text(100 + n, 4 + 2 * n)} {passage}" for n in range(20)),
        # Sharing 8 of 10 shingles exactly meets the similarity threshold; 8 of 11 falls below it.
        *(" ".join(numbered_words[:length]) for length in (12, 14)),
        *(" ".join(numbered_words[::-1][:length]) for length in (12, 15)),
        *("Two Words", "two\nwords ", "words two", "É", "é"),
        *EDGE_CASE_TEXTS * 2,
        *(
            generate_text(5, 60_000),
            apply_random_edits(generate_text(5, 60_000), 0, 500),
        ),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_sample_components_match_brute_force(spark, sample):
    texts = dict(
        corpus_database(sample).execute("SELECT doc_id, text FROM documents").fetchall()
    )
    assert to_multiset(near_copy_classes(spark, sample)) == to_multiset(
        row[:3] for row in brute_force_components(texts)
    )


def test_links_are_counted_once_across_split_regions(stressed, crowded):
    result_df = jaccard_join(
        make_documents(stressed, crowded), count_links=True, task_weight=60_000
    )
    assert to_multiset(result_df) == to_multiset(
        brute_force_components(dict(enumerate(crowded)))
    )


@pytest.mark.parametrize("by_family, task_weight", [(True, 50_000), (False, 250_000)])
def test_dense_cluster_components_match_brute_force_without_link_counts(
    spark, crowded, by_family, task_weight
):
    result_df = jaccard_join(
        make_documents(spark, crowded), by_family=by_family, task_weight=task_weight
    )
    assert to_multiset(result_df) == to_multiset(
        row[:3] for row in brute_force_components(dict(enumerate(crowded)))
    )


def scratch_tables(spark):
    """Read all tables in the current scratch scope."""
    scratch_dir = Path(urlparse(scratch_path(spark, "any")).path).parent
    return [pq.read_table(path) for path in scratch_dir.rglob("table-*")]


def test_splitting_loose_cluster_does_not_duplicate_stored_shingles(spark):
    texts = [
        apply_random_edits(generate_text(1, 200), seed, 1 + seed % 6)
        for seed in range(60)
    ]
    with scratch_scope(spark):
        result_df = jaccard_join(
            make_documents(spark, texts), count_links=True, task_weight=100_000
        )
        assert to_multiset(result_df) == to_multiset(
            brute_force_components(dict(enumerate(texts)))
        )
        row_counts = [
            len(table)
            for table in scratch_tables(spark)
            if "shingles" in table.column_names
        ]
    assert 0 < sum(row_counts) <= 2 * len(texts)


def test_completed_steps_clean_up_shuffle_files(spark):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_block_manager.localDirsString()]

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    conf_before = spark.conf.getAll
    jaccard_join(
        make_documents(
            spark,
            [apply_random_edits(generate_text(1, 200), seed, 1) for seed in range(9)],
        )
    )
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert spark.conf.getAll == conf_before


@given(st.lists(st.sets(st.integers(0, 12), min_size=1), min_size=2, max_size=9))
@settings(deadline=None)
def test_intersection_sizes_match_python_sets(sets):
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    half = len(sets) // 2
    expected = [[len(a & b) for b in sets[half:]] for a in sets[:half]]
    assert intersection_sizes(arrays[:half], arrays[half:]).tolist() == expected


def test_join_in_task_prunes_most_pairs_without_missing_links():
    rng = random.Random(1)
    sets = [set(rng.sample(range(n % 6 * 40, n % 6 * 40 + 46), 40)) for n in range(300)]
    arrays = [np.array(sorted(values), np.uint64) for values in sets]
    indices = np.arange(300)
    leaves = list(join_in_task(arrays, indices, indices, 0.8))
    links = [
        (left[a], right[b])
        for left, right, adjacency in leaves
        for a, b in np.argwhere(adjacency)
    ]
    pairs = ((a, b) for a in indices for b in indices)
    assert sorted(links) == [
        (a, b) for a, b in pairs if 9 * len(sets[a] & sets[b]) >= 4 * 80
    ]
    assert sum(adjacency.size for _, _, adjacency in leaves) < 300**2 / 4


def test_core_pivots_linked_through_a_later_pivot_form_one_component():
    low, high, middle, far = (
        np.arange(n, n + 20, dtype=np.uint64) for n in (0, 4, 2, 50)
    )
    pivots = [far, low, high, middle]
    assert assign_core_pivots(pivots, pivots, 0.8).tolist() == [-1, 1, 1, 1]


def test_deduplication_keeps_one_id_per_component_and_preserves_columns(spark):
    rows = [(3, "a b", "x"), (3, "a b", "x"), (5, "A  B", None), (None, "a b", "x")]
    rows += [(7, None, "x"), (8, None, "x")]
    deduplicated_df = drop_near_copies(
        with_clashing_columns(create_small_df(spark, rows, DOCUMENT_DDL))
    )
    assert to_multiset(deduplicated_df.select("doc_id")) == {
        (3,): 2,
        (None,): 1,
        (7,): 1,
        (8,): 1,
    }
    assert_columns_survive(deduplicated_df)


def test_deduplication_retains_only_duplicate_ids_in_scratch_storage(spark):
    with scratch_scope(spark):
        deduplicated_df = drop_near_copies(
            make_documents(
                spark,
                [generate_text(1, 200), generate_text(1, 199), generate_text(2, 200)],
            )
        )
        assert [table.to_pydict() for table in scratch_tables(spark)] == [
            {"doc_id": [1]}
        ]
        assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
            [(0,), (2,)]
        )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words(spark, texts):
    result_df = jaccard_join(make_documents(spark, texts), count_links=True)
    assert to_multiset(result_df) == to_multiset(
        (n, 0, n, 0) for n in range(len(texts))
    )
