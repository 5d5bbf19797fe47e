"""Tests for weighted shard assignment and minimal reassignment when a shard changes."""

from collections import Counter, defaultdict
from zlib import crc32

import pytest

from nightledger.llm.queries import document_shards
from nightledger.llm.sharding import (
    assign_shards,
    find_reassigned_rows,
    shard_for_key,
    write_shards,
)
from nightledger.session import create_small_df
from tests.llm.support import (
    DOCUMENT_DDL,
    EDGE_CASE_TEXTS,
    assert_columns_survive,
    collect_by_id,
    make_documents,
    with_clashing_columns,
)


@pytest.fixture
def keys(spark):
    return spark.range(40_000).toDF("doc_id")


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(keys):
    counts = dict(keys.groupBy(shard_for_key("doc_id", [1, 0, 3, 4])).count().collect())
    assert counts == pytest.approx({0: 5_000, 2: 15_000, 3: 20_000}, rel=0.04)


def test_adding_shard_reassigns_proportional_share_to_new_shard_only(keys):
    reassigned_counts = Counter(
        row.new_shard for row in find_reassigned_rows(keys, [1] * 7, [1] * 8).collect()
    )
    assert reassigned_counts == pytest.approx({7: 5_000}, rel=0.04)


def test_removing_shard_reassigns_only_its_rows(keys):
    assert {
        row.old_shard
        for row in find_reassigned_rows(keys, [1, 2, 1], [1, 0, 1]).collect()
    } == {1}


def test_slots_are_contiguous_with_duplicate_and_null_keys(stressed):
    rows = (
        [(doc_id, "t", None) for doc_id in range(200)]
        + [(7, "t", None)] * 100
        + [(None, None, None)] * 5
    )
    assigned_rows = assign_shards(
        create_small_df(stressed, rows, DOCUMENT_DDL), [1, 1]
    ).collect()
    assert len(assigned_rows) == 305
    assert len({(row.doc_id, row.shard) for row in assigned_rows}) == 201
    assert_contiguous_slots(assigned_rows)


def test_document_shards_handles_edge_case_texts(spark, tmp_path):
    make_documents(spark, EDGE_CASE_TEXTS).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    rows = sorted(document_shards(spark, str(tmp_path)).collect())
    payloads = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert [row[1:3] for row in rows] == [
        (len(payload) + 1, crc32(payload)) for payload in payloads
    ]
    assert all(row.grown_shard in (row.shard, 16) for row in rows)
    assert_contiguous_slots(rows)


def test_written_shards_match_assignments(spark, tmp_path):
    docs_df = make_documents(spark, EDGE_CASE_TEXTS)
    write_shards(docs_df, f"{tmp_path}/shards", [1, 2, 1])
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_by_id(written_df, "shard") == collect_by_id(
        assign_shards(docs_df, [1, 2, 1]), "shard"
    )


def test_handles_column_name_collisions_and_empty_input(spark):
    docs_df = with_clashing_columns(make_documents(spark, ["a", "b"]))
    assert_columns_survive(assign_shards(docs_df, [1, 1]), "shard", "slot")
    assert assign_shards(make_documents(spark, []), [1]).isEmpty()


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("doc_id", weights)
