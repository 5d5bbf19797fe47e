"""Group documents into candidate families, so that no similar pair spans two families.

This uses prefix filtering. With shingles ordered by ascending frequency, two sets that meet the
threshold must share a shingle in their prefixes: the first ``n - ceil(threshold * n) + 1`` of ``n``
(Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning").
A family is a connected component of documents that share prefix shingles. Most documents have
enough unique shingles to stay isolated, and widely quoted passages sort too late to connect them.

Frequencies are exact. Each input slice sends its distinct shingles to hash buckets as packed
arrays, and receives statistics for those that occur at least twice. Even a hot shingle therefore
costs its bucket only one entry per slice. Hash collisions in a bucket can only enlarge a family.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from nightledger.llm.arrays import (
    lengths_to_run_ids,
    pack_runs,
    positions_in_runs,
    to_python_list,
    run_starts,
    mix64,
)
from nightledger.llm.frames import slice_text_batches
from nightledger.llm.jaccard.shingles import (
    ShingleSets,
    set_digests,
    set_sizes,
    shingle_sets,
)
from nightledger.operators.graph import local_connected_components
from nightledger.session import shuffle_partitions

_BUCKET_TEXT_BYTES = 8 << 20
# Each task sorts its buckets; many more per task would spill a second copy to disk.
_BUCKETS_PER_TASK = 8
_TOLERANCE = 1e-6
# A message holds one packed array per field, with one element per shingle: its low 32 bits, the
# index of its first document in the slice, its slice and global counts, and its first doc overall.
_FIELDS = {
    "mark": "<u4",
    "holder": "<u2",
    "n_here": "<u2",
    "frequency": "<i8",
    "anchor": "<i8",
}
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": "int32", "slice": "int64"}
    | dict.fromkeys(["ledger", *_FIELDS], "binary")
)


def _pack_messages(
    buckets, slices, starts: np.ndarray, **fields: np.ndarray
) -> pa.Table:
    """Pack the field arrays into one message per run, split at ``starts``."""
    columns = {
        "bucket": np.full(len(starts), buckets),
        "slice": np.full(len(starts), slices),
    }
    for name, values in fields.items():
        columns[name] = pack_runs(
            values.astype(_FIELDS[name]), np.r_[starts, len(values)]
        )
    return pa.table(
        dict.fromkeys(_MESSAGE_SCHEMA.names, pa.nulls(len(starts))) | columns
    ).cast(_MESSAGE_SCHEMA)


def _unpack_messages(messages: pa.Table, *fields: str) -> list[np.ndarray]:
    """Return one array per field, concatenated across all messages."""
    return [
        np.frombuffer(b"".join(to_python_list(messages[name])), _FIELDS[name])
        for name in fields
    ]


def _build_bucket_messages(
    ids: np.ndarray, sets: ShingleSets, slice_id: int, n_buckets: int
) -> pa.Table:
    """Build a slice's bucket messages, plus the metadata (``ledger``) to decode the responses."""
    shingles = np.concatenate(sets)
    sizes = set_sizes(sets)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_idx = lengths_to_run_ids(sizes).astype(np.uint16)[order]
    first_idx = run_starts(shingles)
    distinct = shingles[first_idx]
    buckets = (distinct >> 32) * n_buckets >> 32
    starts = run_starts(buckets)
    local_counts = np.diff(first_idx, append=len(shingles))
    fields = {"mark": distinct, "holder": doc_idx[first_idx], "n_here": local_counts}
    digests = np.frombuffer(b"".join(to_python_list(set_digests(sets))), "V16")
    metadata = BytesIO()
    np.savez(
        metadata,
        ids=ids,
        sizes=sizes,
        digests=digests,
        holders=np.delete(doc_idx, first_idx),
    )
    # Route the metadata through an arbitrary bucket, which forwards it unchanged.
    bucket = int(mix64(np.array([slice_id]))[0] % n_buckets)
    metadata_row = {"bucket": bucket, "slice": slice_id, "ledger": metadata.getvalue()}
    messages = _pack_messages(buckets[starts], slice_id, starts, **fields)
    return pa.concat_tables(
        [messages, pa.Table.from_pylist([metadata_row], _MESSAGE_SCHEMA)]
    )


def _aggregate_shingle_frequencies(bucket: pa.Table) -> pa.Table:
    """Return the frequency and first document (``anchor``) of each slice's shared shingles."""
    requests = bucket.filter(pc.is_null(bucket["ledger"]))
    hashes, doc_idx, local_counts = _unpack_messages(
        requests, "mark", "holder", "n_here"
    )
    lengths = pc.binary_length(requests["mark"]).to_numpy() // hashes.itemsize
    slices = np.repeat(requests["slice"].to_numpy(), lengths)
    order = np.argsort(hashes)
    first_idx = run_starts(hashes[order])
    shingle_ids = np.empty(len(hashes), np.int64)
    shingle_ids[order] = lengths_to_run_ids(np.diff(first_idx, append=len(hashes)))
    frequencies = np.add.reduceat(local_counts[order], first_idx, dtype=np.int64)
    anchors = np.minimum.reduceat((slices << 16 | doc_idx)[order], first_idx)
    shared = np.flatnonzero(frequencies[shingle_ids] > 1)
    starts = run_starts(slices[shared])
    responses = _pack_messages(
        bucket["bucket"][0].as_py(),
        slices[shared][starts],
        starts,
        holder=doc_idx[shared],
        n_here=local_counts[shared],
        frequency=frequencies[shingle_ids[shared]],
        anchor=anchors[shingle_ids[shared]],
    )
    metadata_rows = bucket.filter(pc.is_valid(bucket["ledger"]))
    return pa.concat_tables([responses, metadata_rows.cast(_MESSAGE_SCHEMA)])


def _link_prefix_shingles(messages: pa.Table, threshold: float) -> pa.Table:
    """Connect each document in a slice to hub nodes representing its shared prefix shingles."""
    metadata = np.load(BytesIO(messages["ledger"].drop_null()[0].as_py()))
    ids, sizes = metadata["ids"], metadata["sizes"]
    # Sorting by bucket aligns the responses with the remaining document indices in the metadata.
    responses = messages.filter(pc.is_null(messages["ledger"])).sort_by("bucket")
    doc_idx, local_counts = _unpack_messages(responses, "holder", "n_here")
    frequencies, anchors = _unpack_messages(responses, "frequency", "anchor")
    response_idx = np.r_[np.arange(len(doc_idx)), lengths_to_run_ids(local_counts - 1)]
    doc_idx = np.r_[doc_idx, metadata["holders"]]
    # Shingles with the same anchor and frequency sort together and share a hub node.
    hubs = mix64(mix64(anchors) + frequencies.astype(np.uint64)).view(np.int64)[
        response_idx
    ]
    order = np.lexsort((hubs, frequencies[response_idx], doc_idx))
    doc_idx, hubs = doc_idx[order], hubs[order]
    suffix_lengths = np.bincount(doc_idx, minlength=len(ids))[
        doc_idx
    ] - positions_in_runs(doc_idx)
    in_prefix = suffix_lengths >= threshold * sizes[doc_idx] - _TOLERANCE
    nodes, roots = local_connected_components(ids[doc_idx[in_prefix]], hubs[in_prefix])
    digests = pa.array(metadata["digests"].tolist(), pa.binary())
    documents = pa.table({"id": ids, "n_shingles": sizes, "digest": digests})
    edges = pa.table({"id": nodes, "tied_to": roots}).filter(nodes != roots)
    return pa.concat_tables([documents, edges], promote_options="default")


def compute_shingle_stats(texts: DataFrame, width: int, threshold: float) -> DataFrame:
    """Compute document statistics and family edges from non-null ``id`` and ``text`` rows.

    Each text is shingled once and yields a row with its ``id``, ``n_shingles`` and set ``digest``.
    Additional rows are edges from ``id`` to ``tied_to``; their components are the families.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    cores = texts.sparkSession.sparkContext.defaultParallelism
    n_buckets = text_bytes // _BUCKET_TEXT_BYTES + cores
    schema = from_arrow_schema(_MESSAGE_SCHEMA)
    n_tasks = max(
        shuffle_partitions(texts.sparkSession), n_buckets // _BUCKETS_PER_TASK
    )

    def emit_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_slice_id = TaskContext.get().partitionId() << 20
        for slice_id, rows in enumerate(slice_text_batches(batches), first_slice_id):
            sets = shingle_sets(rows["text"], width)
            yield from _build_bucket_messages(
                rows["id"].to_numpy(), sets, slice_id, n_buckets
            ).to_batches()

    def link_prefixes(messages: pa.Table) -> pa.Table:
        return _link_prefix_shingles(messages, threshold)

    return (
        # Sort so that a retried task produces the same slices and its messages stay consistent.
        texts.sortWithinPartitions("id", "text")
        .mapInArrow(emit_messages, schema)
        # Buckets are equally sized, so round-robin assignment balances tasks better than hashing.
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_shingle_frequencies, schema)
        .groupBy("slice")
        .applyInArrow(
            link_prefixes, "id bigint, n_shingles bigint, digest binary, tied_to bigint"
        )
    )
