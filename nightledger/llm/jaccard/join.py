"""Cluster and remove near-duplicate documents by Jaccard similarity."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import pack_rows, map_texts, unpack_rows, sanitize_text
from nightledger.llm.jaccard.families import compute_shingle_stats
from nightledger.llm.jaccard.regions import TASK_WEIGHT, join_regions
from nightledger.llm.jaccard.shingles import set_digests, shingle_sets
from nightledger.operators.graph import connected_components
from nightledger.operators.sketches import selective_join
from nightledger.operators.skew import lookup_join
from nightledger.storage.scratch import (
    materialize,
    scratch_path,
    scratch_scope,
    ship_package,
    transient_shuffles,
)


def _assign_candidate_families(distinct_sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Assign each distinct set's family as its initial ``region``, dropping singleton families."""
    members = distinct_sets.join(connected_components(edges).toDF("id", "region"), "id")
    members = materialize(members)
    non_singletons = members.groupBy("region").count().filter("count > 1")
    return materialize(lookup_join(members, non_singletons, "region", "left_semi"))


def _with_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    def shingle_batch(batch: pa.StringArray) -> list[pa.Array]:
        sets = shingle_sets(batch, width)
        return [
            set_digests(sets),
            pa.array([hashes.tobytes() for hashes in sets], pa.binary()),
        ]

    member_texts = selective_join(texts, members, "id").distinct()
    shingled = map_texts(
        member_texts, "text", shingle_batch, "own_digest binary, shingles binary"
    )
    return shingled.filter("digest = own_digest").select(*members.columns, "shingles")


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
    by_family: bool = True,
    task_weight: int = TASK_WEIGHT,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return only the integer ``doc_id``, ``n_shingles`` and ``component_id`` of each row.

    Two documents are linked if their sets of ``width``-word shingles have a Jaccard similarity of
    at least ``threshold``. Each connected component is labelled with its smallest id. Nothing is
    estimated or capped; shingles are compared by 64-bit hash. Identical sets are joined only once.

    ``count_links`` adds ``n_links``, the number of other directly linked documents, which requires
    comparing all pairs in a near-duplicate cluster. Disabling ``by_family`` uses the whole corpus
    as the initial region, giving the same result in quadratic time. ``task_weight`` limits the
    number of shingles joined per task.

    Null texts and texts without words have no shingles or links. Rows with a null id are dropped.
    Rows sharing an id form one document with the links of all its texts. Empty input gives no rows.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must lie in (0, 1], and a shingle needs a word")
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("id"), sanitize_text(text).alias("text")
    )
    texts = texts.dropna(subset="id")
    with transient_shuffles(docs.sparkSession):
        stats = materialize(compute_shingle_stats(texts, width, threshold))
        doc_stats = stats.filter("tied_to IS NULL").drop("tied_to")
        non_empty = doc_stats.filter("n_shingles > 0").select("digest", "id")
        by_digest = non_empty.distinct().groupBy("digest")
        distinct_sets = materialize(
            by_digest.agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        if by_family:
            members = _assign_candidate_families(
                distinct_sets, stats.select("id", "tied_to")
            )
        else:
            members = distinct_sets.withColumn("region", F.lit(0).cast("bigint"))
        sets = _with_shingles(members, texts, width)
        matches = join_regions(sets, threshold, count_links, task_weight)

        duplicated = distinct_sets.filter("copies > 1").select(
            "digest", F.col("id").alias("root")
        )
        duplicate_edges = lookup_join(non_empty, duplicated, "digest").select(
            "id", "root"
        )
        components = connected_components(
            duplicate_edges.union(matches.select("id", "root"))
        )
    result = lookup_join(doc_stats, components.toDF("id", "component"), "id", "left")
    columns = ["id AS doc_id", "n_shingles", "coalesce(component, id) AS component_id"]
    if count_links:
        duplicate_links = distinct_sets.selectExpr("digest", "copies - 1")
        links = matches.select("digest", "n_links").union(duplicate_links)
        links = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
        result = lookup_join(result, links, "digest", "left", profile=doc_stats)
        columns.append("coalesce(n_links, 0) AS n_links")
    return result.selectExpr(*columns)


def drop_near_copies(
    docs: DataFrame, *, doc_id: str = "doc_id", **options
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per ``jaccard_join`` component and all columns.

    Rows with a null id or no words are retained, as are all rows that share a retained id.
    """
    spark = docs.sparkSession
    duplicates_path = scratch_path(spark, "copies")
    # Dropping many duplicates shuffles the texts, so free the intermediate files' disk space first.
    with scratch_scope(spark), transient_shuffles(spark):
        components = jaccard_join(docs, doc_id=doc_id, **options)
        duplicate_ids = (
            components.filter("doc_id != component_id").select("doc_id").distinct()
        )
        duplicate_ids = materialize(duplicate_ids, folder=duplicates_path)
    rows = pack_rows(docs, doc_id=F.col(doc_id).cast("bigint"))
    return unpack_rows(lookup_join(rows, duplicate_ids, "doc_id", "left_anti"))
