"""Queries that apply each operator to a full table with production parameters.

``location`` is a directory containing ``documents.parquet`` (doc_id, text, lang, source, n_chars),
``labels.parquet`` (doc_id, quality), ``embeddings.parquet`` (vec_id, embedding, label) and
``pages.parquet`` (page_id, url, html). Vocabularies are read from a directory that defaults to the
environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm.bpe import ByteBpe, encode_texts
from nightledger.llm.embedding_dedup import link_embeddings
from nightledger.llm.jaccard import jaccard_join
from nightledger.llm.mixing import count_words, round_robin_weights, plan_mix
from nightledger.llm.neighbours import NeighbourIndex
from nightledger.llm.pages import extract_main_text
from nightledger.llm.pii import find_personal_data, fit_span_model
from nightledger.llm.pii.spans import BASE_KINDS
from nightledger.llm.quality import QualityModel, fit_quality, score_quality
from nightledger.llm.sharding import assign_shards, shard_for_key
from nightledger.llm.token_counts import TokenCounter, count_tokens
from nightledger.storage.scratch import materialize

SOURCE_WEIGHTS = round_robin_weights([1, 2, 3])
N_SHARDS = 16
N_NEIGHBOURS = 20
MIN_QUALITY_SCORE = 0.3
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def _tokenizer_file(name: str, folder: str | None) -> Path:
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"pass the folder that holds {name}, or set TOKENIZER_DIR to it"
        )
    return Path(folder, name)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> ByteBpe:
    return ByteBpe.from_rank_file(
        _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    spark: SparkSession, docs: DataFrame, location: str
) -> QualityModel:
    """Train the quality classifier on the labels at ``location``, excluding a 20% holdout set."""
    return fit_quality(
        docs, read_table(spark, location, "labels").filter(~_is_held_out())
    )


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Compute how many words to sample from each document for a corpus-sized data mix.

    Source weights cycle through 1, 2 and 3, and each source is capped at three epochs.
    """
    docs = read_table(spark, location, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", count_words("text").alias("size"))
    )
    plan = plan_mix(doc_sizes, SOURCE_WEIGHTS, F.col("size"))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's shard and slot among 16 equal shards, and its shard among 17."""
    doc_metadata = read_table(spark, location, "documents").select(
        "doc_id",
        (F.length(_text_bytes()).cast("bigint") + 1).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(materialize(doc_metadata), [1] * N_SHARDS)
    return sharded.withColumn(
        "grown_shard", shard_for_key("doc_id", [1] * (N_SHARDS + 1))
    )


def embedding_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Link and cluster embeddings that share a label and have cosine similarity of at least 0.93."""
    vectors = read_table(spark, location, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    linked = link_embeddings(vectors, threshold=0.93, within="label")
    return linked.select("vec_id", "n_links", "component_id", "kept")


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is a multiple of 20."""
    vectors = read_table(spark, location, "embeddings")
    return NeighbourIndex.build(vectors).search(
        vectors.filter("vec_id % 20 = 0"), N_NEIGHBOURS
    )


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality score, predicted class and holdout flag."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return score_quality(docs, train_quality_model(spark, docs, location)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def near_copy_classes(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return jaccard_join(
        read_table(spark, location, "documents"), threshold=0.8, width=5
    )


def bpe_round_trip(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return SHA-256 digests of each document's token ids and of the bytes they decode to."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    encoded = encode_texts(
        docs, load_training_vocabulary(tokenizer_dir), packed=True, decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(
    spark: SparkSession, location: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    counter = TokenCounter.from_file(
        _tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    return count_tokens(docs, counter).select(
        "doc_id",
        F.length(_text_bytes()).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return all PII spans per document, plus counts by kind and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, location, "documents").select("doc_id", "text")
    base_spans = F.filter("spans", lambda span: span["is_base"])
    return find_personal_data(docs, fit_span_model(docs)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """Return each page's extracted main text and its character count."""
    pages = read_table(spark, location, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)
