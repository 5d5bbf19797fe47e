"""Pipeline from raw documents to token ids: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages except the last preserve their input columns, including extra columns of any name. Every
stage processes full texts regardless of length, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.llm import queries
from nightledger.llm.bpe import encode_texts
from nightledger.llm.frames import pack_rows, unpack_rows
from nightledger.llm.jaccard import drop_near_copies
from nightledger.llm.mixing import mix_texts
from nightledger.llm.pii import fit_span_model, redact_personal_data
from nightledger.llm.quality import score_quality
from nightledger.session import build_session
from nightledger.storage.scratch import scratch_path, scratch_scope


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("bigint")
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores below the threshold.

    Null text is scored as empty, and all rows are kept if there are no labels. Only the text is
    scored, so nulls in other columns have no effect and duplicate rows get the same outcome.
    """
    model = queries.train_quality_model(spark, docs, sf_dir)
    scored_df = score_quality(pack_rows(docs), model, text="row.text")
    return unpack_rows(scored_df.filter(F.col("score") >= queries.MIN_QUALITY_SCORE))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping all rows with the smallest id in each cluster.

    Rows with a null id, null text or no words are always kept.
    """
    return drop_near_copies(docs, threshold=0.8, width=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. All rows are kept, and null text stays null."""
    return _recompute_char_counts(redact_personal_data(docs, fit_span_model(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share of words, with one row per document and epoch.

    Ids may therefore repeat, and one text per source may be truncated. Texts that are null or have
    no words are dropped. A null source or id is treated as a regular value, and duplicate rows are
    sampled equally often.
    """
    return _recompute_char_counts(mix_texts(docs, queries.SOURCE_WEIGHTS))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's id, source and token ids, and whether the tokens round-trip to its text.

    Null or empty text has no tokens. Each input row produces one output row, including duplicates
    and rows with nulls.
    """
    texts_df = docs.select("doc_id", "source", "text")
    encoded_df = encode_texts(texts_df, queries.load_training_vocabulary(), decode=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return encoded_df.withColumn("round_trips", round_trips).drop("text", "decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", redact),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input returns an empty result.

    Each stage's output is written to shared scratch storage, then its intermediate tables are
    deleted.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "location", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="a new folder to write the token ids to, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.location).write.parquet(arguments.output)
