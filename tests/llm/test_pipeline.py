"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from nightledger.llm.queries import load_training_vocabulary
from nightledger.session import create_small_df
from tests.llm.support import (
    DOCUMENT_DDL,
    assert_columns_survive,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset

LONG_TEXT = generate_text(0, 30_000)
NEAR_DUPLICATE_ROW = (2, f"{LONG_TEXT} More.", None)
# The email address is synthetic.
PRIVATE = (None, "Write to jo@example.com", "a")
REDACTED = (None, "Write to [EMAIL]", "a")
BASE_ROWS = [
    (1, LONG_TEXT, "a"),
    (1, LONG_TEXT, "a"),
    (3, None, "a"),
    (4, "", None),
    (5, "Two words", None),
]


def write_corpus(spark, folder, texts, labels):
    rows = [(doc_id, text, f"source{doc_id % 2}") for doc_id, text in texts.items()]
    docs_df = create_small_df(spark, rows, DOCUMENT_DDL).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    docs_df.withColumn("score", F.lit("mine")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df = create_small_df(spark, labels.items(), "doc_id bigint, quality int")
    labels_df.write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_pipeline_removes_junk_duplicates_and_pii_and_keeps_clean_documents(
    spark, tmp_path, monkeypatch
):
    # The low-quality texts, duplicates and email address are synthetic.
    clean_texts = {n: generate_text(n, 120) for n in range(60)}
    low_quality_texts = {
        n: generate_text(n, 120).upper().replace(" ", "!! ") for n in range(100, 141)
    }
    duplicate_texts = {200: clean_texts[0], 201: clean_texts[1] + " More."}
    pii_texts = {300: f"{generate_text(300, 120)} Write to jo@example.com"}
    labels = dict.fromkeys(range(50), 1) | dict.fromkeys(range(100, 140), 0)
    location = write_corpus(
        spark,
        tmp_path,
        clean_texts | low_quality_texts | duplicate_texts | pii_texts | {400: None},
        labels,
    )
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(session, docs_df, folder):
            assert docs_df.columns == ["doc_id", "text", "source", "n_chars", "score"]
            stage_inputs[name] = [
                row for row in docs_df.collect() if row.text is not None
            ]
            assert all(
                (row.n_chars, row.score) == (len(row.text), "mine")
                for row in stage_inputs[name]
            )
            return stage(session, docs_df, folder)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*s) for s in corpus_pipeline.STAGES]
    )
    encoded_rows = corpus_pipeline.run(spark, location).collect()

    input_texts = {
        name: {row.doc_id: row.text for row in rows}
        for name, rows in stage_inputs.items()
    }
    assert input_texts["near_duplicates"] == clean_texts | duplicate_texts | pii_texts
    assert input_texts["personal_data"] == clean_texts | pii_texts
    assert input_texts["mixing"] == clean_texts | {
        300: f"{generate_text(300, 120)} Write to [EMAIL]"
    }
    word_counts = Counter(
        row.source for row in stage_inputs["tokens"] for _ in row.text.split()
    )
    assert word_counts == {"source0": 7_323 // 3, "source1": 7_323 * 2 // 3}
    decoded = (
        load_training_vocabulary()
        .decode(pa.array(row.token_ids for row in encoded_rows))
        .to_pylist()
    )
    assert sorted(decoded) == sorted(
        row.text.encode() for row in stage_inputs["tokens"]
    )
    assert all(row.round_trips for row in encoded_rows)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, {})).isEmpty()


@pytest.fixture(scope="module")
def after_stage(spark, tmp_path_factory):
    """Return a stage runner whose input has nulls, duplicates, a very long text and column name collisions."""
    location = write_corpus(
        spark, tmp_path_factory.mktemp("odd"), {}, dict.fromkeys(range(6), 1)
    )
    docs_df = create_small_df(
        spark, [*BASE_ROWS, NEAR_DUPLICATE_ROW, PRIVATE], DOCUMENT_DDL
    )
    docs_df = with_clashing_columns(
        docs_df.withColumn("n_chars", F.lit(None).cast("bigint"))
    )
    return lambda name: dict(corpus_pipeline.STAGES)[name](spark, docs_df, location)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("quality", [NEAR_DUPLICATE_ROW, PRIVATE]),
        ("near_duplicates", [PRIVATE]),
        ("personal_data", [NEAR_DUPLICATE_ROW, REDACTED]),
    ],
)
def test_cleaning_stages_handle_edge_cases(after_stage, name, expected):
    result_df = after_stage(name)
    assert to_multiset(result_df.select("doc_id", "text", "source")) == to_multiset(
        BASE_ROWS + expected
    )
    assert_columns_survive(result_df)


def test_mixing_stage_handles_edge_cases(after_stage):
    mixed_df = after_stage("mixing")
    word_counts = Counter(
        row.source for row in mixed_df.collect() for _ in row.text.split()
    )
    # Source "a" gets a third of the 90,006 words. The null source sorts last and gets the rest.
    assert word_counts == pytest.approx({"a": 30_002, None: 60_004}, abs=1)
    assert_columns_survive(mixed_df)


def test_encoding_stage_handles_edge_cases(after_stage):
    encoded_df = after_stage("tokens").selectExpr(
        "doc_id", "source", "n_tokens > 0", "round_trips"
    )
    input_rows = [*BASE_ROWS, NEAR_DUPLICATE_ROW, PRIVATE]
    assert to_multiset(encoded_df) == to_multiset(
        (doc_id, source, bool(text), True) for doc_id, text, source in input_rows
    )
