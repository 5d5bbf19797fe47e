"""Tests for the quality classifier's held-out accuracy and weighted k-NN voting."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from nightledger.llm.quality import (
    QualityModel,
    fit_quality,
    score_quality,
    term_weights,
)
from nightledger.llm.queries import train_quality_model, quality_scores
from nightledger.session import create_small_df
from tests.llm.support import (
    DOCUMENT_DDL,
    EDGE_CASE_TEXTS,
    assert_columns_survive,
    collect_by_id,
    corpus_database,
    make_documents,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
HIGH_QUALITY_TEXTS = [generate_text(seed, 40 + seed) for seed in range(30)]
# Synthetic low-quality texts.
LOW_QUALITY_TEXTS = [
    text.upper().replace(" ", "!!! ") for text in HIGH_QUALITY_TEXTS[:15]
]
LOW_QUALITY_TEXTS += [f"word{n} " * (50 + n) for n in range(15)]
LABELS = np.array([1.0] * len(HIGH_QUALITY_TEXTS) + [0.0] * len(LOW_QUALITY_TEXTS))


@pytest.fixture(scope="module")
def model():
    return QualityModel.of(
        term_weights(pa.array(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS)),
        LABELS,
        12,
        n_neighbours=20,
    )


def test_classifier_meets_minimum_recall_on_held_out_documents(spark, sample):
    labels = dict(
        corpus_database(sample).execute("SELECT doc_id, quality FROM labels").fetchall()
    )
    rows = quality_scores(spark, sample).collect()
    assert all(row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.99), (0, 0.8)):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= min_recall


def test_score_is_cosine_weighted_vote_of_nearest_neighbours(model):
    texts = [
        generate_text(99, 80),
        "BUY!!! NOW!!! " * 9,
        f"{generate_text(98, 30)} {LOW_QUALITY_TEXTS[0]}",
    ]
    expected = []
    for latent_vector in term_weights(pa.array(texts)) @ model.projection:
        similarities = model.vectors @ latent_vector / np.linalg.norm(latent_vector)
        neighbour_indices = np.argsort(-similarities)[: model.n_neighbours]
        expected.append(
            np.average(
                LABELS[neighbour_indices], weights=similarities[neighbour_indices] ** 16
            )
        )
    assert model.score(pa.array(texts)) == pytest.approx(expected, abs=1e-8)


def test_long_text_is_scored_without_truncation(model):
    clean_score, spam_score = model.score(
        pa.array([generate_text(1, 2_000), generate_text(1, 2_000) + " spam" * 200_000])
    )
    assert clean_score > 0.7 and spam_score < 0.3


def test_vote_includes_all_neighbours_tied_at_rank_k():
    features = term_weights(pa.array(["same text"] * 4))
    tied_model = QualityModel.of(features, np.array([1.0, 0, 0, 0]), 4, n_neighbours=1)
    assert tied_model.score(pa.array(["same text"])).tolist() == [0.25]


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    labels = [
        (doc_id, int(crc32(b"%d" % doc_id) % 5 != 0))
        for doc_id in range(len(HIGH_QUALITY_TEXTS))
    ]
    create_small_df(spark, labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    training_labels = train_quality_model(
        spark, make_documents(spark, HIGH_QUALITY_TEXTS), str(tmp_path)
    ).labels.tolist()
    assert (
        training_labels
        == [label for _, label in labels if label]
        != [1] * len(HIGH_QUALITY_TEXTS)
    )


def test_training_sample_is_bounded_and_ignores_invalid_labels(spark):
    docs_df = create_small_df(
        spark,
        [(doc_id, None, None) for doc_id in (0, 0, 1, 2, 3, 4, None)],
        DOCUMENT_DDL,
    )
    rows = [(0, 1), (0, 0), (1, 1), (2, None), (3, 7), (4, 0), (None, 1), (99, 1)]
    labels_df = create_small_df(spark, rows, LABEL_SCHEMA)
    assert fit_quality(with_clashing_columns(docs_df), labels_df).labels.tolist() == [
        0.5,
        1,
        0,
    ]
    assert len(fit_quality(docs_df, labels_df, max_labelled=2).labels) == 2


def test_edge_case_and_duplicate_scores_are_independent_of_row_position(spark, model):
    scored_df = score_quality(
        with_clashing_columns(make_documents(spark, EDGE_CASE_TEXTS * 2)), model
    )
    individual_scores = [
        model.score(pa.array([text or ""]))[0] for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_id(scored_df, "score") == dict(enumerate(individual_scores * 2))
    assert all(0 <= score <= 1 for score in individual_scores)
    assert_columns_survive(scored_df, "score")


def test_score_defaults_to_one_half_without_labels(spark):
    empty_model = fit_quality(
        make_documents(spark, []), create_small_df(spark, [], LABEL_SCHEMA)
    )
    scored_df = score_quality(make_documents(spark, ["a", None]), empty_model)
    assert collect_by_id(scored_df, "score") == {0: 0.5, 1: 0.5}
    assert score_quality(make_documents(spark, []), empty_model).isEmpty()
