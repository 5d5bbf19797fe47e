"""A k-nearest-neighbour text quality classifier based on latent semantic analysis.

Features are a text's words, word shapes, length and repetition rates. A truncated SVD of the
labelled texts' feature matrix defines the latent space. The labelled vectors are broadcast, and
each document is compared with all of them and scored by a weighted vote of its nearest neighbours.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.arrays import (
    hash_values,
    hash_windows,
    lengths_to_run_ids,
    split_words,
)
from nightledger.llm.frames import map_texts
from nightledger.storage.scratch import materialize

_WORD_TERMS = 640
_SHAPE_TERMS = 336
_SCALE_TERMS = 16
N_TERMS = _WORD_TERMS + _SHAPE_TERMS + 3 * _SCALE_TERMS
# A word shape collapses each run of uppercase letters, other letters or digits to one character.
_SHAPE_RUNS = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+", "a"),
    (r"\p{N}+", "9"),
)
_PHRASE_WORDS = 3
# Votes are weighted by cosine similarity raised to this power. Even unrelated texts have high
# similarity, so a rare type of low-quality text would otherwise be outvoted by good neighbours.
SHARPNESS = 16
# Maximum number of similarity matrix cells that a task holds in memory at once.
_BLOCK_CELLS = 1 << 20
# Similarities are exact up to floating-point error, which must not break ties between neighbours.
_TOLERANCE = 1e-9


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def _hash_word_shapes(words: pa.StringArray) -> np.ndarray:
    # Fast path: most words are lowercase ASCII and need no regex replacement.
    is_ascii_lower = pc.and_(pc.ascii_is_alpha(words), pc.ascii_is_lower(words))
    encoded = pc.if_else(is_ascii_lower, "a", words).dictionary_encode()
    shapes = encoded.dictionary
    for pattern, replacement in _SHAPE_RUNS:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    return hash_values(shapes)[encoded.indices.to_numpy()]


def _soft_bin(values: np.ndarray) -> np.ndarray:
    """Encode values in [0, 1] as Gaussian bin weights, so close values get similar vectors."""
    distances = np.clip(values, 0, 1)[:, None] * (_SCALE_TERMS - 1) - np.arange(
        _SCALE_TERMS
    )
    return _normalise_rows(np.exp(-(distances**2) / 2))


def term_weights(texts: pa.StringArray) -> np.ndarray:
    """Return a hashed feature vector per text, with square-root word and shape frequencies."""
    vocabulary, codes, offsets = split_words(texts)
    n_words = np.diff(offsets)
    text_ids = lengths_to_run_ids(n_words)
    vocab_hashes = hash_values(pc.utf8_lower(vocabulary))

    def sqrt_term_frequencies(hashes: np.ndarray, n_terms: int) -> np.ndarray:
        flat_indices = text_ids * n_terms + (hashes % n_terms).astype(np.int64)[codes]
        counts = np.bincount(flat_indices, minlength=len(texts) * n_terms).reshape(
            -1, n_terms
        )
        return np.sqrt(counts / np.maximum(n_words, 1)[:, None])

    # Pack the text index into the high bits of each n-gram hash, so one sort finds all repeats.
    word_hashes = vocab_hashes[codes]
    ngrams = hash_windows(word_hashes, _PHRASE_WORDS)
    start_ids = text_ids[: len(ngrams)]
    end_ids = text_ids[_PHRASE_WORDS - 1 :]
    keys = np.sort(
        (start_ids << 40 | (ngrams >> 24).astype(np.int64))[start_ids == end_ids]
    )
    n_repeated_ngrams = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(texts)
    )
    repeat_text_ids = text_ids[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    ]
    return np.hstack(
        [
            sqrt_term_frequencies(vocab_hashes, _WORD_TERMS),
            sqrt_term_frequencies(_hash_word_shapes(vocabulary), _SHAPE_TERMS),
            _soft_bin(n_repeated_ngrams / np.maximum(n_words, 1)),
            _soft_bin(
                np.bincount(repeat_text_ids, minlength=len(texts))
                / np.maximum(n_words, 1)
            ),
            _soft_bin(np.log2(1 + n_words) / _SCALE_TERMS) / 2,
        ],
        dtype=np.float32,
    )


@dataclass(frozen=True)
class QualityModel:
    """A k-NN model. ``projection`` maps features to the latent space of the labelled ``vectors``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    n_neighbours: int

    @classmethod
    def of(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        dimensions: int,
        n_neighbours: int,
    ) -> QualityModel:
        """Fit a truncated SVD of the IDF-weighted features using their small Gram matrix."""
        idf = 1 + np.log((1 + len(features)) / (1 + (features > 0).sum(axis=0)))
        tfidf = _normalise_rows(features * idf)
        eigenvalues, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
        components = eigenvectors[:, -dimensions:][
            :, eigenvalues[-dimensions:] > _TOLERANCE
        ]
        projection = idf[:, None] * components
        return cls(
            projection, _normalise_rows(features @ projection), labels, n_neighbours
        )

    def _vote(self, features: np.ndarray) -> np.ndarray:
        similarities = _normalise_rows(features @ self.projection) @ self.vectors.T
        k = min(self.n_neighbours, len(self.labels))
        cutoffs = np.partition(similarities, -k, axis=1)[:, -k, None]
        rows, neighbours = np.nonzero(
            similarities >= np.maximum(cutoffs - _TOLERANCE, _TOLERANCE)
        )
        weights = similarities[rows, neighbours] ** SHARPNESS
        positive = np.bincount(rows, weights * self.labels[neighbours], len(features))
        total = np.bincount(rows, weights, len(features))
        return np.divide(
            positive, total, np.full(len(features), self.labels.mean()), where=total > 0
        )

    def score(self, texts: pa.StringArray) -> np.ndarray:
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        features = term_weights(texts)
        block_size = max(_BLOCK_CELLS // len(self.labels), 1)
        scores = [
            self._vote(features[i : i + block_size])
            for i in range(0, len(features), block_size)
        ]
        return np.concatenate(scores).round(9)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 6_000,
    dimensions: int = 48,
    n_neighbours: int = 25,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit a quality model on at most ``max_labelled`` documents, sampled by id hash.

    The limit bounds driver memory and broadcast size. Labels other than 0 and 1, null ids and
    labels with no matching document are ignored. Duplicate ids use the mean label and the
    lexicographically greatest text.
    """
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    doc_labels = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("double").alias("label")
    )
    sampled_labels = materialize(
        doc_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    examples = texts.join(F.broadcast(sampled_labels), "id")
    examples = examples.groupBy("id", "label").agg(F.max("text").alias("text"))

    def featurise(batch: pa.StringArray) -> list[pa.Array]:
        return [pa.array([row.tobytes() for row in term_weights(batch)], pa.binary())]

    table = (
        map_texts(examples, "text", featurise, "terms binary", ["text"])
        .toArrow()
        .sort_by("id")
    )
    features = np.frombuffer(b"".join(table["terms"].to_pylist()), np.float32).reshape(
        -1, N_TERMS
    )
    return QualityModel.of(
        features, table["label"].to_numpy(), dimensions, n_neighbours
    )


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a ``score`` column: the similarity-weighted mean label of a text's nearest neighbours.

    The score depends only on the full text, so identical texts get the same score. All neighbours
    tied at rank k are included. Null text is treated as empty and scores like any text without
    words. Texts with no similar neighbours get the mean label, and all texts score 0.5 if the model
    has no training examples. Empty input returns an empty DataFrame.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        text,
        lambda batch: [pa.array(model_bc.value.score(batch))],
        "score double",
    )
