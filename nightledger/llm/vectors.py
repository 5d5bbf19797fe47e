"""Vectors in columns and in tasks, and Euclidean p-stable hashing of them.

After Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions": a hash is a Gaussian projection, shifted at random and cut into slots.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightledger.llm.frames import map_last_column

# The distance of two unrelated unit vectors.
ORTHOGONAL_DISTANCE = math.sqrt(2)
_ROWS_PER_STEP = 512


def is_valid_vector(vector: str | Column) -> Column:
    """False for a vector that is null or zero, or has a null or non-finite component."""
    finite = F.forall(vector, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        finite & F.exists(vector, lambda component: component != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows of doubles."""
    return np.asarray(pc.list_flatten(vectors), float).reshape(len(vectors), -1)


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    # Scaled first, so that no square overflows or vanishes.
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def slice_vector_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A few rows at a time whose vectors, in the last column, have one length; and their matrix."""
    for batch in batches:
        lengths = batch.columns[-1].value_lengths().to_numpy()
        for length in np.unique(lengths):
            alike = batch.filter(lengths == length)
            for start in range(0, len(alike), _ROWS_PER_STEP):
                rows = alike.slice(start, _ROWS_PER_STEP)
                yield rows, as_matrix(rows.columns[-1])


def collision_probability(distance: float, width: float) -> float:
    """How likely one hash with slots of that width is to agree on two points that far apart."""
    if distance == 0:
        return 1.0
    ratio = width / distance
    parted = math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-(ratio**2) / 2))
    return math.erf(ratio / math.sqrt(2)) - parted


def estimate_hash_count(n_vectors: int, bucket_size: int, width: float) -> int:
    """The hashes per table with which a unit vector meets about ``bucket_size`` unrelated ones."""
    thinning = -math.log(collision_probability(ORTHOGONAL_DISTANCE, width))
    return max(4, math.ceil(math.log(max(n_vectors, 1) / bucket_size) / thinning))


@dataclass(frozen=True)
class StableHashes:
    """``n_tables`` tables, each with a bucket per combination of slots of ``n_hashes`` hashes."""

    n_tables: int
    n_hashes: int
    width: float
    seed: int

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """By vector, table and hash: the position on the hash's line, counted in slots."""
        directions, shifts, _ = _sample_hash_parameters(self, matrix.shape[1])
        return (matrix @ directions).reshape(
            len(matrix), *shifts.shape
        ) / self.width + shifts

    def multipliers(self, dimensions: int) -> np.ndarray:
        """By table and hash: a bucket's key is the wrapping sum of its slots times these."""
        return _sample_hash_parameters(self, dimensions)[2]

    def buckets(self, matrix: np.ndarray) -> np.ndarray:
        """By vector and table: the key of the vector's bucket."""
        slots = np.floor(self.project(matrix)).astype(np.int64)
        return (slots * self.multipliers(matrix.shape[1])).sum(axis=2)

    def with_buckets(
        self, rows: DataFrame, scale: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Add ``buckets``, the key in each table of the usable ``vector`` after scaling."""

        def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
            for some, matrix in slice_vector_batches(batches):
                keys = self.buckets(scale(matrix)).ravel()
                offsets = np.arange(0, len(keys) + 1, self.n_tables)
                yield [*some.columns[:-1], pa.ListArray.from_arrays(offsets, keys)]

        return map_last_column(rows, F.col("vector"), hashed, "buckets array<bigint>")


@lru_cache(maxsize=4)
def _sample_hash_parameters(
    hashes: StableHashes, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every task draws the same directions, shifts and multipliers, so none has to be sent."""
    chance = np.random.default_rng([hashes.seed, dimensions])
    shape = hashes.n_tables, hashes.n_hashes
    directions = chance.standard_normal((dimensions, math.prod(shape)))
    return (
        directions,
        chance.random(shape),
        chance.integers(-(2**63), 2**63, shape, np.int64),
    )
