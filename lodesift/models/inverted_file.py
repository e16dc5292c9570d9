"""An inverted-file (IVF) index of unit vectors (Sivic and Zisserman 2003; Jégou et al. 2011).

Spherical k-means partitions the vectors into cells. Each vector is indexed in its few nearest
cells, and a query probes the cells nearest to it. The index therefore has a fixed number of rows
per vector, and the fraction that a query scans shrinks as the index grows.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, explode

from lodesift.functions.numeric import uniform_hash
from lodesift.functions.vectors import from_matrix, to_matrix

MAX_CELLS = 8192
SAMPLE_PER_CELL = 32

_CELLS_PER_SQRT = 4
_MIN_VECTORS_PER_CELL = 16
_PROBES_PER_SQRT = 1.25
_KMEANS_ITERATIONS = 8
_SCORES_PER_CALL = 1 << 22


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, or all if there are fewer."""
    k = min(k, len(centroids))
    batches = np.array_split(
        vectors, 1 + len(vectors) * len(centroids) // _SCORES_PER_CALL
    )
    ranked = (np.argpartition(-batch @ centroids.T, k - 1) for batch in batches)
    return np.vstack([indices[:, :k].copy() for indices in ranked])


class CoarseQuantizer(NamedTuple):
    """The centroids of an IVF index, one per cell and at most ``MAX_CELLS``."""

    centres: Broadcast

    @classmethod
    def fit(cls, vectors: DataFrame, seed: int = 0) -> CoarseQuantizer:
        """Fit centroids to the ``vector`` column, using about ``SAMPLE_PER_CELL`` rows per cell."""
        n_vectors = max(1, vectors.count())
        max_cells = min(MAX_CELLS, math.ceil(n_vectors / _MIN_VECTORS_PER_CELL))
        n_cells = min(max_cells, _CELLS_PER_SQRT * math.isqrt(n_vectors))
        hashed = vectors.select(
            "vector", uniform_hash("vector", seed=seed).alias("lot")
        )
        sampled = hashed.filter(
            col("lot") < SAMPLE_PER_CELL * n_cells / n_vectors
        ).distinct()
        sample = to_matrix(sampled.toArrow().sort_by("lot")["vector"].combine_chunks())
        centroids = sample[:n_cells]
        for _ in range(_KMEANS_ITERATIONS if len(sample) else 0):
            sums = np.zeros_like(centroids)
            np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
            norms = np.linalg.norm(sums, axis=1, keepdims=True)
            centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
        return cls(vectors.sparkSession.sparkContext.broadcast(centroids))

    @property
    def usual_probes(self) -> int:
        """The default number of cells to probe. With smaller cells, neighbours span more cells."""
        return math.ceil(_PROBES_PER_SQRT * math.sqrt(len(self.centres.value)))

    def assign(self, vectors: DataFrame, k: int) -> DataFrame:
        """Explode each row into one row per ``cell`` among the ``k`` nearest to its ``vector``."""
        centroids = self.centres

        @arrow_udf("array<long>")
        def nearest_cells(column: pa.Array) -> pa.Array:
            return from_matrix(
                _find_nearest_centroids(to_matrix(column), centroids.value, k)
            )

        return vectors.withColumn("cell", explode(nearest_cells("vector")))
