"""Truncated singular value decomposition of a single large sparse matrix.

Block Lanczos iteration builds an orthonormal basis, stored as a DataFrame with one short vector per
matrix column. Each pass multiplies the latest block by the matrix and its transpose without
reshuffling the matrix entries. Only a triangular factor as wide as the basis is collected to the
driver, so neither dimension of the matrix has to fit on one machine.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    col,
    concat,
    lit,
    sequence,
    transform,
)

from lodesift.functions.numeric import uniform_hash
from lodesift.functions.vectors import from_matrix, times_matrix, to_matrix
from lodesift.scale.blocks import BlockMatrix, Rule
from lodesift.scale.scratch import materialize, materialize_with, release

# Oversampling reduces the number of passes, and a pass costs far more than a wider block.
_OVERSAMPLING = 11
_MAX_COLLECTED_FACTORS = 32
# Singular values and eigenvalues below this fraction of the largest are treated as rounding error.
_RANK_TOLERANCE = 1e-13

_PRODUCT_RULE = Rule(np.multiply)


class SVDResult(NamedTuple):
    """Singular values in descending order, with a ``vector`` per row ``i`` and per column ``j``.

    Values beyond the matrix's rank are 0, and so are their vectors. An empty matrix has no values.
    """

    values: list[float]
    rows: DataFrame
    columns: DataFrame


def truncated_svd(
    cells: DataFrame,
    rank: int,
    tolerance: float = 0.02,
    max_passes: int = 30,
    seed: int = 0,
) -> SVDResult:
    """Decompose the matrix with one ``value`` per ``i`` and ``j``, which may be ids of any type.

    Iteration stops once the residuals bound the relative error of every squared singular value by
    ``tolerance``. The actual error is usually much smaller.
    """
    cells, metrics = materialize_with(
        cells.select("i", "j", "value"),
        largest=F.max(F.abs("value")),
        is_tall=approx_count_distinct("i") >= approx_count_distinct("j"),
    )
    if metrics["largest"] is None:
        empty_vector = array().cast("array<double>").alias("vector")
        return SVDResult(
            [], cells.select("i", empty_vector), cells.select("j", empty_vector)
        )
    # Scale by the largest absolute entry so that squaring an outlier cannot overflow.
    scale = metrics["largest"] or 1.0
    cells = cells.withColumn("value", col("value") / scale)
    component_ids = sequence(lit(1), lit(rank + _OVERSAMPLING))
    random_vector = transform(
        component_ids,
        lambda component_id: uniform_hash("j", component_id, seed=seed) - 0.5,
    )
    initial_block = materialize(
        cells.select("j").distinct().withColumn("vector", random_vector)
    )
    with BlockMatrix(cells, metrics["is_tall"]) as matrix:
        eigenvalues, right_vectors = _block_lanczos(
            matrix, initial_block, rank, tolerance, max_passes
        )
        singular_values = np.sqrt(eigenvalues)
        sigma_inv = np.diag(
            np.divide(1, singular_values, out=np.zeros(rank), where=singular_values > 0)
        )
        scaled_vectors = right_vectors.withColumn(
            "vector", times_matrix("vector", sigma_inv)
        )
        left_vectors = materialize(matrix.to_rows(scaled_vectors, _PRODUCT_RULE))
    return SVDResult((scale * singular_values).tolist(), left_vectors, right_vectors)


def _block_lanczos(
    matrix: BlockMatrix,
    vectors: DataFrame,
    rank: int,
    tolerance: float,
    max_passes: int,
) -> tuple[np.ndarray, DataFrame]:
    """Compute the leading eigenpairs of the Gram matrix, starting from random ``vectors``."""
    # Each vector holds `basis_size` basis entries, followed by the image of the latest block under
    # the Gram matrix.
    basis_size = 0
    r_factor = _compute_r_factor(vectors)
    projected = np.zeros((0, 0))
    for _ in range(max_passes):
        block_transform = _orthonormalizing_transform(r_factor, basis_size)
        if not (block_size := block_transform.shape[1]):
            break
        extended = materialize(
            _extend_basis(matrix, vectors, basis_size, block_transform)
        )
        release(vectors)
        vectors = extended
        basis_size = basis_size + block_size
        r_factor = _compute_r_factor(vectors)
        projected = np.pad(projected, (0, block_size))
        projected[:, -block_size:] = (
            r_factor[:, :basis_size].T @ r_factor[:, basis_size:]
        )
        projected[-block_size:, :] = projected[:, -block_size:].T.copy()
        eigenvalues, coefficients = _leading_eigenpairs(
            projected, r_factor[:basis_size, :basis_size], rank
        )
        residuals = np.linalg.norm(
            r_factor[basis_size:, basis_size:] @ coefficients[-block_size:], axis=0
        )
        if np.all(residuals <= tolerance * eigenvalues):
            break
    else:
        raise RuntimeError(f"the decomposition did not converge in {max_passes} passes")
    vector_col = times_matrix(F.slice("vector", 1, basis_size), coefficients).alias(
        "vector"
    )
    eigenvectors = materialize(vectors.select("j", vector_col))
    release(vectors)
    return eigenvalues, eigenvectors


def _extend_basis(
    matrix: BlockMatrix,
    vectors: DataFrame,
    basis_size: int,
    block_transform: np.ndarray,
) -> DataFrame:
    """Replace the stored image with the next basis block, and append that block's image."""
    split_df = vectors.select(
        "j",
        F.slice("vector", 1, basis_size).alias("basis"),
        times_matrix("vector", block_transform).alias("block"),
    )
    gram_product = matrix.there_and_back(
        split_df.selectExpr("j", "block AS vector"), _PRODUCT_RULE
    )
    joined_df = split_df.join(gram_product, "j")
    return joined_df.select("j", concat("basis", "block", "vector").alias("vector"))


def _compute_r_factor(vectors: DataFrame) -> np.ndarray:
    """Compute the square R factor of the vectors' QR decomposition by tree reduction (TSQR).

    Unlike forming a Gram matrix, this does not square the condition number.
    """

    def factorize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        r_factors = []
        for batch in batches:
            r_factors = [
                np.linalg.qr(np.vstack([*r_factors, to_matrix(batch[0])]), mode="r")
            ]
        yield from (
            pa.record_batch({"vector": from_matrix(r_factor)}) for r_factor in r_factors
        )

    schema = "vector array<double>"
    n_partitions = vectors.rdd.getNumPartitions()
    partial_factors = vectors.select("vector").mapInArrow(factorize_partition, schema)
    while n_partitions > _MAX_COLLECTED_FACTORS:
        n_partitions = -(-n_partitions // _MAX_COLLECTED_FACTORS)
        partial_factors = partial_factors.repartition(n_partitions).mapInArrow(
            factorize_partition, schema
        )
    r_factor = np.linalg.qr(
        to_matrix(partial_factors.toArrow()["vector"].combine_chunks()), mode="r"
    )
    return np.pad(r_factor, ((0, r_factor.shape[1] - len(r_factor)), (0, 0)))


def _orthonormalizing_transform(r_factor: np.ndarray, basis_size: int) -> np.ndarray:
    """Return the matrix that orthonormalizes the stored image against the current basis."""
    _, singular_values, right_vectors = np.linalg.svd(
        r_factor[basis_size:, basis_size:]
    )
    is_significant = singular_values > _RANK_TOLERANCE * np.linalg.norm(
        r_factor[:, basis_size:], 2
    )
    image_coefficients = (
        right_vectors[is_significant].T / singular_values[is_significant]
    )
    basis_coefficients = -np.linalg.solve(
        r_factor[:basis_size, :basis_size],
        r_factor[:basis_size, basis_size:] @ image_coefficients,
    )
    return np.vstack([basis_coefficients, image_coefficients])


def _leading_eigenpairs(
    projected: np.ndarray, basis_factor: np.ndarray, rank: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``rank`` Ritz values, and their vectors as coefficients in the basis.

    ``basis_factor`` corrects for any loss of orthonormality in the basis.
    """
    correction = np.linalg.inv(basis_factor)
    eigenvalues, eigenvectors = np.linalg.eigh(correction.T @ projected @ correction)
    top_idx = np.flatnonzero(eigenvalues > _RANK_TOLERANCE * abs(eigenvalues[-1]))[
        ::-1
    ][:rank]
    pad_width = (0, rank - len(top_idx))
    return np.pad(eigenvalues[top_idx], pad_width), np.pad(
        correction @ eigenvectors[:, top_idx], ((0, 0), pad_width)
    )
