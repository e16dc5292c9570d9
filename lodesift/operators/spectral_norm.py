"""Estimate the largest singular value of each of many sparse matrices.

Lanczos iteration reduces the Gram matrix A^T A to a small tridiagonal matrix with nearly the same
largest eigenvalue. All matrices are iterated together using joins, so none has to fit in one task.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count_if,
    expr,
    greatest,
    lit,
    pandas_udf,
    sqrt,
    when,
)

from lodesift.functions.numeric import uniform_hash
from lodesift.scale.joins import skew_join
from lodesift.scale.pinned import PrepartitionedTable
from lodesift.scale.scratch import materialize, materialize_with, release

# The maximum step count gives 1% accuracy on any spectrum with very high probability (Kuczynski and
# Wozniakowski 1992). The minimum keeps a poor start vector from causing early convergence to the
# second-largest value.
_FEWEST_STEPS, _MOST_STEPS = 12, 80
_TOLERANCE = 0.005
_BREAKDOWN_TOLERANCE = 1e-7


def spectral_norms(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the ``spectral_norm`` of each matrix identified by ``keys``, to within 1%.

    ``entries`` has one ``value`` per ``i`` and ``j``. Each matrix is scaled by its largest absolute
    entry during the computation, so that squaring neither overflows nor underflows.
    """
    max_abs = F.max(F.abs("value"))
    scale = when(max_abs > 0, max_abs).otherwise(1.0).alias("scale")
    scales = materialize(entries.groupBy(*keys).agg(scale))
    scaled_entries = skew_join(entries, scales, keys).selectExpr(
        *keys, "i", "j", "value / scale AS value"
    )
    norms = _run_lanczos(materialize(scaled_entries), list(keys))
    return norms.join(scales, list(keys)).selectExpr(
        *keys, "norm * scale AS spectral_norm"
    )


def _estimate_norm(
    diagonal: Sequence[float], couplings: Sequence[float]
) -> tuple[float, bool]:
    """Return the current norm estimate and whether the iteration should stop."""
    eigenvalues, eigenvectors = np.linalg.eigh(
        np.diag(diagonal) + np.diag(couplings[:-1], -1)
    )
    max_eigenvalue = max(eigenvalues[-1], 0.0)
    n_steps = len(diagonal)
    has_converged = (
        n_steps >= _FEWEST_STEPS
        and abs(couplings[-1] * eigenvectors[-1, -1]) <= _TOLERANCE * max_eigenvalue
    )
    return max_eigenvalue**0.5, bool(
        has_converged
        or couplings[-1] <= _BREAKDOWN_TOLERANCE * max_eigenvalue
        or n_steps >= _MOST_STEPS
    )


def _multiply(
    entries: PrepartitionedTable, vectors: DataFrame, group_cols: list[str]
) -> DataFrame:
    return (
        entries.join(vectors)
        .groupBy(*group_cols)
        .agg(expr("sum(value * image) AS image"))
    )


def _lanczos_step(
    by_column: PrepartitionedTable,
    by_row: PrepartitionedTable,
    vectors: DataFrame,
    active_state: DataFrame,
    keys: list[str],
) -> DataFrame:
    """Compute the next unit vector ``current`` and ``image`` = A^T A current - beta * previous."""
    normalized_df = skew_join(
        vectors, active_state.select(*keys, "alpha", "beta"), keys
    ).withColumns(
        {
            "current": expr("try_divide(image - alpha * current, beta)"),
            "carried": expr("beta * current"),
        }
    )
    row_product = _multiply(
        by_column,
        normalized_df.selectExpr(*keys, "j", "current AS image"),
        ["i", *keys],
    )
    gram_product = normalized_df.drop("image").join(
        _multiply(by_row, row_product, ["j", *keys]), ["j", *keys]
    )
    return gram_product.select(*keys, "j", "current", expr("image - carried AS image"))


def _append_coefficients(
    vectors: DataFrame, active_state: DataFrame, keys: list[str]
) -> DataFrame:
    """Append alpha and beta to each tridiagonal matrix and add the convergence ``verdict``."""

    @pandas_udf("norm double, is_done boolean")
    def check_convergence(diagonals: pd.Series, couplings: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(_estimate_norm, diagonals, couplings), columns=["norm", "is_done"]
        )

    current, image = col("current"), col("image")
    alpha = F.sum(current * image) / F.sum(current**2)
    beta = sqrt(greatest(F.sum(image**2) - alpha * F.sum(current * image), lit(0.0)))
    return (
        vectors.groupBy(*keys)
        .agg(alpha.alias("alpha"), beta.alias("beta"))
        .join(active_state.select(*keys, "diagonal", "couplings"), keys)
        .withColumn("diagonal", array_append("diagonal", col("alpha")))
        .withColumn("couplings", array_append("couplings", col("beta")))
        .withColumn("verdict", check_convergence("diagonal", "couplings"))
    )


def _run_lanczos(entries: DataFrame, keys: list[str]) -> DataFrame:
    """Iterate with all state kept in DataFrames, dropping each matrix once it has converged."""
    initial_cols = {"current": lit(0.0), "image": uniform_hash("j") - 0.5}
    vectors = materialize(
        entries.select(*keys, "j").distinct().withColumns(initial_cols)
    )
    active_state = vectors.groupBy(*keys).agg(
        lit(0.0).alias("alpha"),
        sqrt(F.sum(col("image") ** 2)).alias("beta"),
        *[
            array().cast("array<double>").alias(name)
            for name in ("diagonal", "couplings")
        ],
    )
    results, n_active = [], 1
    with (
        PrepartitionedTable(entries, ["j", *keys], salt="i") as by_column,
        PrepartitionedTable(entries, ["i", *keys], salt="j") as by_row,
    ):
        while n_active:
            next_vectors = materialize(
                _lanczos_step(by_column, by_row, vectors, active_state, keys)
            )
            next_state, metrics = materialize_with(
                _append_coefficients(next_vectors, active_state, keys),
                n=count_if(~col("verdict.is_done")),
            )
            release(vectors)
            results.append(
                next_state.where("verdict.is_done").select(*keys, "verdict.norm")
            )
            vectors, active_state, n_active = (
                next_vectors,
                next_state.where("NOT verdict.is_done"),
                metrics["n"],
            )
    release(vectors)
    return reduce(DataFrame.union, results)
