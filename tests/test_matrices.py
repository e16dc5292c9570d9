"""Tests for matrix products, norms and decompositions against NumPy."""

import math

import numpy as np
import pytest

from lodesift.operators import matrices
from lodesift.operators.spectral_norm import spectral_norms
from lodesift.operators.svd import truncated_svd
from lodesift.plans.matrices import multiply_dense, multiply_sparse
from lodesift.sources.results import Run
from tests.helpers import collect_as_dict, find_single_path, rows, settings, table

CELLS_SCHEMA = "product_id long, matrix_label string, i long, j long, value double"
SHAPES_SCHEMA = "product_id long, m_rows long, m_cols long, n_rows long, n_cols long"
COORDINATES_SCHEMA = "i long, j long, value double"


def sparse(seed, n_rows, n_cols, density):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(n_rows, n_cols)) * (rng.random((n_rows, n_cols)) < density)


def to_coo_rows(matrix, *key_values):
    return [
        (*key_values, int(i), int(j), float(matrix[i, j]))
        for i, j in zip(*matrix.nonzero())
    ]


def to_dense_matrix(cells_df, shape):
    matrix = np.zeros(shape)
    for index, value in collect_as_dict(cells_df, "i", "j", "value").items():
        matrix[index] = value
    return matrix


def test_sparse_and_dense_products_match_numpy_across_tiles_and_blocks(
    spark, small_tiles
):
    m = sparse(0, 20, 11, 0.4)
    n = sparse(1, 11, 30, 0.4)
    m[:, 3], n[3, :] = 1.5, -2.0
    cells_df = table(
        spark, CELLS_SCHEMA, to_coo_rows(m, 7, "M") + to_coo_rows(n, 7, "other")
    )
    shapes_df = table(spark, SHAPES_SCHEMA, [(7, 20, 11, 11, 30)])
    entries_df = matrices.clean_operand_entries(cells_df, shapes_df)
    for product_df in (
        matrices.compute_sparse_products(entries_df),
        matrices.compute_dense_products(entries_df, shapes_df, 8),
    ):
        np.testing.assert_allclose(
            to_dense_matrix(product_df, (20, 30)), m @ n, atol=1e-12
        )


def test_ignores_invalid_cells_and_reports_invalid_products(spark, tmp_path):
    large_index = 3_999_999_999
    cells = [
        ("m", large_index, 0, 1.0),
        ("m", large_index, 0, 1.0),
        ("m", large_index, 1, -1.0),
    ]
    cells += [("n", 0, 5, 1.0), ("n", 1, 5, 2.0), ("m", 0, 0, 0.0)]
    cells += [
        ("m", 1, 0, math.nan),
        (None, 0, 1, 1.0),
        ("m", -1, 0, 1.0),
        ("n", 0, 6, 1.0),
    ]
    cells_df = table(
        spark,
        CELLS_SCHEMA,
        [(product_id, *cell) for product_id in (1, 2, 3, 4) for cell in cells],
    )
    shapes_df = table(
        spark,
        SHAPES_SCHEMA,
        [(1, large_index + 1, 2, 2, 6), (2, 9, 2, 3, 6), (3, None, 2, 2, 6)],
    )
    product_df = multiply_sparse(cells_df, shapes_df, Run.start(str(tmp_path), "cells"))
    assert rows(product_df) == [(1, large_index, 5, 0.0)]
    invalid_df = spark.read.parquet(str(find_single_path(tmp_path, "invalid_*")))
    assert collect_as_dict(invalid_df, "product_id", "status") == {
        2: "mismatch",
        3: "bad_shape",
        4: "no_shape",
    }
    audit_rows = rows(matrices.audit_operands(cells_df, shapes_df))
    assert audit_rows[:2] == [
        (1, "ok", 10, 2, 2, 1),
        (2, "mismatch", 10, 2, None, None),
    ]


def test_dense_product_keeps_zeros_in_nonempty_rows_and_columns(spark, tmp_path):
    records = [
        (1, "m", 0, [1.0, None, 9.0]),
        (1, "m", 1, None),
        (1, "n", 1, [math.nan, 2.0]),
    ]
    schema = "product_id long, matrix_label string, i long, row_values array<double>"
    operands_df = table(spark, schema, records)
    shapes_df = table(spark, SHAPES_SCHEMA, [(1, 2, 2, 2, 2)])
    product_df = multiply_dense(
        operands_df, shapes_df, Run.start(str(tmp_path), "rows")
    )
    assert collect_as_dict(product_df, "i", "j", "value") == {
        (0, 0): 0.0,
        (0, 1): 0.0,
        (1, 1): 0.0,
    }


def test_gram_matrix_zero_pads_ragged_rows(spark):
    vectors = [
        ([1.0, 2.0],),
        ([3.0],),
        (None,),
        ([],),
        ([None, math.inf, 0.0],),
        ([1.0, 2.0],),
    ]
    gram_df = matrices.gram_matrix(table(spark, "v array<float>", vectors), "v")
    assert gram_df.count() == 9
    np.testing.assert_array_equal(
        to_dense_matrix(gram_df, (3, 3)), [[11, 4, 0], [4, 8, 0], [0, 0, 0]]
    )


def test_spectral_norms_are_within_one_percent(spark):
    examples = {
        "random": sparse(2, 300, 250, 0.02),
        "close values": np.diag([1.0, 0.98, -0.97, 0.5]),
        "balanced row": np.array([[1.0, -1.0]]),
        "huge": np.array([[-3e200]]),
    }
    cells = [
        cell for name, matrix in examples.items() for cell in to_coo_rows(matrix, name)
    ]
    entries_df = table(
        spark, f"name string, {COORDINATES_SCHEMA}", [*cells, ("cancelled", 0, 0, 0.0)]
    )
    expected = {name: np.linalg.norm(matrix, 2) for name, matrix in examples.items()}
    actual = collect_as_dict(spectral_norms(entries_df, ["name"]))
    assert actual == pytest.approx(expected | {"cancelled": 0.0}, rel=0.01)
    assert rows(spectral_norms(entries_df.limit(0), ["name"])) == []


def test_truncated_svd_matches_full_svd(spark):
    matrix = sparse(3, 200, 150, 0.15)
    cells_df = table(spark, COORDINATES_SCHEMA, to_coo_rows(matrix))
    svd = truncated_svd(cells_df, rank=3)
    assert svd.values == pytest.approx(np.linalg.svd(matrix)[1][:3], rel=0.01)
    u, v = (
        np.array([vector for _, vector in rows(factor_df)])
        for factor_df in (svd.rows, svd.columns)
    )
    np.testing.assert_allclose(u.T @ matrix @ v, np.diag(svd.values), atol=1e-8)
    np.testing.assert_allclose([u.T @ u, v.T @ v], [np.eye(3)] * 2, atol=1e-8)


def test_svd_tree_reduces_basis_across_many_partitions(spark):
    many_files_conf = {
        "spark.sql.files.maxRecordsPerFile": "4",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    with settings(spark, many_files_conf):
        svd = truncated_svd(
            table(spark, COORDINATES_SCHEMA, to_coo_rows(np.ones((1, 144)))), rank=1
        )
    assert svd.values == pytest.approx([12.0])


@pytest.mark.parametrize(
    ("cells", "values"),
    [
        ([(0, 0, 1e5), (1, 1, -2.0), (1, 2, 0.0)], [1e5, 2.0, 0.0, 0.0]),
        ([(0, 0, 0.0)], [0.0] * 4),
        ([], []),
    ],
)
def test_singular_values_beyond_matrix_rank_are_zero(spark, cells, values):
    svd = truncated_svd(table(spark, COORDINATES_SCHEMA, cells), rank=4)
    assert svd.values == pytest.approx(values, rel=1e-4)
