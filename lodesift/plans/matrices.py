"""Multiply the matrix pairs in a table and quarantine pairs that cannot be multiplied."""

import logging

from pyspark.sql import DataFrame

from lodesift.operators.matrices import (
    compute_dense_products,
    dense_to_coo,
    find_invalid_products,
    clean_operand_entries,
    compute_sparse_products,
)
from lodesift.sources.results import Run

log = logging.getLogger(__name__)


def _report_invalid(operands: DataFrame, shapes: DataFrame, run: Run) -> None:
    if invalid_count := run.save(
        "invalid", find_invalid_products(operands, shapes)
    ).count():
        log.warning(
            "%d products cannot be multiplied; see %s",
            invalid_count,
            run.path("invalid"),
        )


def multiply_sparse(cells: DataFrame, shapes: DataFrame, run: Run) -> DataFrame:
    """Save and return the ``products`` of COO matrices, and save invalid pairs to ``invalid``."""
    _report_invalid(cells, shapes, run)
    return run.save(
        "products", compute_sparse_products(clean_operand_entries(cells, shapes))
    )


def multiply_dense(rows: DataFrame, shapes: DataFrame, run: Run) -> DataFrame:
    """Like :func:`multiply_sparse` for matrices given as ``row_values``. Zero entries are kept."""
    _report_invalid(rows, shapes, run)
    return run.save(
        "products",
        compute_dense_products(
            clean_operand_entries(dense_to_coo(rows), shapes), shapes
        ),
    )
