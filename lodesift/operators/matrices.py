"""Batched matrix multiplication.

Matrices use coordinate (COO) format: zero-based ``i`` and ``j`` with a ``value``; missing cells are
zero. Operands are keyed by ``product_id`` and ``matrix_label``: m or M for the left matrix M, any
other label for the right matrix N. Shapes declare ``m_rows``, ``m_cols``, ``n_rows`` and ``n_cols``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    least,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from lodesift.functions.numeric import is_finite
from lodesift.functions.vectors import to_matrix
from lodesift.scale.joins import skew_join, tiled_join
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import materialize

SHAPE_COLUMNS = ("m_rows", "m_cols", "n_rows", "n_cols")
BLOCK_SIZE = 512


def _operand_side() -> Column:
    return when(col("matrix_label").isin("m", "M"), "m").otherwise("n")


def _is_valid_cell() -> Column:
    has_keys = expr("matrix_label IS NOT NULL AND i IS NOT NULL AND j IS NOT NULL")
    return has_keys & coalesce(is_finite("value"), lit(False))


def _is_in_bounds() -> Column:
    upper_bound_check = (
        "IF(side = 'm', i < m_rows AND j < m_cols, i < n_rows AND j < n_cols)"
    )
    return expr(f"i >= 0 AND j >= 0 AND {upper_bound_check}")


def validate_shapes(shapes: DataFrame) -> DataFrame:
    """Add ``status``: bad_shape (a dimension is null or < 1), mismatch (inner dimensions) or ok."""
    status = (
        when(least(*map(zeroifnull, SHAPE_COLUMNS)) < 1, "bad_shape")
        .when(col("m_cols") != col("n_rows"), "mismatch")
        .otherwise("ok")
    )
    return shapes.withColumn("status", status)


def _with_shapes(df: DataFrame, shapes: DataFrame) -> DataFrame:
    joined = skew_join(df, validate_shapes(shapes), "product_id", "left")
    return joined.fillna({"status": "no_shape"})


def find_invalid_products(operands: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return products whose ``operands`` cannot be multiplied, with dimensions and ``status``."""
    return _with_shapes(operands.select("product_id").distinct(), shapes).filter(
        "status != 'ok'"
    )


def audit_operands(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each product's ``status`` and counts of invalid, out-of-bounds and duplicate cells."""
    is_valid = col("is_usable")
    cell_count = col("count")
    coordinate_counts = cells.groupBy(
        "product_id",
        _operand_side().alias("side"),
        "i",
        "j",
        _is_valid_cell().alias("is_usable"),
    ).count()

    def sum_if(condition: Column, amount: Column) -> Column:
        return F.sum(when(condition, amount).otherwise(0))

    is_ok = col("status") == "ok"
    return (
        _with_shapes(coordinate_counts, shapes)
        .groupBy("product_id", "status")
        .agg(
            F.sum(cell_count).alias("n_cells"),
            sum_if(~is_valid, cell_count).alias("n_unusable"),
            when(is_ok, sum_if(is_valid & ~_is_in_bounds(), cell_count)).alias(
                "n_outside"
            ),
            when(is_ok, sum_if(is_valid & _is_in_bounds(), cell_count - 1)).alias(
                "n_repeats"
            ),
        )
    )


def dense_to_coo(df: DataFrame, values_col: str = "row_values") -> DataFrame:
    """Explode an array column into the index ``j`` and ``value`` of its finite, non-zero elements."""
    cells = df.select("*", posexplode(values_col).alias("j", "value")).drop(values_col)
    entries = cells.filter(is_finite("value") & (col("value") != 0))
    return entries.withColumn("j", col("j").cast("long"))


def clean_operand_entries(cells: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return the finite, non-zero, in-bounds cells of valid products, with ``side`` m or n.

    Cells with duplicate coordinates are summed, and the entry is kept even if the sum is zero.
    """
    valid_cells = cells.filter(_is_valid_cell() & (col("value") != 0)).withColumn(
        "side", _operand_side()
    )
    joined = skew_join(
        valid_cells, validate_shapes(shapes).filter("status = 'ok'"), "product_id"
    )
    by_coordinate = joined.filter(_is_in_bounds()).groupBy(
        "product_id", "side", "i", "j"
    )
    return materialize(by_coordinate.agg(F.sum("value").alias("value")))


def matrix_multiply(
    left: DataFrame, right: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Multiply two sparse matrices for each value of the ``scope`` columns.

    A cell is returned if at least one pair of entries contributes to it. The cost scales with the
    number of such pairs regardless of the shapes, and a skewed inner index is split into tiles.
    """
    left_entries = left.select(
        *scope, "i", col("j").alias("inner"), col("value").alias("a")
    )
    right_entries = right.select(
        *scope, col("i").alias("inner"), "j", col("value").alias("b")
    )
    terms = tiled_join(left_entries, right_entries, ["inner", *scope])
    return terms.groupBy(*scope, "i", "j").agg(
        F.sum(col("a") * col("b")).alias("value")
    )


def compute_sparse_products(entries: DataFrame) -> DataFrame:
    """Apply :func:`matrix_multiply` to every product from :func:`clean_operand_entries`."""
    return matrix_multiply(
        entries.filter("side = 'm'"), entries.filter("side = 'n'"), ["product_id"]
    )


def compute_dense_products(
    entries: DataFrame, shapes: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute each product's cells whose row of M or column of N has an entry, including zeros.

    A join would produce one row per scalar multiplication. Instead, the operands are split into
    square blocks, each task multiplies two blocks in NumPy, and the partial products are summed.
    """

    def explode_block_ids(side: str, index_col: str, size_col: str) -> Column:
        all_block_ids = f"sequence(0L, ({size_col} - 1) div {block_size})"
        return expr(
            f"explode(IF(side = '{side}', array({index_col} div {block_size}), {all_block_ids}))"
        )

    def multiply_blocks(key: tuple[pa.Scalar, ...], cells: pa.Table) -> pa.Table:
        product_id, row_block, column_block, _, height, width = (
            part.as_py() for part in key
        )
        row_offset = row_block * block_size
        col_offset = column_block * block_size
        i, j = (cells[name].to_numpy() % block_size for name in ("i", "j"))
        value = cells["value"].to_numpy()
        in_m = cells["side"].to_numpy() == "m"
        inner_dim = np.where(in_m, j, i).max() + 1
        m = np.zeros((min(block_size, height - row_offset), inner_dim))
        n = np.zeros((inner_dim, min(block_size, width - col_offset)))
        m[i[in_m], j[in_m]], n[i[~in_m], j[~in_m]] = value[in_m], value[~in_m]
        output_mask = np.zeros((m.shape[0], n.shape[1]), bool)
        output_mask[i[in_m], :] = output_mask[:, j[~in_m]] = True
        rows, columns = output_mask.nonzero()
        product_ids = np.full(len(rows), product_id)
        coordinates = {
            "product_id": product_ids,
            "i": rows + row_offset,
            "j": columns + col_offset,
        }
        return pa.table({**coordinates, "value": (m @ n)[output_mask]})

    tile_keys = [
        "product_id",
        "row_block",
        "column_block",
        "inner_block",
        "m_rows",
        "n_cols",
    ]
    replicated = (
        skew_join(
            entries, shapes.select("product_id", "m_rows", "n_cols"), "product_id"
        )
        .withColumn("inner_block", expr(f"IF(side = 'm', j, i) div {block_size}"))
        .withColumn("row_block", explode_block_ids("m", "i", "m_rows"))
        .withColumn("column_block", explode_block_ids("n", "j", "n_cols"))
    )
    schema = "product_id long, i long, j long, value double"
    partials = (
        repartition_by_keys(replicated, *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(multiply_blocks, schema)
    )
    return partials.groupBy("product_id", "i", "j").agg(F.sum("value").alias("value"))


def gram_matrix(df: DataFrame, vector_col: str) -> DataFrame:
    """Compute ``A.T @ A`` for a tall matrix A in double precision, including zero cells.

    Missing, null and non-finite elements of ``vector_col`` are treated as zero. Each task
    aggregates its rows into one small square matrix, so the tall matrix is never shuffled.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((0, 0))
        for batch in batches:
            block = to_matrix(batch[0])
            width = block.shape[1]
            gram = np.pad(gram, (0, max(0, width - len(gram))))
            gram[:width, :width] += block.T @ block
        i, j = np.indices(gram.shape).reshape(2, gram.size)
        yield pa.record_batch({"i": i, "j": j, "value": gram.ravel()})

    partials = df.select(vector_col).mapInArrow(
        compute_partial_gram, "i long, j long, value double"
    )
    return partials.groupBy("i", "j").agg(F.sum("value").alias("value"))
