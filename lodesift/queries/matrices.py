"""Matrix product and norm queries over ``matrix_cells``, ``matrix_rows`` and ``embeddings``."""

from pyspark.sql import DataFrame, SparkSession

from lodesift.operators import matrices
from lodesift.operators.spectral_norm import spectral_norms
from lodesift.plans.matrices import multiply_dense, multiply_sparse
from lodesift.queries.common import create_scratch_run
from lodesift.sources.tables import load_table, load_repartitioned


def _load_sparse_operands(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    cells = load_table(spark, data_dir, "matrix_cells").withColumnRenamed(
        "cell_value", "value"
    )
    return cells, load_table(spark, data_dir, "matrix_shapes")


def operand_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the operand shapes of each sparse product and count invalid or duplicate cells."""
    return matrices.audit_operands(*_load_sparse_operands(spark, data_dir))


def sparse_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cells of every valid sparse matrix product."""
    return multiply_sparse(
        *_load_sparse_operands(spark, data_dir),
        create_scratch_run(spark, "matrix_cells")
    )


def operand_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spectral norm of both operands of every valid sparse product."""
    entries = matrices.clean_operand_entries(*_load_sparse_operands(spark, data_dir))
    return spectral_norms(entries, keys=["product_id", "side"])


def dense_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the dense operands to labelled coordinate (COO) format, dropping zeros."""
    cells = matrices.dense_to_coo(load_table(spark, data_dir, "matrix_rows"))
    return cells.select("product_id", "matrix_label", "i", "j", "value")


def dense_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cells of every valid dense matrix product."""
    rows = load_repartitioned(spark, data_dir, "matrix_rows")
    shapes = load_table(spark, data_dir, "matrix_shapes")
    return multiply_dense(rows, shapes, create_scratch_run(spark, "matrix_rows"))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gram matrix ``A^T A`` of the embedding matrix ``A``."""
    return matrices.gram_matrix(load_table(spark, data_dir, "embeddings"), "embedding")
