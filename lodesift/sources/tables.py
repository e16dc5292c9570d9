"""Load Parquet tables by name from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lodesift import filesystem
from lodesift.scale.partitions import repartition_small_scan


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(filesystem.join(data_dir, f"{name}.parquet"))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`load_table`, but partitioned across all cores for expensive per-row work."""
    return repartition_small_scan(load_table(spark, data_dir, name))
