"""Partitioning helpers for stages that cost far more than their input size suggests."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from lodesift import filesystem

SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
TASK_BYTES_CONF_KEY = "spark.lodesift.fileBytesPerTask"
DEFAULT_TASK_BYTES = 4 << 20

_MAX_PARTITIONS = 1 << 15
_MAX_SAMPLED_FILES = 32


def get_num_partitions(spark: SparkSession, requested: float = 0) -> int:
    """Return the largest of the shuffle partition count, core count and ``requested`` (capped).

    Spark's default of 200 applies on a cluster, where executors may join later, but not locally.
    """
    context = spark.sparkContext
    min_partitions = max(
        context.defaultParallelism, min(math.ceil(requested), _MAX_PARTITIONS)
    )
    if (
        context.master.startswith("local")
        and spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY, None) is None
    ):
        return min_partitions
    return max(min_partitions, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF_KEY)))


def repartition_by_keys(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition by ``keys`` at full parallelism, before a step that multiplies rows.

    Adaptive query execution sizes partitions by input bytes. It would otherwise coalesce them into
    a few tasks, each producing far too much output.
    """
    return df.repartition(get_num_partitions(df.sparkSession), *keys)


def repartition_by_input_size(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Like :func:`repartition_by_keys`, but scale the partition count with the input file size."""
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    sampled_files = files[:: 1 + len(files) // _MAX_SAMPLED_FILES]
    avg_file_size = sum(
        filesystem.size(spark, unquote(path)) / len(sampled_files)
        for path in sampled_files
    )
    bytes_per_task = int(spark.conf.get(TASK_BYTES_CONF_KEY, str(DEFAULT_TASK_BYTES)))
    return df.repartition(
        get_num_partitions(spark, avg_file_size * len(files) / bytes_per_task), *keys
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files across all cores, before expensive text processing.

    A scan that already has enough splits is returned unchanged, so large inputs are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > n_cores or len(df.inputFiles()) >= n_cores:
        return df
    return df.repartition(n_cores)
