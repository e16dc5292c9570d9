"""Read plain or compressed text files as rows with source file and position metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from lodesift.scale.joins import skew_join
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import materialize


def source_file_path() -> Column:
    """Return the absolute, URL-decoded path of a scanned row's source file."""
    uri = col("_metadata.file_path")
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return when(uri.contains("%"), decoded).otherwise(uri)


def _select_line_columns(df: DataFrame) -> DataFrame:
    return df.select(
        source_file_path().alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line_text"),
    )


def read_text_lines(
    spark: SparkSession, paths: str | Sequence[str], recursive: bool = True
) -> DataFrame:
    """Read all lines from the given files, directories or glob patterns.

    Columns: ``file_path``, ``split_start`` (byte offset of the input split) and ``line_text``.
    A filter on ``file_path`` prunes whole files without opening them.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return _select_line_columns(spark.read.text(paths, recursiveFileLookup=recursive))


def stream_text_lines(
    spark: SparkSession, folder: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``folder``, with the schema of :func:`read_text_lines`."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return _select_line_columns(reader.text(folder, recursiveFileLookup=True))


def with_read_order(lines: DataFrame) -> DataFrame:
    """Add ``read_order`` directly after a scan. Materialize before :func:`with_line_numbers`."""
    if "read_order" in lines.columns:
        return lines
    return lines.withColumn("read_order", monotonically_increasing_id())


def read_balanced_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a ``read_order``, balancing partitions for expensive per-line processing.

    Gzip files are not splittable, so each is decompressed by a single task. If one holds far more
    than a core's share of the input bytes, the lines are repartitioned.
    """
    lines = with_read_order(read_text_lines(spark, path))
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    max_gzip_share = files.selectExpr(
        "max(IF(endswith(path, '.gz'), length, 0)) / sum(length)"
    ).first()[0]
    is_skewed = (max_gzip_share or 0) * spark.sparkContext.defaultParallelism > 2
    return repartition_by_keys(lines, "read_order") if is_skewed else lines


def with_line_numbers(lines: DataFrame, condition: Column | None = None) -> DataFrame:
    """Convert the ``read_order`` of materialized lines to a 1-based ``line_no`` within each file.

    The per-file window sorts only one summary row per split, so even the largest file is numbered
    in parallel. An existing ``line_no`` is preserved. If ``condition`` is given, only matching rows
    are returned; it is expected to match few rows.
    """
    selected_df = lines if condition is None else lines.filter(condition)
    if "line_no" in lines.columns:
        return selected_df.drop("read_order")
    split_keys = ["file_path", "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        F.min("read_order").alias("first"), count("*").alias("n")
    )
    running_total = F.sum("n").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    offsets = splits.select(
        *split_keys, (running_total - col("n") + 1 - col("first")).alias("shift")
    )
    # Materializing the offsets shows Spark that they are small, which avoids shuffling all lines.
    return (
        skew_join(
            selected_df,
            materialize(offsets) if condition is None else offsets,
            split_keys,
        )
        .withColumn("line_no", col("read_order") + col("shift"))
        .drop("split_start", "read_order", "shift")
    )


def assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` directly after a scan, reading the source files only once."""
    return with_line_numbers(materialize(with_read_order(lines)))
