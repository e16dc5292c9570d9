"""Readers for a web crawl: text files under a root directory, listed in order by a manifest."""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat, lit, regexp_replace, substr

from lodesift import filesystem
from lodesift.scale.ranking import with_global_row_number
from lodesift.scale.scratch import materialize
from lodesift.sources.lines import read_text_lines, source_file_path, with_read_order

# Spark plans a scan from its full file list, so longer lists are split across several scans.
MAX_FILES_PER_SCAN = 50_000

_REDUNDANT_SEPARATORS = r"(?<![:/])/(?:\.?/)+"


class ListedFiles(NamedTuple):
    """The result of reading the files referenced by a set of manifest entries."""

    lines: DataFrame
    """Columns ``file_path``, ``line_text`` and ``times_listed``. Each file is read once."""
    missing: DataFrame
    """The ``file_path`` of every listed file that is missing, empty or hidden from Spark."""


def read_manifest(
    spark: SparkSession, manifest_path: str, root: str, batch_sizes: Sequence[int]
) -> DataFrame:
    """Read manifest entries as ``position`` (0-based), ``batch`` (1-based) and ``path``.

    Entries are assigned to batches of ``batch_sizes`` in line order, with multiple manifest files
    ordered by name. Any remaining entries go into one final batch.
    """
    if any(size < 0 for size in batch_sizes):
        raise ValueError("a batch size cannot be negative")
    batch_ends = lit(list(accumulate(batch_sizes))).cast("array<long>")
    lines = materialize(with_read_order(read_text_lines(spark, manifest_path)))
    entries = with_global_row_number(
        lines, ["file_path", "split_start", "read_order"], "entry_no"
    )
    entry_no = col("entry_no")
    return entries.select(
        (entry_no - 1).alias("position"),
        (F.size(F.filter(batch_ends, lambda end: end < entry_no)) + 1).alias("batch"),
        concat(lit(filesystem.join(root, "")), "line_text").alias("path"),
    )


def read_listed_files(
    entries: DataFrame, files_per_scan: int = MAX_FILES_PER_SCAN
) -> Iterator[ListedFiles]:
    """Read the files at the manifest entries' absolute ``path``, yielding one result per scan.

    Existence is checked by listing the parent directories. Other files in them are not opened.
    """
    normalized_path = regexp_replace("path", _REDUNDANT_SEPARATORS, "/").alias(
        "file_path"
    )
    last_position = -1
    while True:
        pending = entries.filter(col("position") > last_position).select(
            "position", normalized_path
        )
        page = pending.orderBy("position").limit(files_per_scan).toArrow()
        yield _scan_files(entries.sparkSession, Counter(page["file_path"].to_pylist()))
        if len(page) < files_per_scan:
            return
        last_position = page["position"][-1].as_py()


def _scan_files(spark: SparkSession, path_counts: Counter[str]) -> ListedFiles:
    columns = {
        "file_path": list(path_counts),
        "times_listed": list(path_counts.values()),
    }
    listed_df = spark.createDataFrame(
        pa.table(columns), "file_path string, times_listed long"
    )
    parents = sorted({path.rpartition("/")[0] for path in path_counts})
    folders = [
        filesystem.escape_glob(path)
        for path in parents
        if filesystem.exists(spark, path)
    ]
    existing_df = listed_df.select("file_path").limit(0)
    if folders:
        files = spark.read.format("binaryFile").load(folders)
        existing_df = files.select(source_file_path().alias("file_path"))
    matched_rows = existing_df.join(broadcast(listed_df), "file_path", "semi").collect()
    paths = sorted(row.file_path for row in matched_rows)
    missing = pa.table(
        {"file_path": pa.array(sorted(path_counts.keys() - paths), pa.string())}
    )
    lines = listed_df.limit(0).withColumn("line_text", lit(""))
    if paths:
        scan_df = read_text_lines(spark, list(map(filesystem.escape_glob, paths)))
        lines = scan_df.drop("split_start").join(broadcast(listed_df), "file_path")
    return ListedFiles(lines, spark.createDataFrame(missing))


def read_crawl(spark: SparkSession, root: str) -> DataFrame:
    """Read the lines of every file under ``root``, with ``file_path`` relative to ``root``."""
    prefix = filesystem.join(filesystem.qualify_path(spark, root), "")
    lines = read_text_lines(spark, filesystem.escape_glob(root))
    return lines.withColumn("file_path", substr("file_path", lit(len(prefix) + 1)))
