"""Count the words following a phrase in the crawl files listed in a manifest, in batches."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lodesift import filesystem
from lodesift.functions.text import NonAsciiMode
from lodesift.operators.contexts import MIN_COUNT, PHRASE, context_word_count
from lodesift.operators.words import merge_counts, filter_by_min_count
from lodesift.sources.crawl import read_listed_files, read_manifest
from lodesift.sources.reports import write_counts
from lodesift.sources.results import save_table
from lodesift.sources.steps import StepCheckpoints

BATCH_SIZES = (1000,)

log = logging.getLogger(__name__)


def count_contexts(
    spark: SparkSession,
    manifest: str,
    root: str,
    output: str,
    batch_sizes: Sequence[int] = BATCH_SIZES,
    phrase: str = PHRASE,
    min_count: int = MIN_COUNT,
    non_ascii: NonAsciiMode = "truncate",
    stop_after: int | None = None,
) -> DataFrame:
    """Return cumulative counts ``n`` per ``batch`` for words seen at least ``min_count`` times.

    The manifest is processed in batches of ``batch_sizes``, plus a final batch of the remaining
    entries. Each batch writes a directory under ``output`` containing ``counts`` (the filtered
    counts as one text file), ``totals`` (a table of all cumulative counts, including rare words)
    and ``missing`` (a table of the batch's listed files that do not exist). Each batch builds on
    the previous ``totals``, so no file is read twice. Rerunning with the same ``output`` resumes
    after the last completed batch.
    """
    checkpoints = StepCheckpoints(spark, output)
    root = filesystem.qualify_path(spark, root)
    checkpoints.require_settings(
        manifest=filesystem.qualify_path(spark, manifest),
        root=root,
        batch_sizes=list(batch_sizes),
        phrase=phrase,
        min_count=min_count,
        non_ascii=non_ascii,
    )
    entries = read_manifest(spark, manifest, root, batch_sizes)

    def write_batch(
        batch_id: int, previous_totals: list[DataFrame], batch_dir: str
    ) -> None:
        count_dfs, missing_dfs = [], []
        for files in read_listed_files(entries.filter(col("batch") == batch_id)):
            count_dfs.append(
                context_word_count(files.lines, phrase, non_ascii, "times_listed")
            )
            missing_dfs.append(files.missing)
        totals = save_table(
            merge_counts(*count_dfs, *previous_totals),
            filesystem.join(batch_dir, "totals"),
        )
        write_counts(
            filter_by_min_count(totals, min_count), filesystem.join(batch_dir, "counts")
        )
        missing_files = reduce(DataFrame.union, missing_dfs)
        missing_files.coalesce(len(missing_dfs)).write.parquet(
            filesystem.join(batch_dir, "missing")
        )
        if not missing_files.isEmpty():
            log.warning(
                "Batch %d lists files that do not exist; see %s/missing",
                batch_id,
                batch_dir,
            )

    running_totals: list[DataFrame] = []
    for batch_id in range(1, len(batch_sizes) + 2)[:stop_after]:
        batch_dir = checkpoints.run(
            f"batch-{batch_id:05d}", partial(write_batch, batch_id, running_totals[-1:])
        )
        totals_path = filesystem.join(filesystem.escape_glob(batch_dir), "totals")
        running_totals.append(
            spark.read.schema("word string, n long").parquet(totals_path)
        )
    filtered_totals = [
        filter_by_min_count(totals, min_count).select(
            lit(batch_id).alias("batch"), "word", "n"
        )
        for batch_id, totals in enumerate(running_totals, start=1)
    ]
    return reduce(DataFrame.union, filtered_totals)
