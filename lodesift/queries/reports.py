"""Round-trip queries that write output files and read them back."""

from pyspark.sql import DataFrame, SparkSession

from lodesift.queries import neighbors, ratings, words
from lodesift.queries.common import create_scratch_run
from lodesift.scale.ranking import with_global_row_number
from lodesift.scale.scratch import new_scratch_path
from lodesift.sources import reports
from lodesift.sources.lines import assign_line_numbers, read_text_lines
from lodesift.sources.results import write_results


def word_count_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents' frequent word counts as sorted text files and return the numbered lines."""
    path = new_scratch_path(spark)
    reports.write_counts(words.common_words(spark, data_dir), path, single_file=False)
    lines = assign_line_numbers(read_text_lines(spark, path))
    return with_global_row_number(lines, ["file_path", "line_no"], "line_no").select(
        "line_no", "line_text"
    )


def saved_item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the item statistics as a run result and read them back."""
    results = {"statistics": ratings.item_statistics(spark, data_dir)}
    return write_results(create_scratch_run(spark, "ratings"), results)["statistics"]


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one report of observed and predicted ratings per target and read back the user ratings."""
    path = new_scratch_path(spark)
    reports.write_rating_reports(neighbors.completed_rows(spark, data_dir), path)
    return reports.read_rating_reports(spark, path)
