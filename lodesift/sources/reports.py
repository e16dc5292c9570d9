"""Format, write and read human-readable text reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, format_string, lit, regexp_extract

from lodesift.functions.itemsets import joined
from lodesift.sources.lines import read_text_lines
from lodesift.sources.results import parse_scope_from_path, with_scope_partition

# Format strings for report lines.
COUNT_LINE_FORMAT = "%s\t%d"
LEVEL_LINE_FORMAT = "%d-set count: %d"
RULE_LINE_FORMAT = "(%s) --> %s"
RATING_LINE_FORMAT = "%s - %s"

ITEMSET_REPORT_ORDER = ("section", "line")

_RULES_SECTION = 2**31 - 1


def write_report(
    report: DataFrame, path: str, order: Sequence[str], scope: Sequence[str] = ()
) -> None:
    """Write the ``line`` column as globally sorted part files, partitioned by scope."""
    scoped_df, partition_cols = with_scope_partition(report, scope)
    lines = scoped_df.orderBy(*partition_cols, *order).select(*partition_cols, "line")
    lines.write.partitionBy(partition_cols).text(path)


def write_counts(counts: DataFrame, path: str, single_file: bool = True) -> None:
    """Write tab-separated ``word`` and ``n`` lines in descending order of frequency.

    ``single_file`` writes from one task, so it is intended for counts filtered by a threshold.
    """
    sort_cols = [desc("n"), "word"]
    if single_file:
        sorted_df = counts.repartition(1).sortWithinPartitions(*sort_cols)
    else:
        sorted_df = counts.orderBy(*sort_cols)
    sorted_df.select(format_string(COUNT_LINE_FORMAT, "word", "n")).write.text(path)


def format_itemset_report(
    level_counts: DataFrame, rules: DataFrame | None = None, scope: Sequence[str] = ()
) -> DataFrame:
    """Format a ``line`` per itemset size, then per rule when sorted by ``ITEMSET_REPORT_ORDER``."""
    level_line = format_string(LEVEL_LINE_FORMAT, "k", "n").alias("line")
    report = level_counts.select(*scope, col("k").alias("section"), level_line)
    if rules is None:
        return report
    rule_line = format_string(
        RULE_LINE_FORMAT, joined("antecedent", ", "), "consequent"
    )
    return report.union(rules.select(*scope, lit(_RULES_SECTION), rule_line))


def format_rating_report(ratings: DataFrame) -> DataFrame:
    """Format one ``line`` per ``target_id`` and ``user_id`` from completed rating matrix rows."""
    line = format_string(RATING_LINE_FORMAT, "user_id", "rating").alias("line")
    return ratings.select("target_id", "user_id", line)


def write_rating_reports(ratings: DataFrame, path: str) -> None:
    """Write the output of :func:`format_rating_report`, partitioned by target, sorted by user."""
    write_report(
        format_rating_report(ratings), path, order=["user_id"], scope=["target_id"]
    )


def read_rating_reports(spark: SparkSession, path: str) -> DataFrame:
    """Parse rating reports into ``target_id``, ``user_id`` and ``rating`` columns."""
    user, rating = (
        regexp_extract("line_text", r"(?s)^(.*) - (\S+)$", group) for group in (1, 2)
    )
    return read_text_lines(spark, path).select(
        parse_scope_from_path("file_path").alias("target_id"),
        user.alias("user_id"),
        rating.cast("double").alias("rating"),
    )
