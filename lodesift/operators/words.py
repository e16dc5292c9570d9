"""Word counts over a ``text`` column."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    lit,
    spark_partition_id,
)

from lodesift.functions.text import words

_SKETCH_GROUPS = 256


def _explode_words(
    documents: DataFrame, text: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    return documents.select(*keep_cols, explode(words(text)).alias("word"))


def word_count(documents: DataFrame, text: str = "text") -> DataFrame:
    """Count the occurrences ``n`` of each ``word`` in the whole corpus."""
    return term_counts(documents, by=(), text=text)


def term_counts(
    documents: DataFrame, by: Sequence[str] = ("doc_id",), text: str = "text"
) -> DataFrame:
    """Build the sparse document-term matrix: the count ``n`` of each ``word`` per document."""
    return (
        _explode_words(documents, text, by)
        .groupBy(*by, "word")
        .agg(count("*").alias("n"))
    )


def merge_counts(*counts: DataFrame) -> DataFrame:
    """Sum ``n`` per ``word`` across DataFrames.

    Apply thresholds after merging: partial counts of 20 and 15 together meet a threshold of 30.
    """
    return (
        reduce(DataFrame.unionByName, counts).groupBy("word").agg(F.sum("n").alias("n"))
    )


def filter_by_min_count(
    counts: DataFrame, min_count: int, count_col: str = "n"
) -> DataFrame:
    """Keep rows whose ``count_col`` is at least ``min_count``."""
    return counts.filter(col(count_col) >= min_count)


def find_heavy_hitters(
    documents: DataFrame, share: float = 0.001, text: str = "text"
) -> DataFrame:
    """Find the words making up at least ``share`` of all occurrences, with a count ``estimate``.

    Each task builds a fixed-size frequent-items sketch, and only the sketches are shuffled. They
    are merged in groups first, so the final task receives a bounded number regardless of input
    size. The estimation error is under a quarter of the threshold count, so no word at the
    threshold is missed and none below half of it is returned.
    """
    top_k = int(2 / share)
    max_items_tracked = int(12 / share)
    sketches = (
        _explode_words(documents, text)
        .withColumn("group", spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    top_words = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    )
    # Group by a constant so that an input with no words, and thus no sketch to combine, has no row.
    summary = sketches.groupBy(lit(True)).agg(
        top_words.alias("top"), F.sum("n").alias("total")
    )
    return (
        summary.select("total", inline("top"))
        .filter(col("count") >= 0.75 * share * col("total"))
        .select(col("item").alias("word"), col("count").alias("estimate"))
    )
