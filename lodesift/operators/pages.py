"""Parse crawl lines into pages: WARC records that each have a header and a body.

Input lines have ``file_path``, ``line_no`` and ``line_text``. A record runs from one start line to
the next, and its header ends at its first empty line.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    length,
    lit,
    lower,
    min_by,
    nullif,
    regexp_extract,
    struct,
    when,
    zeroifnull,
)

from lodesift.operators.contexts import MIN_COUNT, PHRASE, matches
from lodesift.scale.joins import skew_join
from lodesift.scale.ranking import top_n_per_group
from lodesift.scale.scratch import materialize

# WARC markers for a record's start, target URI and fetch time.
RECORD_START = "WARC/1.0"
TARGET_URI_HEADER = "WARC-Target-URI:"
DATE_HEADER = "WARC-Date: "

_HOST_PATTERN = "://([A-Za-z0-9.-]*)"
_TIMESTAMP_PATTERN = r"((?!0000)\d{4}-\d\d-\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ"

LINES_PER_BLOCK = 100_000


def _with_record_start(lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Add ``record_start``, the line number of the nearest start line at or before each line.

    Files are sorted in blocks, and the last start line is forward-filled across blocks. This
    avoids sorting a whole file in one task, even if it contains most of the crawl.
    """
    last_start = F.max(when(col("kind") == "start", col("line_no")))
    blocks = lines.withColumn("block", floor(col("line_no") / lines_per_block))
    block_window = Window.partitionBy("file_path").orderBy("block")
    previous_start = F.max("last_start").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    carryover = (
        blocks.groupBy("file_path", "block")
        .agg(last_start.alias("last_start"))
        .select("file_path", "block", previous_start.alias("inherited"))
    )
    start_in_block = last_start.over(
        Window.partitionBy("file_path", "block").orderBy("line_no")
    )
    return blocks.join(carryover, ["file_path", "block"]).withColumn(
        "record_start", coalesce(start_in_block, "inherited")
    )


def _first_header_value(kind: str) -> Column:
    return min_by("value", when(col("kind") == kind, col("line_no")))


def extract_page_context_words(
    lines: DataFrame, phrase: str = PHRASE, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return one row per ``word`` that follows ``phrase`` in a record's body.

    Records are keyed by ``file_path`` and ``record_start``. ``host`` and ``fetch_date`` are null if
    the header value is missing or invalid. Only structural lines and phrase matches are retained
    after the scan.
    """
    text = col("line_text")
    kind = col("kind")
    line_no = col("line_no")
    line_kind = (
        when(text == RECORD_START, "start")
        .when(text == "", "blank")
        .when(text.startswith(TARGET_URI_HEADER), "address")
        .when(text.startswith(DATE_HEADER), "date")
    )
    header_value = when(
        kind == "address", lower(regexp_extract(text, _HOST_PATTERN, 1))
    ).when(
        kind == "date",
        regexp_extract(text, rf"^{DATE_HEADER}{_TIMESTAMP_PATTERN}\z", 1),
    )
    relevant_lines = materialize(
        lines.withColumn("kind", line_kind)
        .filter(kind.isNotNull() | lower(text).contains(phrase.lower()))
        .select(
            "file_path",
            line_no,
            kind,
            header_value.alias("value"),
            matches(phrase).alias("words"),
        )
    )
    record_keys = ["file_path", "record_start"]
    record_lines = _with_record_start(relevant_lines, lines_per_block)
    blank_line_no, uri_line_no, date_line_no = (
        F.min(when(kind == name, line_no)) for name in ("blank", "address", "date")
    )
    headers = record_lines.groupBy(*record_keys).agg(
        blank_line_no.alias("header_end"),
        when(
            uri_line_no < blank_line_no, nullif(_first_header_value("address"), lit(""))
        ).alias("host"),
        when(
            date_line_no < blank_line_no, _first_header_value("date").try_cast("date")
        ).alias("fetch_date"),
    )
    matched_words = record_lines.select(
        *record_keys, line_no, explode("words").alias("word")
    )
    body_words = skew_join(matched_words, headers, record_keys).filter(
        line_no > col("header_end")
    )
    return body_words.select(*record_keys, "host", "fetch_date", "word")


def top_words_by_host(page_words: DataFrame, limit: int = 5) -> DataFrame:
    """Return each ``host``'s most frequent words with their ``rank`` and count ``n``."""
    counts = (
        page_words.dropna(subset="host")
        .groupBy("host", "word")
        .agg(count("*").alias("n"))
    )
    top_words = top_n_per_group(counts, ["host"], [desc("n"), "word"], limit)
    return top_words.select("host", "word", "rank", "n")


def daily_word_shares(page_words: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return the daily count ``n`` and ``share`` of words with at least ``min_count`` matches overall."""
    dated_words = page_words.dropna(subset="fetch_date")
    daily_counts = materialize(
        dated_words.groupBy("fetch_date", "word").agg(count("*").alias("n"))
    )
    daily_totals = daily_counts.groupBy("fetch_date").agg(F.sum("n").alias("that_day"))
    frequent_words = (
        daily_counts.groupBy("word")
        .agg(F.sum("n").alias("total"))
        .filter(col("total") >= min_count)
    )
    joined = skew_join(
        daily_counts.join(frequent_words, "word", "semi"), daily_totals, "fetch_date"
    )
    return joined.select(
        "fetch_date", "word", "n", (col("n") / col("that_day")).alias("share")
    )


def build_page_baskets(page_words: DataFrame) -> DataFrame:
    """Convert each page to a basket of its distinct words for itemset mining."""
    basket_id = struct("record_start", "file_path").alias("basket_id")
    return page_words.select(basket_id, col("word").alias("item_id")).distinct()


def audit_crawl(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """Reconcile manifest entries with the ingested lines by ``file_path``.

    A file's ``status`` is missing, unlisted, repeated or ok, in that order of precedence.
    """
    text = col("line_text")
    manifest_entries = manifest.select(
        "file_path", lit(None).cast("string").alias("line_text")
    )
    file_stats = (
        manifest_entries.union(lines.select("file_path", text))
        .groupBy("file_path")
        .agg(
            count_if(text.isNull()).alias("times_listed"),
            count(text).alias("n_lines"),
            zeroifnull(F.sum(length(text))).alias("n_chars"),
            count_if(text == RECORD_START).alias("n_records"),
        )
    )
    status = (
        when(col("n_lines") == 0, "missing")
        .when(col("times_listed") == 0, "unlisted")
        .when(col("times_listed") > 1, "repeated")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)
