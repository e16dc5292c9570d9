"""Word count and context word queries over ``documents`` and ``crawl_lines``."""

from pyspark.sql import DataFrame, SparkSession

from lodesift.models.word_vectors import fit_word_vectors, find_nearest_words
from lodesift.operators import contexts, pages, words
from lodesift.operators.itemsets import frequent_itemsets
from lodesift.queries.common import format_itemsets
from lodesift.sources.tables import load_table, load_repartitioned


def _load_crawl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "crawl_lines")


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents, ignoring case."""
    return words.word_count(load_repartitioned(spark, data_dir, "documents"))


def common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that occur at least 30 times in the documents."""
    return words.filter_by_min_count(
        document_word_count(spark, data_dir), contexts.MIN_COUNT
    )


def crawl_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the crawl, ignoring case."""
    return words.word_count(_load_crawl_lines(spark, data_dir), text="line_text")


def combined_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the word counts of the documents and the crawl."""
    counts = document_word_count(spark, data_dir), crawl_word_count(spark, data_dir)
    return words.merge_counts(*counts)


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term frequencies of each document."""
    return words.term_counts(load_repartitioned(spark, data_dir, "documents"))


def heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters (words making up at least 0.1% of the crawl) with estimated counts."""
    return words.find_heavy_hitters(
        _load_crawl_lines(spark, data_dir), text="line_text"
    )


def context_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every word that follows "i feel", with its file, line and match number."""
    lines = _load_crawl_lines(spark, data_dir).select(
        "file_path", "line_no", "line_text"
    )
    return contexts.extract_context_words(lines)


def context_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each word follows "i feel"."""
    return contexts.context_word_count(_load_crawl_lines(spark, data_dir))


def phrase_context_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that follow each of the ``trigger_phrases`` at least 30 times."""
    phrases = load_table(spark, data_dir, "trigger_phrases")
    counts = contexts.count_context_words_by_phrase(
        _load_crawl_lines(spark, data_dir), phrases
    )
    return words.filter_by_min_count(counts, contexts.MIN_COUNT)


def following_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five next words for each frequent word."""
    return contexts.top_next_words(_load_crawl_lines(spark, data_dir))


def context_word_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each frequent word after "i feel" relative to the whole crawl."""
    return contexts.context_word_lift(_load_crawl_lines(spark, data_dir))


def context_words_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five words that most often follow "i feel" on each host."""
    return pages.top_words_by_host(
        pages.extract_page_context_words(_load_crawl_lines(spark, data_dir))
    )


def context_word_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frequent word's share of the words after "i feel", by page fetch date."""
    return pages.daily_word_shares(
        pages.extract_page_context_words(_load_crawl_lines(spark, data_dir))
    )


def context_word_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two or three words that follow "i feel" and co-occur on at least 10 pages."""
    baskets = pages.build_page_baskets(
        pages.extract_page_context_words(_load_crawl_lines(spark, data_dir))
    )
    itemsets = frequent_itemsets(baskets, max_size=3).filter("k > 1")
    return format_itemsets(itemsets).withColumnRenamed("items", "words")


def context_word_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest words by embedding for each word that follows "i feel" at least 30 times."""
    lines = _load_crawl_lines(spark, data_dir)
    frequent_words = words.filter_by_min_count(
        contexts.context_word_count(lines), contexts.MIN_COUNT
    )
    return find_nearest_words(fit_word_vectors(lines), frequent_words)
