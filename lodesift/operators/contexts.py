"""Extract and count the words that follow a phrase in ``line_text``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    desc,
    explode,
    inline,
    inline_outer,
    left,
    length,
    lit,
    lower,
    posexplode,
    struct,
    substr,
    substring_index,
)

from lodesift.functions.text import (
    NonAsciiMode,
    extract_bigrams,
    extract_phrase_contexts,
    extract_words,
    extract_words_after,
)
from lodesift.scale.joins import skew_join
from lodesift.scale.ranking import top_n_per_group
from lodesift.scale.scratch import materialize, materialize_with

PHRASE = "i feel"
MIN_COUNT = 30

# Up to this many phrases are searched for individually. Longer lists are matched with a join.
MAX_SEARCHED_PHRASES = 64


def matches(phrase: str = PHRASE, non_ascii: NonAsciiMode = "truncate") -> Column:
    """Return the array of words that follow ``phrase`` in ``line_text``, ignoring case."""
    return extract_words_after(lower("line_text"), phrase, non_ascii)


def extract_context_words(
    lines: DataFrame, phrase: str = PHRASE, non_ascii: NonAsciiMode = "truncate"
) -> DataFrame:
    """Return one row per match: the line's other columns, a 1-based ``match_no`` and ``word``."""
    # A separate filter lets Spark push this predicate down below any upstream join or shuffle.
    matching_lines = lines.filter(lower("line_text").contains(phrase.lower()))
    exploded = matching_lines.select(
        "*", posexplode(matches(phrase, non_ascii)).alias("match_no", "word")
    )
    return exploded.withColumn("match_no", col("match_no") + 1).drop("line_text")


def context_word_count(
    lines: DataFrame,
    phrase: str = PHRASE,
    non_ascii: NonAsciiMode = "truncate",
    weight_col: str | None = None,
) -> DataFrame:
    """Count (``n``) each ``word`` after the phrase, weighting lines by ``weight_col`` if given."""
    total = F.sum(weight_col) if weight_col else count("*")
    return (
        extract_context_words(lines, phrase, non_ascii)
        .groupBy("word")
        .agg(total.alias("n"))
    )


def count_context_words_by_phrase(
    lines: DataFrame, phrases: DataFrame, max_searched: int = MAX_SEARCHED_PHRASES
) -> DataFrame:
    """Compute :func:`context_word_count` for every ``phrase`` in one pass over the lines."""
    distinct_phrases = (
        phrases.select(lower("phrase").alias("phrase"))
        .filter("phrase != ''")
        .distinct()
    )
    lowercased = lines.select(lower("line_text").alias("text"))
    collected_phrases = [row.phrase for row in distinct_phrases.take(max_searched + 1)]
    if 0 < len(collected_phrases) <= max_searched:
        matched = _match_phrases_by_search(lowercased, collected_phrases)
    else:
        matched = _match_phrases_by_join(lowercased, distinct_phrases)
    return matched.groupBy("phrase", "word").agg(count("*").alias("n"))


def _match_phrases_by_search(lowercased: DataFrame, phrases: list[str]) -> DataFrame:
    search_exprs = [
        struct(
            lit(phrase).alias("phrase"),
            extract_words_after(col("text"), phrase).alias("words"),
        )
        for phrase in phrases
    ]
    search_results = lowercased.select(array(*search_exprs).alias("searches"))
    # inline_outer stops Spark from inferring a filter that would evaluate every search twice.
    per_phrase = search_results.select(inline_outer("searches"))
    return per_phrase.select("phrase", explode("words").alias("word"))


def _match_phrases_by_join(lowercased: DataFrame, phrases: DataFrame) -> DataFrame:
    """Extract candidate substrings of each phrase length and semi-join them with the phrases.

    The cost grows with the number of distinct phrase lengths, not with the number of phrases.
    """
    lengths = phrases.agg(collect_set(length("phrase"))).first()[0] or [1]
    context_exprs = [
        struct(
            lit(n).alias("length"),
            extract_phrase_contexts(col("text"), n).alias("contexts"),
        )
        for n in lengths
    ]
    contexts = lowercased.select(inline(array(*context_exprs))).withColumn(
        "context", explode("contexts")
    )
    candidates = contexts.select(
        left("context", "length").alias("phrase"),
        substr("context", col("length") + 2).alias("word"),
    )
    return skew_join(candidates, phrases, "phrase", "semi")


def top_next_words(
    lines: DataFrame, min_count: int = MIN_COUNT, limit: int = 5
) -> DataFrame:
    """Return the most frequent next words for each word that starts at least ``min_count`` bigrams.

    Columns: ``word``, ``next_word``, ``rank``, ``n``, and ``share`` of the word's total bigram count.
    """
    bigram_counts = materialize(
        lines.select(explode(extract_bigrams("line_text")).alias("both"))
        .groupBy("both")
        .agg(count("*").alias("n"))
        .select(
            substring_index("both", " ", 1).alias("word"),
            substring_index("both", " ", -1).alias("next_word"),
            "n",
        )
    )
    totals = bigram_counts.groupBy("word").agg(F.sum("n").alias("total"))
    frequent_words = totals.filter(col("total") >= min_count)
    top_bigrams = top_n_per_group(
        bigram_counts, ["word"], [desc("n"), "next_word"], limit
    ).join(frequent_words, "word")
    return top_bigrams.selectExpr(
        "word", "next_word", "rank", "n", "n / total AS share"
    )


def context_word_lift(
    lines: DataFrame, phrase: str = PHRASE, min_count: int = MIN_COUNT
) -> DataFrame:
    """Compute each frequent word's ``lift``: its share after the phrase over its overall share.

    ``n_after`` counts the word after the phrase, and ``n_all`` counts it everywhere.
    """
    is_match = col("is_match")
    words_by_match = create_map(
        lit(True), matches(phrase), lit(False), extract_words("line_text")
    )
    counts, totals = materialize_with(
        lines.select(explode(words_by_match).alias("is_match", "words"))
        .select("is_match", explode("words").alias("word"))
        .groupBy("word")
        .agg(count_if(is_match).alias("n_after"), count_if(~is_match).alias("n_all")),
        after=F.sum("n_after"),
        anywhere=F.sum("n_all"),
    )
    share_after = col("n_after") / lit(totals["after"])
    share_overall = col("n_all") / lit(totals["anywhere"])
    frequent_words = counts.filter(col("n_after") >= min_count)
    return frequent_words.withColumn("lift", share_after / share_overall)
