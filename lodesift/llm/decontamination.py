"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al. 2008).

Each window of a benchmark item is a set of shingles with their offsets. A document span that
contains ``required`` of the window's ``n`` shingles must contain at least one of any
``n - required + 1`` of them, so only a prefix of that many of the rarest shingles is joined with
the corpus. Each match gives a candidate position for the window. If the window fits in the
document at that position, the candidate is verified by comparing the actual words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    least,
    lit,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    split,
    transform,
    when,
)

from lodesift.llm import arrays
from lodesift.llm.batches import (
    ColumnData,
    flat_map_texts,
    apply_text_udf,
    take_columns,
    to_list_array,
)
from lodesift.llm.bit_filter import BloomFilter
from lodesift.llm.corpus import (
    DOC_KEY,
    ascii_lower,
    doc_id,
    doc_key_columns,
    to_keyed_rows,
    to_keyed_texts,
    store,
    materialize_with_count,
    materialize_with_metrics,
)
from lodesift.llm.texts import ALPHANUMERIC, ALPHANUMERIC_PATTERN, Texts, WordSpans
from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import release


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching benchmark text. Words are alphanumeric runs, ASCII-lowercased."""

    window: int = 10
    """Window size in words. A shorter item forms a single window, unless it has no words."""
    shingle: int = 3
    containment: float = 1.0
    """Fraction of a window's shingles that must match at their offsets. 1 means an exact match."""

    def __post_init__(self) -> None:
        if not (0 < self.containment <= 1 and 0 < self.shingle <= self.window):
            raise ValueError(
                "containment must be in (0, 1], and a shingle must fit in a window"
            )


def extract_benchmark_windows(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per ``item_id`` and distinct window, as a space-separated ``phrase``."""
    words = regexp_extract_all(ascii_lower("text"), lit(ALPHANUMERIC_PATTERN), 0)
    size = least(F.size("words"), lit(config.window))
    starts = sequence(lit(1), F.size("words") - size + 1)
    phrases = transform(
        starts, lambda start: array_join(F.slice("words", start, size), " ")
    )
    items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    return items.select("item_id", explode(phrases).alias("phrase")).distinct()


def _explode_window_shingles(windows: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode each ``phrase`` of ``length`` words into ``shingle``, ``width``, ``offset`` rows."""

    def shingle_windows(phrases: Texts, batch: pa.RecordBatch) -> Iterator[ColumnData]:
        words = phrases.words(ALPHANUMERIC)
        hashes, lengths = words.hashes(), words.counts()
        widths = np.minimum(lengths, config.shingle)
        for width in np.unique(widths):
            counts = np.where(widths == width, lengths - width + 1, 0)
            row_idx = arrays.segment_ids(arrays.sizes_to_offsets(counts))
            starts = arrays.concat_ranges(words.bounds[:-1], counts)
            yield {
                "phrase": batch["text"].take(row_idx),
                "length": lengths[row_idx],
                "width": widths[row_idx],
                "offset": starts - words.bounds[row_idx],
                "shingle": arrays.window_hashes(hashes, width)[starts],
            }

    phrases = windows.select(col("phrase").alias("text")).distinct()
    schema = "phrase string, length int, width int, offset int, shingle long"
    return flat_map_texts(phrases, shingle_windows, schema)


def _iter_filtered_shingles(
    words: WordSpans, widths: list[int], bloom_filter: BloomFilter
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each width with the rows, start words and hashes of shingles that pass the filter."""
    hashes = words.hashes()
    for width in widths:
        shingles = arrays.window_hashes(hashes, width)
        starts = bloom_filter.passing(shingles)
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + width <= words.bounds[row_idx + 1]
        yield width, row_idx[in_bounds], starts[in_bounds], shingles[starts[in_bounds]]


def _count_corpus_shingles(
    texts: DataFrame, widths: list[int], bloom_filter: BloomFilter
) -> DataFrame:
    """Return the corpus frequency ``n`` of each ``shingle`` that passes the Bloom filter."""

    def count_shingles(chunk: Texts, _batch: pa.RecordBatch) -> Iterator[ColumnData]:
        for *_, shingles in _iter_filtered_shingles(
            chunk.lower().words(ALPHANUMERIC), widths, bloom_filter
        ):
            yield dict(zip(("shingle", "n"), np.unique(shingles, return_counts=True)))

    counts = flat_map_texts(
        texts.select("text"), count_shingles, "shingle long, n long"
    )
    return counts.groupBy("shingle").agg(F.sum("n").alias("n"))


def _min_shared_shingles(config: OverlapConfig) -> Column:
    return ceil(F.round(expr("length - width + 1") * config.containment, 9))


def _select_prefix_shingles(
    shingles: DataFrame, counts: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Select the rarest shingles of each window, then drop those absent from the corpus."""
    by_frequency = Window.partitionBy("phrase").orderBy(
        asc_nulls_first("n"), "shingle", "offset"
    )
    with_counts = skew_join(shingles, counts, "shingle", "left")
    ranked = with_counts.withColumn("rank", row_number().over(by_frequency))
    in_prefix = col("rank") <= expr("length - width + 2") - _min_shared_shingles(config)
    return ranked.filter(in_prefix & col("n").isNotNull()).drop("n", "rank")


def _build_probes(
    texts: DataFrame,
    widths: list[int],
    bloom_filter: BloomFilter,
    config: OverlapConfig,
) -> DataFrame:
    """Return one row per occurrence of a ``shingle`` that passes the Bloom filter.

    ``place`` is its word position, and ``nearby`` holds the context words from ``nearby_start``.
    """

    def probe_shingles(chunk: Texts, batch: pa.RecordBatch) -> Iterator[ColumnData]:
        words = chunk.lower().words(ALPHANUMERIC)
        for width, row_idx, starts, shingles in _iter_filtered_shingles(
            words, widths, bloom_filter
        ):
            margin = config.window - width if width == config.shingle else 0
            context_starts = np.maximum(starts - margin, words.bounds[row_idx])
            sizes = (
                np.minimum(starts + width + margin, words.bounds[row_idx + 1])
                - context_starts
            )
            context_words = words.spelled(arrays.concat_ranges(context_starts, sizes))
            yield take_columns(batch, DOC_KEY, row_idx) | {
                "n_words": words.counts()[row_idx],
                "shingle": shingles,
                "place": starts - words.bounds[row_idx],
                "nearby_start": context_starts - words.bounds[row_idx],
                "nearby": to_list_array(context_words, arrays.sizes_to_offsets(sizes)),
            }

    schema = (
        "doc long, variant long, n_words int, shingle long, place int, "
        "nearby_start int, nearby array<binary>"
    )
    return flat_map_texts(texts, probe_shingles, schema)


def _verify_candidates(candidates: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep candidates that fit in the document at ``start`` and meet the containment threshold."""
    start = col("place") - col("offset")
    width = col("width")
    is_long_enough = col("n_words") >= col("length")
    in_bounds = start.between(col("nearby_start"), col("n_words") - col("length"))
    words = split("phrase", " ").cast("array<binary>")

    def shingle_matches_at(position: Column) -> Column:
        doc_shingle = F.slice("nearby", start - col("nearby_start") + position, width)
        return doc_shingle == F.slice(words, position, width)

    n_shared = F.size(
        F.filter(expr("sequence(1, length - width + 1)"), shingle_matches_at)
    )
    is_contained = when(
        is_long_enough & in_bounds, n_shared >= _min_shared_shingles(config)
    )
    return candidates.filter(is_contained).select(
        *DOC_KEY, start.alias("start"), "length", "phrase"
    )


def find_window_occurrences(
    docs: DataFrame, windows: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the ``DOC_KEY``, ``start``, ``length`` and ``phrase`` of each occurrence of a window.

    The corpus is scanned twice and never shuffled. The benchmark may be of any size, because only
    Bloom filters of bounded size are broadcast.
    """
    texts = to_keyed_texts(docs)
    shingles, metrics = materialize_with_metrics(
        _explode_window_shingles(windows, config),
        n=count("*"),
        widths=collect_set("width"),
    )
    widths = sorted(metrics["widths"])
    counts = _count_corpus_shingles(
        texts, widths, BloomFilter.of(shingles.select("shingle"), metrics["n"])
    )
    prefixes, n_prefixes = materialize_with_count(
        _select_prefix_shingles(shingles, counts, config)
    )
    probes = _build_probes(
        texts, widths, BloomFilter.of(prefixes.select("shingle"), n_prefixes), config
    )
    matches = store(
        _verify_candidates(skew_join(probes, prefixes, "shingle"), config).distinct()
    )
    release(shingles, prefixes)
    return matches


def _count_words(texts: Texts) -> ColumnData:
    return {"n_words": texts.words(ALPHANUMERIC).counts()}


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``hit_words`` and matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. ``hit_words`` holds the sorted,
    zero-based positions of the words covered by a matched window. Both lists are empty for a clean
    document.

    Null text in either table is treated as empty. Duplicate items count once. An item with a null
    id contributes to ``hit_words`` but not to ``item_ids``. Every row of ``docs`` appears in the
    output, regardless of its id. Even a very long text is loaded in full by one task, which needs
    tens of times the text's size in memory.
    """
    windows = store(extract_benchmark_windows(benchmark, config))
    matches = find_window_occurrences(docs, windows, config)
    positions = flatten(collect_set(expr("sequence(start, start + length - 1)")))
    hits = matches.groupBy(*DOC_KEY).agg(array_distinct(positions).alias("hit_words"))
    item_matches = skew_join(
        matches.select(*DOC_KEY, "phrase").distinct(), windows, "phrase"
    )
    items = item_matches.groupBy(*DOC_KEY).agg(collect_set("item_id").alias("item_ids"))
    word_counts = docs.select(
        doc_id(),
        *doc_key_columns(),
        apply_text_udf(_count_words, "n_words long", "text")
    )
    array_cols = [
        sort_array(coalesce(name, array())).alias(name)
        for name in ("hit_words", "item_ids")
    ]
    return skew_join(word_counts, hits.join(items, DOC_KEY), DOC_KEY, "left").select(
        "doc_id", "n_words", *array_cols
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which :func:`find_contamination` has no hits."""
    matches = find_window_occurrences(
        docs, extract_benchmark_windows(benchmark, config), config
    )
    contaminated = store(matches.select(*DOC_KEY).distinct())
    return skew_join(to_keyed_rows(docs), contaminated, DOC_KEY, "anti").select("row.*")
