"""Detect periodic runs (tandem repeats) of words and collapse each to a single period.

In a run of period ``q``, at least ``q`` consecutive words equal the words ``q`` positions later.
Each text is therefore split into blocks of at most half that many words, at doubling scales, so
that every run has a block that recurs one period later. Convolution finds each block's occurrences
in the window that follows it. Each match is a seed, which is extended in both directions while the
words at that distance remain equal. Words are compared exactly, never by hash.

Texts are processed independently, so no shuffle is needed. The worst-case time for a text of ``n``
words is proportional to ``n log² n``, however repetitive it is.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, lit, when

from lodesift.llm import arrays, convolution
from lodesift.llm.batches import ColumnData, apply_text_udf, to_list_array
from lodesift.llm.shared_text import Spans, remove_word_spans
from lodesift.llm.texts import Texts, WordSpans

MIN_LENGTH = 12
RUN_TYPE = "struct<start: long, length: long, period: long>"

_CELLS_PER_CALL = 1 << 16


class _SearchScale(NamedTuple):
    """A search for blocks of ``width`` words in the ``window`` words at offset ``nearest``."""

    width: int
    window: int
    nearest: int

    @property
    def farthest(self) -> int:
        return self.nearest + self.window - self.width


class _Matches(NamedTuple):
    """Word ranges ``[start, end)`` that recur ``distance`` words later in the same text."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    distance: np.ndarray


def _iter_scales(n_words: int, min_length: int) -> Iterator[_SearchScale]:
    """Yield scales whose distances cover every possible period in a text of ``n_words``."""
    nearest, window = 1, 1 << min_length.bit_length()
    while max(2 * nearest, min_length) <= n_words:
        min_match_length = max(nearest, (min_length + 1) // 2)
        scale = _SearchScale(
            min((min_match_length + 1) // 2, window // 2), window, nearest
        )
        yield scale
        nearest = scale.farthest + 1
        window = min(2 * window, convolution.MAX_NTT_SIZE)


def _encode_words_with_gaps(words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's id in its text's vocabulary and the distance to its next occurrence."""
    codes = words.codes()
    row = arrays.segment_ids(words.bounds)
    order = arrays.stable_argsort(codes)
    group_bounds = arrays.run_offsets(codes[order], row[order])
    symbols = np.empty_like(order)
    gaps = np.empty_like(order)
    is_first = np.zeros(len(order), bool)
    first_idx = order[group_bounds[:-1]]
    is_first[first_idx] = True
    n_seen = arrays.sizes_to_offsets(is_first)
    symbols[order] = np.repeat(
        n_seen[first_idx] - n_seen[words.bounds[row[first_idx]]], np.diff(group_bounds)
    )
    gaps[order[:-1]] = np.diff(order)
    gaps[order[group_bounds[1:] - 1]] = np.iinfo(gaps.dtype).max
    return symbols, gaps


def _find_seeds(
    symbols: np.ndarray, gaps: np.ndarray, bounds: np.ndarray, scale: _SearchScale
) -> Iterator[_Matches]:
    """Yield block matches at one scale, merging adjacent blocks at equal distance into one seed.

    A block cannot match if one of its words does not recur within the scale's maximum distance, so
    such blocks are pruned before the convolution.
    """
    n_blocks = np.maximum(np.diff(bounds) - scale.nearest, 0) // scale.width
    rows = np.repeat(np.arange(len(n_blocks)), n_blocks)
    starts = bounds[rows] + scale.width * arrays.concat_ranges(
        np.zeros_like(n_blocks), n_blocks
    )
    edges = np.column_stack([starts, starts + scale.width]).ravel()
    candidates = np.flatnonzero(np.maximum.reduceat(gaps, edges)[::2] <= scale.farthest)
    offsets = np.arange(scale.window)[:, None]
    chunk_size = max(1, _CELLS_PER_CALL // scale.window)
    for chunk in (
        candidates[i : i + chunk_size] for i in range(0, len(candidates), chunk_size)
    ):
        blocks = symbols[starts[chunk] + offsets[: scale.width]]
        windows = symbols.take(starts[chunk] + scale.nearest + offsets, mode="clip")
        shift, block = convolution.match_blocks(blocks, windows).nonzero()
        row, start, distance = (
            rows[chunk[block]],
            starts[chunk[block]],
            scale.nearest + shift,
        )
        in_bounds = start + distance + scale.width <= bounds[row + 1]
        row, start, distance = (
            values[in_bounds] for values in (row, start - bounds[row], distance)
        )
        seed_bounds = arrays.run_offsets(
            distance, row, start - scale.width * np.arange(len(start))
        )
        first = seed_bounds[:-1]
        last = seed_bounds[1:] - 1
        yield _Matches(
            row[first], start[first], start[last] + scale.width, distance[first]
        )


def _build_substring_ranks(symbols: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Label substrings of length 1, 2, 4, ... by prefix doubling. Only equal ones share a rank."""
    ranks = [symbols.astype(np.int32)]
    while 2 * (width := 1 << len(ranks) - 1) <= max_length:
        rank_pairs = ranks[-1][:-width].astype(np.int64) << 32 | ranks[-1][width:]
        next_ranks, uniques = pd.factorize(rank_pairs)
        if len(uniques) == len(next_ranks):
            break
        ranks.append(next_ranks.astype(np.int32))
    return ranks


def _extend_seeds(seeds: _Matches, symbols: np.ndarray, bounds: np.ndarray) -> _Matches:
    """Extend each seed maximally by binary lifting, so long extensions cost no extra steps."""
    seed_rows, row_idx = np.unique(seeds.row, return_inverse=True)
    sizes = np.diff(bounds)[seed_rows]
    ranks = _build_substring_ranks(
        symbols[arrays.concat_ranges(bounds[seed_rows], sizes)], sizes.max(initial=0)
    )
    base = arrays.sizes_to_offsets(sizes)[row_idx]
    limit = sizes[row_idx] - seeds.distance

    def is_match(level: int, start: np.ndarray) -> np.ndarray:
        left, right = ranks[level].take(
            [base + start, base + start + seeds.distance], mode="clip"
        )
        return (left == right) & (start >= 0) & (start + (1 << level) <= limit)

    start, end = seeds.start, seeds.end
    for level in reversed(range(len(ranks))):
        step = 1 << level
        start, end = start - step * is_match(
            level, start - step
        ), end + step * is_match(level, end)
    return seeds._replace(start=start, end=end)


def _find_runs(words: WordSpans, min_length: int) -> tuple[np.ndarray, ...]:
    """Return the row, start, length and period of every run, sorted by row, start and period."""
    symbols, gaps = _encode_words_with_gaps(words)
    seeds = [_Matches(*np.empty((4, 0), np.int64))]
    for scale in _iter_scales(words.counts().max(initial=0), min_length):
        seeds += _find_seeds(symbols, gaps, words.bounds, scale)
    all_seeds = _Matches(*map(np.concatenate, zip(*seeds)))
    row, start, end, period = _extend_seeds(all_seeds, symbols, words.bounds)
    length = end + period - start
    runs = np.array([row, start, length, period])[
        :, length >= np.maximum(min_length, 2 * period)
    ]
    # Deduplicate, since a run also matches at multiples of its period. Sorting by length also sorts
    # by period: of two runs with the same start, the longer one has the longer period.
    runs = runs[:, np.lexsort(runs[::-1])]
    return tuple(runs[:, arrays.is_run_start(*runs[:3])])


def find_periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs``, ``n_dropped`` and ``collapsed`` text.

    Words are split on ASCII whitespace, case-sensitive and indexed from 0. A run is a span of at
    least ``min_length`` words that contains its smallest period at least twice and cannot be
    extended in either direction. ``runs`` holds ``RUN_TYPE`` structs sorted by start, then period;
    they may overlap or nest. A word is dropped, along with its trailing whitespace, if it falls
    after the first period of any run.

    Null text is treated as empty and has no runs. Even a very long text is searched by a single
    task, which needs a few hundred bytes per word. Every input row produces an output row
    regardless of its id, and other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("a run has at least two words")

    def collapse_runs(texts: Texts) -> ColumnData:
        words = texts.words()
        row, start, length, period = _find_runs(words, min_length)
        runs = pa.StructArray.from_arrays(
            [start, length, period], ["start", "length", "period"]
        )
        dropped = Spans.covering(row, start + period, start + length, texts.n_texts)
        return {
            "n_words": words.counts(),
            "runs": to_list_array(
                runs, np.searchsorted(row, np.arange(texts.n_texts + 1))
            ),
            "n_dropped": dropped.sizes(),
            "collapsed": remove_word_spans(words, dropped).to_arrow(),
        }

    schema = f"n_words long, runs array<{RUN_TYPE}>, n_dropped long, collapsed binary"
    result = docs.select("doc_id", apply_text_udf(collapse_runs, schema, "text"))
    return result.withColumn("collapsed", col("collapsed").cast("string"))


def longest_run(runs: Column | str) -> Column:
    """Return the longest of ``runs`` (the first on a tie), or null if there are none."""

    def pick_longer(longest: Column, run: Column) -> Column:
        return when(longest["length"] >= run["length"], longest).otherwise(run)

    return aggregate(runs, lit(None).cast(RUN_TYPE), pick_longer)
