"""Extract the parts of a corpus that may contain a repeated window as small, self-contained pieces.

A window's anchor is the minimum hash of the shorter n-grams inside it (winnowing, Schleimer et al.
2003). Identical windows have identical anchors, so a window whose anchor occurs only once is unique
and need not be indexed. Consecutive windows with the same anchor form a piece. Duplicated text
splits into the same pieces wherever it occurs, so an index stores each piece once, with its
occurrence count. This module only generates candidates: it confirms no repeats and misses none.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, collect_set, expr, lit, xxhash64

from lodesift.llm import arrays
from lodesift.llm.batches import (
    ColumnData,
    flat_map_texts,
    from_list_array,
    take_columns,
    to_list_array,
)
from lodesift.llm.corpus import DOC_KEY
from lodesift.llm.texts import Texts, WordSpans
from lodesift.scale.joins import skew_join

PIECE_KEY = ["anchor", "digest"]
SPANS_TYPE = "array<struct<start: long, end: long>>"

_BLOCK_SIZE = 1 << 15
_ANCHORS_PER_SPLIT = 8
_POSITION_MASK = np.uint64((1 << 24) - 1)


class SymbolSequences(NamedTuple):
    """Texts as a ragged array of symbols, with a function that maps symbol ranges back to text."""

    values: np.ndarray
    bounds: np.ndarray
    spell: Callable[[np.ndarray, np.ndarray], Texts]


def as_bytes(texts: Texts) -> SymbolSequences:
    """Convert texts to sequences with one symbol per byte."""
    return SymbolSequences(texts.octets(), texts.bounds, texts.slices)


def as_words(texts: Texts) -> SymbolSequences:
    """Convert texts to sequences with one symbol per whitespace-delimited word."""
    words = texts.words()

    def slice_words(starts: np.ndarray, ends: np.ndarray) -> Texts:
        return texts.slices(words.starts[starts], words.ends[ends - 1])

    return SymbolSequences(words.hashes(), words.bounds, slice_words)


class WindowSpec(NamedTuple):
    """Sliding windows of ``width`` symbols, anchored by n-grams of ``gram`` symbols."""

    read: Callable[[Texts], SymbolSequences]
    width: int
    gram: int
    stretch: int = 0
    """If nonzero, merge adjacent pieces and keep splits at least this far from the merged ends."""


class _AnchorRuns(NamedTuple):
    """Runs of windows that share an anchor, with the anchor's occurrence count in each run."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    n_places: np.ndarray


def _find_anchor_changes(
    values: np.ndarray, spec: WindowSpec
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window starts where the minimum n-gram changes position, and its hash at each."""
    n_grams = spec.width - spec.gram + 1
    block_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for offset in range(0, len(values) - spec.width + 1, _BLOCK_SIZE):
        block = values[offset : offset + _BLOCK_SIZE + spec.width - 1].astype(np.uint64)
        hashes = arrays.window_hashes(block, spec.gram) * arrays.GOLDEN_RATIO
        minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while span < n_grams:
            step = min(span, n_grams - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span = span + step
        changes = np.flatnonzero(arrays.is_run_start(minima))
        positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
        block_results.append((offset + changes, offset + positions, hashes[positions]))
    changes, positions, anchors = map(np.concatenate, zip(*block_results))
    is_change = arrays.is_run_start(positions)
    return changes[is_change], anchors[is_change]


def _find_anchor_runs(symbols: SymbolSequences, spec: WindowSpec) -> _AnchorRuns:
    """Find each text's runs. They depend only on that text and stay short even if it's periodic."""
    changes, anchors = _find_anchor_changes(symbols.values, spec)
    text_starts = symbols.bounds[:-1]
    limits = symbols.bounds[1:] - spec.width + 1
    starts = arrays.distinct(
        np.concatenate([changes, text_starts[text_starts < limits]])
    )
    row_ids = np.searchsorted(text_starts, starts, "right") - 1
    ends = np.minimum(np.append(starts, len(symbols.values))[1:], limits[row_ids])
    row_ids, starts, ends = (
        column[starts < ends] for column in (row_ids, starts, ends)
    )
    anchor = anchors[np.searchsorted(changes, starts, "right") - 1]
    anchor_offsets = arrays.run_offsets(row_ids, anchor)
    bucket = (
        starts - np.repeat(starts[anchor_offsets[:-1]], np.diff(anchor_offsets))
    ) // spec.width
    offsets = arrays.run_offsets(row_ids, anchor, bucket)
    first, last = offsets[:-1], offsets[1:] - 1
    return _AnchorRuns(
        row_ids[first], starts[first], ends[last], anchor[first], np.diff(offsets)
    )


def _merge_adjacent_runs(runs: _AnchorRuns, margin: int) -> _AnchorRuns:
    """Merge adjacent runs, splitting long results at content-defined anchors.

    Consecutive runs with the same anchor (periodic text) stay separate, because they are identical
    wherever that text occurs and so are indexed only once.
    """
    is_start = arrays.is_run_start(runs.row) | (runs.start != np.roll(runs.end, 1))
    is_start |= ~arrays.is_run_start(runs.anchor)
    group_ids = np.cumsum(is_start) - 1
    group_start = runs.start[is_start][group_ids]
    group_end = runs.end[np.roll(is_start, -1)][group_ids]
    is_interior = np.minimum(runs.start - group_start, group_end - runs.start) >= margin
    is_start |= is_interior & (arrays.mix64(runs.anchor) % _ANCHORS_PER_SPLIT == 0)
    offset_from_split = runs.start - runs.start[is_start][np.cumsum(is_start) - 1]
    is_start |= arrays.is_run_start(offset_from_split // (3 * margin))
    return _AnchorRuns(*(column[is_start] for column in runs))._replace(
        end=runs.end[np.roll(is_start, -1)]
    )


def _split_into_pieces(texts: DataFrame, spec: WindowSpec) -> DataFrame:
    """Split texts at document offset ``start`` into pieces, skipping runs starting at ``lone``."""

    def split_batch(text_batch: Texts, batch: pa.RecordBatch) -> Iterator[ColumnData]:
        symbols = spec.read(text_batch)
        runs = _find_anchor_runs(symbols, spec)
        unique_positions, unique_offsets = from_list_array(batch["lone"])
        unique_starts = (
            unique_positions.to_numpy()
            + symbols.bounds[arrays.segment_ids(unique_offsets)]
        )
        unique_run_ids = np.searchsorted(runs.start, unique_starts)
        shared_runs = _AnchorRuns(
            *(np.delete(column, unique_run_ids) for column in runs)
        )
        row_ids, start, end, anchor, _ = (
            _merge_adjacent_runs(shared_runs, spec.stretch)
            if spec.stretch
            else shared_runs
        )
        doc_positions = (
            start - symbols.bounds[row_ids] + batch["start"].to_numpy()[row_ids]
        )
        chunk_size = max(1, 8 * _BLOCK_SIZE // spec.width)
        for chunk in (
            slice(i, i + chunk_size) for i in range(0, len(row_ids), chunk_size)
        ):
            yield take_columns(batch, DOC_KEY, row_ids[chunk]) | {
                "start": doc_positions[chunk],
                "anchor": anchor[chunk],
                "text": symbols.spell(
                    start[chunk], end[chunk] + spec.width - 1
                ).to_arrow(),
            }

    schema = "doc long, variant long, start long, anchor long, text binary"
    return flat_map_texts(texts, split_batch, schema).withColumn(
        "digest", xxhash64("text")
    )


def find_shared_pieces(texts: DataFrame, spec: WindowSpec) -> DataFrame:
    """Return the pieces whose anchor occurs more than once.

    The result has the columns ``DOC_KEY``, ``start``, ``PIECE_KEY`` and ``text``. Anchors are
    counted map-side first, and only those that occur once are joined back to their document, so no
    anchor is ever a hot key.
    """

    def extract_anchors(
        text_batch: Texts, batch: pa.RecordBatch
    ) -> Iterator[ColumnData]:
        symbols = spec.read(text_batch)
        runs = _find_anchor_runs(symbols, spec)
        yield take_columns(batch, DOC_KEY, runs.row) | {
            "start": runs.start - symbols.bounds[runs.row],
            "anchor": runs.anchor,
            "n_places": runs.n_places,
        }

    schema = "doc long, variant long, start int, anchor long, n_places int"
    unique_starts = (
        flat_map_texts(texts, extract_anchors, schema)
        .groupBy("anchor")
        .agg(
            F.sum("n_places").alias("n"),
            *[F.min(name).alias(name) for name in (*DOC_KEY, "start")]
        )
        .filter("n = 1")
        .repartition(*DOC_KEY)
        .groupBy(*DOC_KEY)
        .agg(collect_list("start").alias("lone"))
    )
    return _split_into_pieces(
        skew_join(texts, unique_starts, DOC_KEY, "left").withColumn("start", lit(0)),
        spec,
    )


def resplit_pieces(pieces: DataFrame, spec: WindowSpec) -> DataFrame:
    """Split the same windows into new pieces using a different, usually longer, n-gram."""
    null_starts = lit(None).cast("array<int>").alias("lone")
    return _split_into_pieces(
        pieces.select(*DOC_KEY, "start", "text", null_starts), spec
    )


def collect_spans_by_document(matches: DataFrame) -> DataFrame:
    """Collect ``spans`` per ``DOC_KEY`` from ``first``..``last`` ranges in pieces at ``start``."""
    span = expr("named_struct('start', start + first, 'end', start + last + 1)")
    return matches.groupBy(*DOC_KEY).agg(collect_set(span).alias("spans"))


class Spans(NamedTuple):
    """Sorted, disjoint symbol spans, with positions relative to the text at index ``row``."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @classmethod
    def covering(
        cls, row: np.ndarray, start: np.ndarray, end: np.ndarray, n_rows: int
    ) -> "Spans":
        """Merge the given spans into maximal disjoint spans."""
        row, start, end = arrays.merge_spans(row, start, end)
        return cls(row, start, end, np.searchsorted(row, np.arange(n_rows + 1)))

    @classmethod
    def merged(cls, span_lists: pa.Array) -> "Spans":
        """Merge a ``SPANS_TYPE`` column into maximal disjoint spans."""
        spans, offsets = from_list_array(span_lists)
        starts, ends = (field.to_numpy() for field in spans.flatten())
        return cls.covering(arrays.segment_ids(offsets), starts, ends, len(span_lists))

    def sizes(self) -> np.ndarray:
        """Return the number of symbols covered in each text."""
        return arrays.segment_sums(self.end - self.start, self.bounds)

    def to_arrow(self) -> pa.Array:
        spans = pa.StructArray.from_arrays([self.start, self.end], ["start", "end"])
        return to_list_array(spans, self.bounds)


def remove_byte_ranges(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> Texts:
    """Remove sorted, disjoint byte ranges from the texts. ``offsets`` groups the ranges by text."""
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(texts.data)])
    data = b"".join(texts.data[start:end] for start, end in retained_ranges)
    return Texts(data, texts.bounds - arrays.sizes_to_offsets(ends - starts)[offsets])


def remove_word_spans(words: WordSpans, spans: Spans) -> Texts:
    """Remove spans of words from the texts, including the whitespace after each span."""
    texts = words.texts
    word_offsets = words.bounds[spans.row]
    next_word_starts = np.append(words.starts, len(texts.data))[
        word_offsets + spans.end
    ]
    ends = np.minimum(next_word_starts, texts.bounds[spans.row + 1])
    return remove_byte_ranges(
        texts, words.starts[word_offsets + spans.start], ends, spans.bounds
    )
