"""Exact substring deduplication using merged Burrows-Wheeler transforms (BWTs).

Candidate pieces are partitioned by anchor, so equal strings are always colocated and each task
needs only a bounded part of the corpus. Each task splits its pieces into shards, computes a BWT
per shard and merges the results. An interval of the merged order whose suffixes share
``min_bytes`` bytes is a repeated string. Matching compares actual bytes, not window hashes.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct

from lodesift.llm import arrays, bwt, shared_text
from lodesift.llm.batches import ColumnData, flat_map_groups, apply_text_udf
from lodesift.llm.corpus import (
    DOC_KEY,
    doc_id,
    doc_key_columns,
    store,
    materialize_with_count,
    text_bytes,
)
from lodesift.llm.shared_text import PIECE_KEY, SPANS_TYPE, Spans, WindowSpec
from lodesift.llm.texts import Texts
from lodesift.scale.joins import skew_join
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import release

_SHARDS_PER_MERGE = 4
_PIECES_PER_MERGE = 256


def _split_oversized_groups(
    pieces: DataFrame, window_spec: WindowSpec, group_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Re-split pieces until each anchor has at most ``group_size`` distinct ones.

    Returns the pieces and the scratch tables that back them.

    A passage that many documents share in different contexts skews its anchors. Their pieces are
    re-split with longer n-grams, up to the full window, where all pieces of an anchor are equal.
    """
    completed, scratch_tables = [], [pieces]
    while window_spec.gram < window_spec.width:
        anchor_counts = pieces.groupBy("anchor").agg(
            count_distinct("digest").alias("n")
        )
        hot_anchors, n_hot = materialize_with_count(
            anchor_counts.filter(col("n") > group_size).select("anchor")
        )
        scratch_tables.append(hot_anchors)
        if not n_hot:
            break
        completed.append(skew_join(pieces, hot_anchors, "anchor", "anti"))
        window_spec = window_spec._replace(
            gram=window_spec.width - (window_spec.width - window_spec.gram) // 5
        )
        pieces = skew_join(pieces, hot_anchors, "anchor", "semi")
        pieces = store(shared_text.resplit_pieces(pieces, window_spec))
        scratch_tables.append(pieces)
    return reduce(DataFrame.unionByName, completed, pieces), scratch_tables


def find_repeated_ranges(
    texts: pa.Array, copy_counts: np.ndarray, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each repeated byte range.

    ``copy_counts`` gives the number of times each text occurs.
    """
    stride = max(size for size in range(1, 9) if min_bytes % size == 0)
    depth = min_bytes // stride
    n_shards = min(_SHARDS_PER_MERGE, len(texts))
    shard_indices = [
        np.arange(shard, len(texts), n_shards) for shard in range(n_shards)
    ]
    shards = [
        bwt.compute_bwt(Texts.of(texts.take(indices)), stride)
        for indices in shard_indices
    ]
    interleave, lcp = bwt.merge(shards, depth)
    text_idx = np.concatenate(
        [indices[s.text] for indices, s in zip(shard_indices, shards)]
    )[interleave]
    offset = np.concatenate([shard.offset for shard in shards])[interleave]
    intervals = np.append(np.flatnonzero(lcp < depth), len(lcp))
    is_repeated = np.repeat(
        arrays.segment_sums(copy_counts[text_idx], intervals) > 1, np.diff(intervals)
    )
    is_repeated &= offset + min_bytes <= np.diff(Texts.of(texts).bounds)[text_idx]
    starts = offset[is_repeated]
    return arrays.merge_spans(text_idx[is_repeated], starts, starts + min_bytes)


def _find_repeated_spans(
    texts: DataFrame, min_bytes: int, group_size: int
) -> DataFrame:
    """Return the ``spans`` covered by repeated strings for each ``DOC_KEY``. Spans may overlap."""

    def find_batch_repeats(batch: pa.RecordBatch) -> ColumnData:
        piece_idx, start, end = find_repeated_ranges(
            batch["text"], batch["copies"].to_numpy(), min_bytes
        )
        return {name: batch[name].take(piece_idx) for name in PIECE_KEY} | {
            "first": start,
            "last": end - 1,
        }

    window_spec = WindowSpec(
        shared_text.as_bytes, min_bytes, gram=max(1, 2 * min_bytes // 5)
    )
    pieces = store(shared_text.find_shared_pieces(texts, window_spec))
    pieces, scratch_tables = _split_oversized_groups(pieces, window_spec, group_size)
    distinct_pieces = pieces.groupBy(*PIECE_KEY, "text").agg(count("*").alias("copies"))
    schema = "anchor long, digest long, first int, last int"
    repeats = flat_map_groups(
        repartition_by_keys(distinct_pieces, "anchor"),
        "anchor",
        find_batch_repeats,
        schema,
        _PIECES_PER_MERGE,
    )
    spans = store(
        shared_text.collect_spans_by_document(
            skew_join(pieces.drop("text"), repeats, PIECE_KEY)
        )
    )
    release(*scratch_tables)
    return spans


def _cut_bytes(texts: Texts, found: pa.Array) -> ColumnData:
    spans = Spans.merged(found)
    text_starts = texts.bounds[spans.row]
    deduped = shared_text.remove_byte_ranges(
        texts, text_starts + spans.start, text_starts + spans.end, spans.bounds
    )
    return {
        "n_bytes": np.diff(texts.bounds),
        "n_removed": spans.sizes(),
        "spans": spans.to_arrow(),
        "kept": deduped.to_arrow(),
    }


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 200, group_size: int = 2048
) -> DataFrame:
    """Remove every repeated substring of at least ``min_bytes`` bytes.

    Returns each row's ``doc_id``, ``n_bytes``, ``n_removed``, removed ``spans`` and ``kept`` bytes.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position, including an overlapping one in the same text. All occurrences are removed. Substrings
    never cross document boundaries. ``spans`` are the maximal removed ranges, as half-open
    intervals. ``kept`` is binary because a range may end inside a multi-byte character.
    ``group_size`` bounds the memory used by a merge and does not affect the result.

    Null text is treated as empty. Ids do not affect matching and may be null. A duplicate row
    counts as a second occurrence of its text, and both rows appear in the output. Even a very long
    text is loaded in full by one task, which needs tens of times the text's size in memory.
    """
    texts = docs.select(doc_id(), *doc_key_columns(), text_bytes())
    spans = _find_repeated_spans(texts.drop("doc_id"), min_bytes, group_size)
    schema = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    texts_with_spans = skew_join(texts, spans, DOC_KEY, "left")
    return texts_with_spans.select(
        "doc_id", apply_text_udf(_cut_bytes, schema, "text", "spans")
    )
