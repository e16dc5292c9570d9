"""Remove passages that occur in an earlier document, using a prefix-partitioned suffix tree.

An internal node of the corpus's word-level suffix tree represents a right-maximal repeated
passage. It is a maximal repeat if the words preceding its suffixes also differ. For each suffix,
the words down to its deepest node with an earlier document in its subtree are removed.

The full tree is never materialized (see :mod:`suffix_tree`), and two prefilters prune suffixes that
cannot start a maximal repeat of ``min_words``. The first keeps candidate duplicate spans (see
:mod:`shared_text`); the second keeps the positions in them where left contexts may differ. Neither
removes any words: removal requires a node, and therefore an exact word comparison. Repeats longer
than about 300 words and periodic text are split, so they may yield several overlapping nodes.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    expr,
    length,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from lodesift.llm import arrays, shared_text
from lodesift.llm.batches import (
    ColumnData,
    iter_chunk_slices,
    flat_map_texts,
    from_list_array,
    apply_text_udf,
    take_columns,
)
from lodesift.llm.corpus import DOC_KEY, to_keyed_rows, to_keyed_texts, store
from lodesift.llm.shared_text import PIECE_KEY, SPANS_TYPE, Spans, WindowSpec
from lodesift.llm.suffix_tree import SUFFIX_SCHEMA, find_deep_nodes
from lodesift.llm.texts import Texts
from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import scratch_scope

MIN_WORDS = 50
GROUP_SIZE = 1 << 14

_SEGMENT_LENGTH = 128
_BYTES_PER_BATCH = 1 << 22


def _find_repeat_starts(pieces: DataFrame, min_words: int) -> DataFrame:
    """Return ``firsts`` for each ``piece``: the word offsets where a maximal repeat may start.

    An offset qualifies if the windows with its hash occur in at least two documents and are not
    all preceded by the same word.
    """

    def explode_windows(texts: Texts, batch: pa.RecordBatch) -> Iterator[ColumnData]:
        words = texts.words()
        hashes, (starts, bounds) = words.hashes(), arrays.window_starts(
            words.bounds, min_words
        )
        piece_idx = arrays.segment_ids(bounds)
        yield take_columns(batch, ["piece", "doc", "last_doc"], piece_idx) | {
            "first": starts - words.bounds[piece_idx],
            "window": arrays.window_hashes(hashes, min_words)[starts],
            "before": hashes[starts - 1],
        }

    schema = "piece long, first int, doc long, last_doc long, window long, before long"
    windows = flat_map_texts(pieces.drop(*PIECE_KEY), explode_windows, schema)
    condition = (
        "min(doc) < max(last_doc) AND (min(first) = 0 OR min(before) < max(before))"
    )
    candidates = (
        windows.groupBy("window").agg(expr(condition).alias("meets")).filter("meets")
    )
    repeat_starts = skew_join(
        windows, store(candidates.drop("meets")), "window", "semi"
    )
    return repeat_starts.groupBy("piece").agg(collect_list("first").alias("firsts"))


def _build_suffixes(pieces: DataFrame) -> DataFrame:
    """Return a ``SUFFIX_SCHEMA`` row for the suffix at each offset in a piece's ``firsts``."""

    def explode_suffixes(_texts: Texts, batch: pa.RecordBatch) -> Iterator[ColumnData]:
        normalized = [
            b" ".join([*text.split(), b""]) for text in batch["text"].to_pylist()
        ]
        texts = Texts.of(pa.array(normalized, pa.binary()))
        words, (firsts, bounds) = texts.words(), from_list_array(batch["firsts"])
        piece_idx = arrays.segment_ids(bounds)
        first = firsts.to_numpy()
        starts = words.starts[words.bounds[piece_idx] + first]
        ends = texts.bounds[piece_idx + 1]
        is_duplicate = (first == 0) & (
            batch["doc"].to_numpy() < batch["last_doc"].to_numpy()
        )[piece_idx]
        for chunk in iter_chunk_slices(ends - starts, _BYTES_PER_BATCH):
            spans = zip(starts[chunk].tolist(), ends[chunk].tolist())
            yield take_columns(batch, ["piece", "doc"], piece_idx[chunk]) | {
                "first": first[chunk],
                "is_twice": is_duplicate[chunk],
                "text": [texts.data[start:end] for start, end in spans],
            }

    return flat_map_texts(pieces, explode_suffixes, SUFFIX_SCHEMA)


def _select_outermost_nodes(nodes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Aggregate nodes to one row per ``PIECE_KEY``, avoiding a many-to-many join with its copies.

    ``older`` lists the nodes to remove from the piece's ``first_doc``: those that occur in an
    earlier document and are not contained in another such node. ``whole`` is a single node covering
    the entire piece, to remove from every later copy.
    """
    piece_keys = pieces.selectExpr("piece", *PIECE_KEY, "doc AS first_doc")
    is_older = col("earliest") < col("first_doc")
    end = col("first") + col("depth")
    window = Window.partitionBy("piece", is_older).orderBy(
        "first", desc("depth"), "earliest"
    )
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    node = struct("depth", "first", "earliest")
    return (
        nodes.join(piece_keys, "piece")
        .withColumn("reached", prev_max_end)
        .filter(end > zeroifnull("reached"))
        .groupBy(*piece_keys.columns)
        .agg(
            collect_list(when(is_older, node)).alias("older"),
            array(F.max(node)).alias("whole"),
        )
    )


def find_duplicate_passage_nodes(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return one row per occurrence of a suffix tree node that duplicates an earlier document.

    The document identified by ``DOC_KEY`` contains the node's ``n_words`` words at word offset
    ``start``. ``source`` is the earliest document in the node's subtree. Occurrences may overlap.
    """
    window_spec = WindowSpec(
        shared_text.as_words, min_words, max(1, min_words // 2), _SEGMENT_LENGTH
    )
    pieces = store(shared_text.find_shared_pieces(to_keyed_texts(docs), window_spec))
    distinct_pieces = store(
        pieces.groupBy(*PIECE_KEY, "text")
        .agg(F.min("doc").alias("doc"), F.max("doc").alias("last_doc"))
        .withColumn("piece", monotonically_increasing_id())
    )
    suffixes = _build_suffixes(
        distinct_pieces.join(_find_repeat_starts(distinct_pieces, min_words), "piece")
    )
    nodes = store(find_deep_nodes(suffixes, min_words, group_size))
    joined = skew_join(
        pieces.drop("text"), _select_outermost_nodes(nodes, distinct_pieces), PIECE_KEY
    )
    duplicates = joined.selectExpr(
        *DOC_KEY, "start", "inline(IF(doc = first_doc, older, whole))"
    )
    return duplicates.selectExpr(
        *DOC_KEY, "start + first AS start", "depth n_words", "earliest source"
    )


def _find_duplicate_spans(
    docs: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    """Return the ``spans`` per ``DOC_KEY`` that also occur in a document with a smaller id.

    Spans may overlap.
    """
    with scratch_scope() as retain:
        passages = find_duplicate_passage_nodes(docs, min_words, group_size)
        spans = passages.selectExpr("*", "0 AS first", "n_words - 1 AS last")
        return retain(store(shared_text.collect_spans_by_document(spans)))


def _cut_words(texts: Texts, found: pa.Array) -> ColumnData:
    spans, words = Spans.merged(found), texts.words()
    return {
        "n_words": words.counts(),
        "n_removed": spans.sizes(),
        "spans": spans.to_arrow(),
        "kept": shared_text.remove_word_spans(words, spans).to_arrow(),
    }


def _join_duplicate_spans(
    docs: DataFrame, min_words: int, group_size: int
) -> DataFrame:
    return skew_join(
        to_keyed_rows(docs),
        _find_duplicate_spans(docs, min_words, group_size),
        DOC_KEY,
        "left",
    )


def _apply_span_removal(docs_with_spans: DataFrame) -> DataFrame:
    schema = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept binary"
    deduped = docs_with_spans.select(
        "row", apply_text_udf(_cut_words, schema, "row.text", "spans")
    )
    return deduped.withColumn("kept", col("kept").cast("string"))


def find_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``n_removed``, ``spans`` and ``kept`` text.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in a document
    with a smaller id. Words are split on ASCII whitespace and are case-sensitive. ``spans`` are the
    maximal half-open ranges of removed words; whitespace following a span is removed with it.
    ``group_size`` limits the number of suffixes per subtree and does not affect the result.

    Null text is treated as empty, and null ids sort last. Rows with the same id are not
    deduplicated against each other, and each produces an output row. Even a very long text is
    processed by a single task, which needs tens of times the text's size in memory.
    """
    deduped = _apply_span_removal(
        _join_duplicate_spans(docs.select("doc_id", "text"), min_words, group_size)
    )
    return deduped.select("row.doc_id", "n_words", "n_removed", "spans", "kept")


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, group_size: int = GROUP_SIZE
) -> DataFrame:
    """Remove the passages found by :func:`find_repeated_passages` from ``docs``.

    Rows whose words are all removed are dropped. Rows with nothing to remove are unchanged, even if
    their text is null. For all other rows, ``n_chars`` is recomputed if the column exists.
    """
    docs_with_spans = _join_duplicate_spans(docs, min_words, group_size)
    # Send only rows with spans to Python. Rebalance so those tasks don't also hold join buffers.
    affected = docs_with_spans.filter("spans IS NOT NULL").hint("rebalance")
    deduped = _apply_span_removal(affected).filter("n_removed < n_words")
    updated_row = col("row").withField("text", col("kept"))
    if "n_chars" in docs.columns:
        n_chars = length("kept").cast(docs.schema["n_chars"].dataType)
        updated_row = updated_row.withField("n_chars", n_chars)
    unaffected = docs_with_spans.filter("spans IS NULL").select("row")
    return unaffected.union(deduped.select(updated_row)).select("row.*")
