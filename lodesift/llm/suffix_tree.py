"""Word-level suffix trees, partitioned by prefix into subtrees that fit in memory.

As in ERA (Mansour et al. 2011), a prefix is extended until few enough suffixes start with it. Each
subtree is then built independently from its sorted suffixes and their longest common prefix (LCP)
array. Suffixes are always stored and compared as literal text, with one space after each word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    expr,
    length,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    xxhash64,
)

from lodesift.llm import arrays
from lodesift.llm.batches import (
    ColumnData,
    flat_map_groups,
    flat_map_texts,
    take_columns,
)
from lodesift.llm.corpus import MAX_DOC_ID, store, materialize_with_count
from lodesift.llm.texts import Texts
from lodesift.scale.joins import skew_join
from lodesift.scale.partitions import repartition_by_keys

# A suffix starts at word ``first`` of a ``piece``. ``doc`` is the earliest document containing the
# piece, and ``is_twice`` adds a second leaf that represents the later documents.
SUFFIX_SCHEMA = "piece long, first int, doc long, is_twice boolean, text binary"

_SUFFIX_COLUMNS = ["piece", "first", "doc", "is_twice", "text"]
_BYTES_PER_SUFFIX = 1024
_SUFFIXES_PER_CALL = 1 << 12


def common_prefix_lengths(
    suffixes: Texts, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length, in words, of each suffix pair indexed by ``left`` and ``right``."""
    sizes = np.diff(suffixes.bounds)
    starts = suffixes.bounds
    chunks = suffixes.eight_bytes()
    lcp_bytes = np.minimum(sizes[left], sizes[right])
    n_chunks = (lcp_bytes + 7) // 8
    pair = np.repeat(np.arange(len(lcp_bytes)), n_chunks)
    offset = 8 * arrays.concat_ranges(np.zeros_like(n_chunks), n_chunks)
    diff_bits = (
        chunks[starts[left][pair] + offset] ^ chunks[starts[right][pair] + offset]
    )
    mismatches = np.flatnonzero(diff_bits)
    first = mismatches[arrays.is_run_start(pair[mismatches])]
    trailing_zeros = np.bitwise_count(~diff_bits[first] & diff_bits[first] - 1)
    lcp_bytes[pair[first]] = np.minimum(
        lcp_bytes[pair[first]], offset[first] + trailing_zeros // 8
    )
    spaces = np.flatnonzero(suffixes.octets() == ord(" "))
    return spaces.searchsorted(starts[left] + lcp_bytes) - spaces.searchsorted(
        starts[left]
    )


class Subtree(NamedTuple):
    """The internal nodes of a compacted trie of suffixes. The root is node 0."""

    parent: np.ndarray
    depth: np.ndarray
    """The length, in words, of the longest prefix common to all suffixes below each node."""
    earliest: np.ndarray
    """The minimum document id below each node."""
    above_leaf: np.ndarray
    """The parent node of each suffix's leaf."""

    @classmethod
    def of(
        cls, suffixes: pa.Array, doc_ids: np.ndarray, is_twice: np.ndarray
    ) -> Subtree:
        """Build the tree by adding leaves in sorted order, with the rightmost path on a stack."""
        order = pc.sort_indices(suffixes).to_numpy().astype(np.int64)
        order = np.repeat(order, 1 + is_twice[order])
        lcps = common_prefix_lengths(Texts.of(suffixes), order[:-1], order[1:])
        parent = [0]
        depth = [0]
        earliest = [MAX_DOC_ID]
        stack = [0]
        leaf_parent = [0] * len(doc_ids)

        def attach(doc_id: int, lcp: int) -> int:
            """Record ``doc_id`` on the top node and return it, pushing one if ``lcp`` is deeper."""
            if depth[stack[-1]] < lcp:
                stack.append(len(depth))
                parent.append(0)
                depth.append(lcp)
                earliest.append(doc_id)
            earliest[stack[-1]] = min(earliest[stack[-1]], doc_id)
            return stack[-1]

        for suffix, doc_id, lcp in zip(
            order.tolist(), doc_ids[order].tolist(), [*lcps.tolist(), 0]
        ):
            leaf_parent[suffix] = attach(doc_id, lcp)
            while depth[stack[-1]] > lcp:
                child = stack.pop()
                parent[child] = attach(earliest[child], lcp)
        return cls(*map(np.array, (parent, depth, earliest, leaf_parent)))

    def shared_with_earlier(self, doc_ids: np.ndarray) -> np.ndarray:
        """Return each suffix's deepest ancestor that has an earlier document, or else the root."""
        nodes = self.above_leaf.copy()
        active = np.arange(len(doc_ids))
        while len(active):
            current = nodes[active]
            active = active[(current > 0) & (self.earliest[current] == doc_ids[active])]
            nodes[active] = self.parent[nodes[active]]
        return nodes


def _compare_with_pivots(suffixes: DataFrame) -> DataFrame:
    """Add each suffix's LCP length with its ``pivot`` as ``depth``, and its next ``prefix``.

    The new prefix is the common prefix plus one word, or null if the suffix has no more words.
    """

    def compute_pivot_lcps(_texts: Texts, rows: pa.RecordBatch) -> Iterator[ColumnData]:
        combined = Texts.of(pa.concat_arrays([rows["text"], rows["pivot"]]))
        indices = np.arange(len(rows))
        passthrough = {
            name: rows[name] for name in (*_SUFFIX_COLUMNS, "serial", "earliest")
        }
        yield passthrough | {
            "depth": common_prefix_lengths(combined, indices, indices + len(rows))
        }

    schema = f"{SUFFIX_SCHEMA}, serial long, earliest long, depth int"
    return _with_prefix(
        flat_map_texts(suffixes, compute_pivot_lcps, schema), "depth + 1"
    )


def _with_prefix(suffixes: DataFrame, n_words: str) -> DataFrame:
    """Add ``prefix`` (the first ``n_words`` words, or null if there are fewer) and ``n_bytes``."""
    prefix = expr(f"binary(substring_index(string(text), ' ', {n_words}))")
    n_bytes = length("text").alias("n_bytes")
    return suffixes.select("*", nullif(prefix, col("text")).alias("prefix"), n_bytes)


def partition_by_prefix(
    suffixes: DataFrame, group_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Group ``SUFFIX_SCHEMA`` rows by ``prefix``, and also return the nodes above the groups.

    A group holds at most ``group_size`` suffixes, with long ones counted once per kilobyte. An
    oversized group is split around a pivot, the longest suffix of its earliest document, so that
    document is the earliest for every node on the pivot's path. Each suffix records the node where
    it diverges from that path, and is regrouped with those that diverge there on the same word. A
    passage or repeating pattern shared by much of the corpus therefore takes only one iteration.
    """
    with_ids = suffixes.withColumn("serial", monotonically_increasing_id())
    pending = store(_with_prefix(with_ids, "1"))
    groups = []
    upper_nodes = []
    pivot = min_by("serial", struct("doc", -col("n_bytes"))).alias("serial")
    size = F.sum(ceil(col("n_bytes") / _BYTES_PER_SUFFIX)).alias("size")
    while True:
        oversized = (
            pending.groupBy("prefix").agg(size, pivot).filter(col("size") > group_size)
        )
        pivot_ids, n_oversized = materialize_with_count(oversized.select("serial"))
        if not n_oversized:
            return (
                reduce(
                    DataFrame.union, groups, pending.select(*_SUFFIX_COLUMNS, "prefix")
                ),
                upper_nodes,
            )
        pivot_columns = "prefix", "text AS pivot", "doc AS earliest"
        pivots = store(
            pending.join(pivot_ids, "serial", "semi").selectExpr(*pivot_columns)
        )
        groups.append(
            skew_join(pending, pivots, "prefix", "anti").select(
                *_SUFFIX_COLUMNS, "prefix"
            )
        )
        compared = store(
            _compare_with_pivots(skew_join(pending, pivots, "prefix").drop("prefix"))
        )
        upper_nodes.append(compared.select("piece", "first", "depth", "earliest"))
        pending = compared.filter("prefix IS NOT NULL").drop("depth", "earliest")


def find_deep_nodes(suffixes: DataFrame, min_depth: int, group_size: int) -> DataFrame:
    """Return the ``depth`` and ``earliest`` document of ancestor nodes of each suffix.

    Suffixes are keyed by ``piece`` and ``first``. For each one, the result includes at least its
    deepest ancestor with an earlier document and, if ``is_twice`` is set, the parent of its two
    leaves. Nodes shallower than ``min_depth`` are filtered out.
    """

    def search_subtrees(batch: pa.RecordBatch) -> ColumnData:
        doc_ids = batch["doc"].to_numpy()
        is_twice = batch["is_twice"].to_numpy(zero_copy_only=False)
        tree = Subtree.of(batch["text"], doc_ids, is_twice)
        rows = np.append(np.arange(len(doc_ids)), np.flatnonzero(is_twice))
        nodes = np.append(tree.shared_with_earlier(doc_ids), tree.above_leaf[is_twice])
        node_columns = {"depth": tree.depth[nodes], "earliest": tree.earliest[nodes]}
        return take_columns(batch, ["piece", "first"], rows) | node_columns

    grouped, upper_nodes = partition_by_prefix(suffixes, group_size)
    partitioned = repartition_by_keys(
        grouped.withColumn("prefix", xxhash64("prefix")), "prefix"
    )
    schema = "piece long, first int, depth int, earliest long"
    lower_nodes = flat_map_groups(
        partitioned, "prefix", search_subtrees, schema, _SUFFIXES_PER_CALL
    )
    return reduce(DataFrame.union, upper_nodes, lower_nodes).filter(
        col("depth") >= min_depth
    )
