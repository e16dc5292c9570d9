"""Compute per-shard Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

The merge follows Holt and McMillan (2014). As in Egidi and Manzini (2017), the iteration in which
two adjacent rows first differ gives their longest common prefix (LCP) length, and resolved rows
are skipped in later iterations.

A symbol is ``stride`` bytes, so a text is treated as ``stride`` interleaved strings and a suffix
still starts at every byte. Eight-byte symbols reach a depth of 200 bytes in 25 iterations instead
of 200.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lodesift.llm import arrays
from lodesift.llm.texts import Texts

END_SYMBOL = 0


class ShardBwt(NamedTuple):
    """The BWT of one shard, with one row per suffix in sorted order. Empty suffixes come first."""

    alphabet: np.ndarray
    """Distinct symbols in ascending order. Code ``c`` maps to ``alphabet[c - 1]``."""
    preceding: np.ndarray
    """The BWT: the code of the symbol before each suffix, or ``END_SYMBOL`` if there is none."""
    text: np.ndarray
    """Index of the text that each suffix belongs to."""
    offset: np.ndarray
    """Byte offset of each suffix within its text."""


class MergedBwt(NamedTuple):
    """The merged sort order of all shards' rows, which are numbered consecutively across shards."""

    interleave: np.ndarray
    common: np.ndarray
    """LCP length of each suffix with the previous one, in symbols, capped at the merge depth."""


def _sort_suffixes(codes: np.ndarray, stride: int) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only the suffixes that are still tied.

    End symbols are ranked by position.
    """
    order = arrays.stable_argsort(codes)
    rank = np.empty_like(order)
    positions = np.arange(len(order))
    is_start = arrays.is_run_start(codes[order]) | (codes[order] == END_SYMBOL)
    step = stride
    while len(positions):
        rank[order[positions]] = np.maximum.accumulate(positions * is_start)
        positions = positions[~(is_start & np.roll(is_start, -1))]
        tied = order[positions]
        keys = rank[tied] << 32 | rank[tied + step]
        key_order = np.argsort(keys)
        order[positions], is_start, step = (
            tied[key_order],
            arrays.is_run_start(keys[key_order]),
            2 * step,
        )
    return order


def compute_bwt(texts: Texts, stride: int) -> ShardBwt:
    """Compute the BWT of one shard of texts."""
    sizes = np.diff(texts.bounds)
    bounds = arrays.sizes_to_offsets(sizes + 1)
    text_idx = arrays.segment_ids(bounds)
    offset = np.arange(bounds[-1]) - bounds[text_idx]
    symbol_starts = np.flatnonzero(offset + stride <= sizes[text_idx])
    symbols = texts.eight_bytes(">")[symbol_starts - text_idx[symbol_starts]] >> (
        64 - 8 * stride
    )
    alphabet, ranks = np.unique(symbols, return_inverse=True)
    codes = np.full(len(text_idx), END_SYMBOL, np.int32)
    codes[symbol_starts] = ranks + 1
    order = _sort_suffixes(codes, stride)
    preceding = np.where(offset >= stride, np.roll(codes, stride), END_SYMBOL)
    return ShardBwt(alphabet, preceding[order], text_idx[order], offset[order])


def _compute_lf_mapping(preceding: np.ndarray) -> np.ndarray:
    """Map each row to the row of the suffix that is one symbol longer (the LF mapping)."""
    lf_mapping = np.empty(len(preceding), np.int64)
    lf_mapping[arrays.stable_argsort(preceding)] = np.arange(len(preceding))
    return lf_mapping


def _unify_alphabets(shards: Sequence[ShardBwt]) -> np.ndarray:
    """Re-encode the shards' BWTs using the union of their alphabets and concatenate them."""
    alphabet = arrays.distinct(np.concatenate([shard.alphabet for shard in shards]))
    code_maps = (
        np.append(END_SYMBOL, np.searchsorted(alphabet, shard.alphabet) + 1)
        for shard in shards
    )
    return np.concatenate(
        [code_map[shard.preceding] for code_map, shard in zip(code_maps, shards)]
    )


def merge(shards: Sequence[ShardBwt], depth: int) -> MergedBwt:
    """Interleave the shards' rows by their first ``depth`` symbols, using only the BWTs.

    Given an interleave that is correct for h symbols, a stable sort by preceding symbol makes it
    correct for h + 1. A block is a group of rows that are still tied. Suffixes are never compared
    directly.
    """
    shard_offsets = arrays.sizes_to_offsets([len(shard.preceding) for shard in shards])
    preceding = _unify_alphabets(shards)
    lf_mapping = np.concatenate(
        [
            _compute_lf_mapping(s.preceding) + base
            for s, base in zip(shards, shard_offsets)
        ]
    )
    rows = np.arange(shard_offsets[-1])
    block_ids = np.zeros(shard_offsets[-1], np.int32)
    position_by_row = rows.astype(np.int32)
    lcp = np.append(np.full(shard_offsets[-1], depth, np.int32), np.int32(0))
    for prefix_len in range(depth):
        order = arrays.stable_argsort(preceding[rows])
        rows = rows[order]
        symbols, rows = preceding[rows], lf_mapping[rows]
        positions = np.sort(position_by_row[rows]).astype(np.int64)
        position_by_row[rows] = positions
        is_block_start = arrays.is_run_start(symbols, block_ids[order]) | (
            symbols == END_SYMBOL
        )
        block_starts = positions[is_block_start]
        lcp[block_starts] = np.minimum(lcp[block_starts], prefix_len)
        # A row that just became a singleton block must still propagate that to its LF-mapped row.
        is_active = np.maximum(lcp[positions], lcp[positions + 1]) >= prefix_len
        is_active &= preceding[rows] != END_SYMBOL
        rows = rows[is_active]
        block_ids = np.cumsum(is_block_start, dtype=np.int32)[is_active]
    interleave = np.empty(shard_offsets[-1], np.int64)
    interleave[position_by_row] = np.arange(shard_offsets[-1])
    return MergedBwt(interleave, lcp[:-1])
