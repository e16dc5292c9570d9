"""Word shingle sets, their MinHash sketches for an LSH forest, and exact Jaccard comparison."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame

from lodesift.llm import arrays
from lodesift.llm.batches import (
    ColumnData,
    flat_map_texts,
    apply_text_udf,
    take_columns,
    to_list_array,
)
from lodesift.llm.texts import Texts

# Number of MinHash values in a path below a tree's root, and the bits kept from each.
BRANCH_LEVELS, BRANCH_BITS = 4, 15

_SHINGLES_PER_BLOCK = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate similarity threshold and LSH forest parameters.

    Two texts exactly at the threshold share no root with probability
    ``(1 - (percent / 100) ** root_depth) ** n_trees``, about 1e-8 by default. More similar texts
    are missed far less often, and texts that share a root are never missed.
    """

    shingle: int = 5
    percent: int = 75
    """Minimum Jaccard similarity, in percent, for two shingle sets to be linked."""
    n_trees: int = 48
    root_depth: int = 4
    """Number of MinHash values that two texts must share in a tree to become a candidate pair."""
    region_size: int = 8
    """Maximum number of texts in a tree node before it is split on the next MinHash value."""
    seed: int = 0


def iter_shingle_sets(texts: Texts, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``width`` words has a single shingle, and a text without words has none.
    """
    words = texts.lower().words()
    hashes = words.hashes()
    shingles = arrays.window_hashes(hashes, width)
    for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist()):
        if end - start >= width:
            yield arrays.distinct(shingles[start : end - width + 1])
        else:
            yield arrays.window_hashes(hashes[start:end], end - start)


def compute_sketch(text_col: str, config: SimilarityConfig) -> Column:
    """Compute a text's shingle set ``size``, 128-bit set ``digest``, ``roots`` and ``branches``.

    A root is a hash of a tree's index and first MinHash values. The branch packs the remaining
    values, most significant first, so that sorting by root and branch sorts by signature.
    """
    depth = config.root_depth + BRANCH_LEVELS
    seeds = arrays.mix64(np.arange(config.n_trees * depth) + (config.seed << 32))
    multipliers = (seeds >> 32).astype(np.uint32) | 1

    def compute_minhash(shingles: np.ndarray) -> np.ndarray:
        odd_hashes = (shingles >> 32).astype(np.uint32) | 1
        blocks = np.split(
            odd_hashes, range(_SHINGLES_PER_BLOCK, len(odd_hashes), _SHINGLES_PER_BLOCK)
        )
        block_minima = (
            np.outer(block, multipliers).min(0, initial=2**32 - 1) for block in blocks
        )
        return reduce(np.minimum, block_minima)

    def sketch_texts(texts: Texts) -> ColumnData:
        shingle_sets = list(iter_shingle_sets(texts, config.shingle))
        signatures = np.array([compute_minhash(shingles) for shingles in shingle_sets])
        level_hashes = arrays.mix64(signatures + seeds).reshape(-1, depth).T
        roots = level_hashes[: config.root_depth].sum(0)
        digits = level_hashes[config.root_depth :] >> (64 - BRANCH_BITS)
        branches = reduce(lambda acc, digit: acc << BRANCH_BITS | digit, digits)
        offsets = np.arange(texts.n_texts + 1) * config.n_trees
        return {
            "size": [len(shingles) for shingles in shingle_sets],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "roots": to_list_array(roots.view(np.int64), offsets),
            "branches": to_list_array(branches.view(np.int64), offsets),
        }

    schema = "size long, digest binary, roots array<long>, branches array<long>"
    return apply_text_udf(sketch_texts, schema, text_col)


def compare_shingle_sets(
    left_col: str, right_col: str, config: SimilarityConfig
) -> Column:
    """Compute ``is_link``: whether two texts' exact Jaccard similarity meets the threshold."""

    def compare_sets(left: Texts, right: pa.Array) -> ColumnData:
        is_link = []
        for a, b in zip(
            *(iter_shingle_sets(t, config.shingle) for t in (left, Texts.of(right)))
        ):
            n_shared = len(np.intersect1d(a, b, assume_unique=True))
            is_link.append(
                100 * n_shared >= config.percent * (len(a) + len(b) - n_shared)
            )
        return {"is_link": is_link}

    return apply_text_udf(compare_sets, "is_link boolean", left_col, right_col)


def explode_shingles(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Explode ``text`` into one row per distinct ``shingle``, keeping the other columns."""
    passthrough_schema = texts.drop("text").schema

    def extract_shingles(
        text_batch: Texts, batch: pa.RecordBatch
    ) -> Iterator[ColumnData]:
        shingle_sets = list(iter_shingle_sets(text_batch, config.shingle))
        row_ids = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        yield take_columns(batch, passthrough_schema.names, row_ids) | {
            "shingle": np.concatenate(shingle_sets)
        }

    return flat_map_texts(
        texts, extract_shingles, f"{passthrough_schema.toDDL()}, shingle long"
    )
