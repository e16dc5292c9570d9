"""A size-bounded Bloom filter for pruning most non-matching rows before a join."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, shiftright

MAX_BITS = 1 << 28
_BITS_PER_KEY = 24
_HASH_SHIFTS = (0, 32)


class BloomFilter(NamedTuple):
    """A broadcast Bloom filter of at most 32 MB.

    Too many keys raise the false positive rate, but never cause false negatives.
    """

    cells: Broadcast

    @classmethod
    def of(cls, fingerprints_df: DataFrame, n_keys: int) -> BloomFilter:
        """Build a filter from a single-column DataFrame of about ``n_keys`` 64-bit fingerprints."""
        n_bits = min(MAX_BITS, 1 << max(16, (n_keys * _BITS_PER_KEY).bit_length()))
        (col_name,) = fingerprints_df.columns
        bit_positions = [
            shiftright(col_name, shift).bitwiseAND(n_bits - 1) for shift in _HASH_SHIFTS
        ]
        nonzero_words = (
            fingerprints_df.select(explode(array(*bit_positions)).alias("place"))
            .groupBy(shiftright("place", 6).alias("cell"))
            .agg(expr("bit_or(shiftleft(1L, int(place & 63)))").alias("bits"))
            .toArrow()
        )
        bitset = np.zeros(n_bits // 64, "<i8")
        bitset[nonzero_words["cell"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(
            fingerprints_df.sparkSession.sparkContext.broadcast(bitset.view(np.uint8))
        )

    def passing(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the indices of the fingerprints that may be in the filter."""
        bitset = self.cells.value
        candidate_indices = np.arange(len(fingerprints))
        for shift in _HASH_SHIFTS:
            bit_positions = (
                fingerprints.view(np.int64)[candidate_indices] >> shift
            ) & (8 * len(bitset) - 1)
            candidate_indices = candidate_indices[
                (bitset[bit_positions >> 3] >> (bit_positions & 7)) & 1 == 1
            ]
        return candidate_indices
