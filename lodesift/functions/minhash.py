"""MinHash text signatures (Broder 1997) and column expressions for comparing them.

A signature costs one multiplication per shingle and hash function. Spark would interpret that
loop element by element, so it is vectorized with NumPy over Arrow batches instead.
"""

import hashlib
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    expr,
    lit,
    pandas_udf,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

from lodesift.functions.shingle_arrays import (
    code_points,
    distinct,
    shifted,
    shingle_numbers,
)
from lodesift.functions.text import SHINGLE_LENGTH

N_HASHES = 100

_SHINGLES_PER_BLOCK = 1024


def _generate_odd_multipliers(seed_key: str, count: int, dtype: str) -> np.ndarray:
    """Generate odd multipliers that are stable across NumPy releases, as stored signatures require."""
    digest = hashlib.shake_128(seed_key.encode()).digest(
        count * np.dtype(dtype).itemsize
    )
    return np.frombuffer(digest, dtype) | 1


def _hash_shingles(
    shifted_chars: list[np.ndarray], coefficients: np.ndarray
) -> np.ndarray:
    """Return a well-mixed, odd 32-bit hash for each distinct shingle."""
    hashes = sum(
        (chars * coef for chars, coef in zip(shifted_chars, coefficients[1:])),
        start=coefficients[0],
    )
    return distinct(
        (((hashes ^ (hashes >> 32)) * coefficients[0]) >> 32).astype(np.uint32) | 1
    )


def _compute_min_hashes(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the minimum hash under each multiplier's permutation of the odd 32-bit integers.

    Hashes are processed in blocks so that the products fit in the CPU cache.
    """
    blocks = np.split(
        hashes, range(_SHINGLES_PER_BLOCK, len(hashes), _SHINGLES_PER_BLOCK)
    )
    return reduce(
        np.minimum, (np.outer(multipliers, block).min(axis=1) for block in blocks)
    )


def minhash(
    text: Column | str,
    n_hashes: int = N_HASHES,
    shingle_length: int = SHINGLE_LENGTH,
    seed: int = 0,
) -> Column:
    """Return a struct of the exact ``n_shingles`` and the MinHash ``signature``.

    The signature is null if the text has no shingles. For a given seed, a shorter signature is a
    prefix of a longer one.
    """
    coefficients = _generate_odd_multipliers("shingle", shingle_length + 1, "<u8")
    multipliers = _generate_odd_multipliers(f"permutation {seed}", n_hashes, "<u4")

    def compute_signature(value: str | None) -> tuple[int, np.ndarray | None]:
        if pd.isna(value) or len(value) < shingle_length:
            return 0, None
        chars = code_points(value)
        signature = _compute_min_hashes(
            _hash_shingles(shifted(chars, shingle_length), coefficients), multipliers
        )
        return len(distinct(shingle_numbers(chars, shingle_length))), signature.astype(
            np.int64
        )

    @pandas_udf("n_shingles long, signature array<long>")
    def minhash_udf(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_signature, texts), columns=["n_shingles", "signature"]
        )

    return minhash_udf(text)


def signature_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of positions at which two signatures match, or null if either is null."""
    matches = array_remove(zip_with(left, right, lambda a, b: a == b), False)
    return array_size(matches) / array_size(left)


def pack_signature(signature_col: str, n_hashes: int) -> Column:
    """Pack two bits per signature position into longs (b-bit MinHash, Li and König 2010)."""
    template = "aggregate(slice({}, {}, 64), 0L, (bits, x) -> shiftleft(bits, 1) | bit_get(x, {}))"
    starts = range(1, n_hashes + 1, 64)
    return array(
        *[
            expr(template.format(signature_col, start, bit))
            for start in starts
            for bit in (1, 2)
        ]
    )


def similarity_upper_bound(left_col: str, right_col: str, n_hashes: int) -> Column:
    """Return an upper bound on :func:`signature_similarity` from two packed signatures."""
    template = "bit_count(({0}[{2}] ^ {1}[{2}]) | ({0}[{2} + 1] ^ {1}[{2} + 1]))"
    mismatch_exprs = (
        template.format(left_col, right_col, start // 32)
        for start in range(0, n_hashes, 64)
    )
    return (n_hashes - expr(" + ".join(mismatch_exprs))) / n_hashes


def choose_band_width(n_hashes: int, threshold: float, max_miss_rate: float) -> int:
    """Return the widest LSH band with a false negative rate of at most ``max_miss_rate``.

    The rate is evaluated for pairs exactly at the threshold. Wider bands produce fewer false
    positives.
    """
    for width in range(n_hashes, 0, -1):
        if (1 - threshold**width) ** (n_hashes // width) <= max_miss_rate:
            return width
    raise ValueError(f"{n_hashes} hashes are too few for a threshold of {threshold}")


def band_keys(signature: Column | str, n_hashes: int, width: int) -> Column:
    """Return one hash per LSH band of ``width`` positions. Similar texts very likely share one."""
    bands = sequence(lit(0), lit(n_hashes // width - 1))
    return transform(
        bands, lambda band: xxhash64(band, F.slice(signature, band * width + 1, width))
    )
