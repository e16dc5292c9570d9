"""Exact matching of blocks against windows using integer convolution.

The sum of squared differences between a block and a window slice at a given shift is zero if and
only if they are equal. Its cross term is a cross-correlation, which the number-theoretic transform
(NTT) computes for all shifts at once (Fischer and Paterson 1974; Clifford and Clifford 2007). Sums
are computed modulo enough primes that their product exceeds the largest possible sum, so there are
no false positives.

Arrays hold one sequence per column, so each NumPy call is vectorized over many short transforms.
"""

import numpy as np

MAX_NTT_SIZE = 1 << 26

# (prime, primitive root) pairs. Each prime is congruent to 1 modulo MAX_NTT_SIZE, and twice its
# square fits in 64 bits.
_NTT_FIELDS = ((2_281_701_377, 3), (2_013_265_921, 31), (1_811_939_329, 13))


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    """Reduce values below ``2 * prime`` modulo ``prime``. Relies on unsigned wraparound."""
    return np.minimum(values, values - np.uint64(prime))


def _ntt(values: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the NTT of each column in place. The output is in bit-reversed order."""
    size = len(values)
    twiddles = _modular_powers(root, size // 2, prime)
    for stage in range(size.bit_length() - 1):
        low, high = values.reshape(1 << stage, 2, size >> stage + 1, -1).swapaxes(0, 1)
        twiddled = (low + prime - high) * twiddles[:: 1 << stage, None]
        low[:], high[:] = _reduce_mod(low + high, prime), twiddled % prime
    return values


def _inverse_ntt(values: np.ndarray, root: int, prime: int) -> np.ndarray:
    """Compute the inverse of :func:`_ntt`."""
    size = len(values)
    twiddles = _modular_powers(pow(root, -1, prime), size // 2, prime)
    for stage in reversed(range(size.bit_length() - 1)):
        low, high = values.reshape(1 << stage, 2, size >> stage + 1, -1).swapaxes(0, 1)
        twiddled = high * twiddles[:: 1 << stage, None] % prime
        low[:], high[:] = _reduce_mod(low + twiddled, prime), _reduce_mod(
            low + prime - twiddled, prime
        )
    return values * pow(size, -1, prime) % prime


def _sum_squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, generator: int
) -> np.ndarray:
    """Return each block's sum of squared differences from its window per shift, mod ``prime``."""
    width, size = len(blocks), len(windows)
    root = pow(generator, (prime - 1) // size, prime)
    reversed_blocks = np.zeros(windows.shape, np.uint64)
    reversed_blocks[:width] = blocks[::-1]
    spectrum = (
        _ntt(reversed_blocks, root, prime) * _ntt(windows.copy(), root, prime) % prime
    )
    correlation = _inverse_ntt(spectrum, root, prime)[width - 1 :]
    prefix_sums = np.cumulative_sum(
        windows * windows % prime, axis=0, include_initial=True
    )
    sum_squares = (
        prefix_sums[width:] - prefix_sums[:-width] + (blocks * blocks % prime).sum(0)
    )
    return (sum_squares + 2 * (prime - correlation)) % prime


def match_blocks(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask whose ``[i, j]`` is true if block ``j`` occurs in window ``j`` at offset ``i``.

    Blocks and windows are stored as columns. Symbols must be below 2**31. The window length must be
    a power of two no greater than ``MAX_NTT_SIZE``.
    """
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    is_equal, modulus = True, 1
    for prime, generator in _NTT_FIELDS:
        is_equal &= (
            _sum_squared_differences(blocks % prime, windows % prime, prime, generator)
            == 0
        )
        modulus *= prime
        if modulus > max_sum:
            break
    return is_equal
