"""Bin packing of pieces into sequences, planned from the histogram of piece lengths alone.

The longest remaining piece starts a sequence, and the remaining gap is looked up among the sums of
one, two and three available lengths. A combination that fills the gap exactly is used for as many
sequences as the counts allow. Leftover pieces are then packed with best-fit decreasing. The running
time depends on the capacity, not on the number of pieces.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping

import numpy as np

Pattern = tuple[int, ...]


class _SumIndex:
    """Subset-sum index over combinations of one, two or three available lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles = (self.counts > 0).astype(np.int64)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def take(self, length: int, count: int) -> None:
        """Consume ``count`` pieces of ``length``. Once none remain, drop the sums that use it."""
        self.counts[length] -= count
        if not self.counts[length]:
            old_singles = self._singles.copy()
            old_pairs = self._pairs.copy()
            self._singles[length] = 0
            mixed_pairs = old_pairs - _shift_sums(old_singles, length)
            self._pairs = mixed_pairs - _shift_sums(self._singles, length)
            self._triples -= _shift_sums(old_pairs + mixed_pairs + self._pairs, length)

    def _pairs_making(self, total: int) -> Iterator[Pattern]:
        """Yield pairs summing to ``total``, most even first to save short pieces for small gaps."""
        if self._pairs[total]:
            shorter = np.arange(total // 2, 0, -1)
            for length in shorter[
                self._singles[shorter] & self._singles[total - shorter] > 0
            ]:
                yield total - int(length), int(length)

    def complements(self, gap: int) -> Iterator[Pattern]:
        """Yield the combinations of lengths that sum to ``gap``, fewest pieces first."""
        if not gap:
            yield ()
        if self._singles[gap]:
            yield (gap,)
        yield from self._pairs_making(gap)
        if self._triples[gap]:
            shortest = np.arange(gap // 3, 0, -1)
            for length in shortest[
                self._singles[shortest] * self._pairs[gap - shortest] > 0
            ]:
                yield from (
                    (*pair, int(length))
                    for pair in self._pairs_making(gap - int(length))
                )

    def times_available(self, pattern: Pattern) -> int:
        return int(
            min(self.counts[length] // n for length, n in Counter(pattern).items())
        )


def _shift_sums(sums: np.ndarray, length: int) -> np.ndarray:
    return np.concatenate([np.zeros(length, np.int64), sums[:-length]])


def find_exact_patterns(
    counts: Mapping[int, int], capacity: int, max_fill_pieces: int = 3
) -> tuple[Counter, dict[int, int]]:
    """Return the sequence count per exact-fit pattern and the leftover piece count per length.

    Each gap is filled with at most ``max_fill_pieces`` pieces.
    """
    index = _SumIndex(counts, capacity)
    patterns = Counter()
    remaining = {}
    for longest in sorted(counts, reverse=True):
        for complement in index.complements(capacity - longest):
            if not index.counts[longest] or len(complement) > max_fill_pieces:
                break
            pattern = (longest, *complement)
            if n_sequences := index.times_available(pattern):
                patterns[pattern] += n_sequences
                for length in pattern:
                    index.take(length, n_sequences)
        if index.counts[longest]:
            remaining[longest] = int(index.counts[longest])
            index.take(longest, remaining[longest])
    return patterns, remaining


def find_best_fit_patterns(counts: Mapping[int, int], capacity: int) -> Counter:
    """Pack with best-fit decreasing, updating sequences that share a pattern as one batch."""
    patterns_by_gap: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    patterns_by_gap[capacity].append(((), sum(counts.values())))
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            gap = next(
                gap for gap in range(length, capacity + 1) if patterns_by_gap[gap]
            )
            pattern, n_open = patterns_by_gap[gap].pop()
            per_sequence = min(gap // length, count)
            n_filled = min(n_open, count // per_sequence)
            if n_filled < n_open:
                patterns_by_gap[gap].append((pattern, n_open - n_filled))
            patterns_by_gap[gap - per_sequence * length].append(
                (pattern + (length,) * per_sequence, n_filled)
            )
            count -= per_sequence * n_filled
    patterns = Counter()
    for gap in range(capacity):
        for pattern, n_sequences in patterns_by_gap[gap]:
            patterns[pattern] += n_sequences
    return patterns


def plan_patterns(counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the number of sequences per pattern of lengths, given the piece count per length.

    When many pieces are long, filling gaps with pairs and triples consumes short pieces that other
    long pieces need. Plans are therefore also built without them, and the plan with the fewest
    sequences is returned.
    """
    partial_plans = (
        find_exact_patterns(counts, capacity, max_fill_pieces)
        for max_fill_pieces in (3, 2, 1)
    )
    plans = (
        exact + find_best_fit_patterns(remaining, capacity)
        for exact, remaining in partial_plans
    )
    return min(plans, key=Counter.total)
