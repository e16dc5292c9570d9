"""Linear-time byte-pair encoding (BPE) that never applies merges to the input text itself.

A token sequence is the encoding of its text if and only if every adjacent pair is compatible, i.e.
encoding the pair on its own yields the same two tokens (Berglund and van der Merwe 2023). The
encoding of a prefix is therefore the encoding of a shorter prefix plus one last token. An
Aho-Corasick automaton lists the tokens ending at each position, exactly one of which is compatible
with the preceding token. Backtracking through the table of last tokens recovers the full encoding.
"""

import math
from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick

_NO_MERGE_SCORE = -math.inf
_PAIR_CACHE_SIZE = 1 << 18


class _MergeState(NamedTuple):
    """The first and last symbols of a partially merged token, and the score of its next merge."""

    first: str
    last: str
    next_score: float


class PrefixTable:
    """Tokenizer equivalent to BPE that merges the highest-scoring pair first, leftmost on a tie."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._automaton = ahocorasick.Automaton()
        for token in scores:
            if len(token) > 1:
                self._automaton.add_word(token, (token, len(token)))
        self._automaton.make_automaton()
        self._stages = cache(self._find_stages)
        self._is_compatible = lru_cache(_PAIR_CACHE_SIZE)(self._test_pair)

    def _find_stages(self, token: str) -> list[_MergeState]:
        """Return the merge states of ``token`` encoded in isolation. It may not merge fully."""
        symbols, states = list(token), []
        while True:
            scores = [
                self._scores.get(left + right, _NO_MERGE_SCORE)
                for left, right in pairwise(symbols)
            ]
            best_score = max(scores, default=_NO_MERGE_SCORE)
            states.append(_MergeState(symbols[0], symbols[-1], best_score))
            if best_score == _NO_MERGE_SCORE:
                return states
            idx = scores.index(best_score)
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    def _test_pair(self, left: str, right: str) -> bool:
        """Return whether ``right`` fully merges after ``left`` with no cross-boundary merge."""
        if self._stages(right)[-1].first != right:
            return False
        if not left:
            return True
        left_states = iter(self._stages(left))
        right_states = iter(self._stages(right))
        left_state = next(left_states)
        right_state = next(right_states)
        while True:
            boundary_score = self._scores.get(
                left_state.last + right_state.first, _NO_MERGE_SCORE
            )
            if (
                boundary_score > left_state.next_score
                and boundary_score >= right_state.next_score
            ):
                return False
            if left_state.next_score == right_state.next_score == _NO_MERGE_SCORE:
                return True
            if left_state.next_score >= right_state.next_score:
                left_state = next(left_states)
            else:
                right_state = next(right_states)

    def last_tokens(self, text: str) -> list[str]:
        """Return the last token of each prefix's encoding, starting with the empty prefix.

        If no multi-character token is compatible, the last token must be the last character.
        """
        table = ["", *text]
        resolved_end = -1
        is_compatible = self._is_compatible
        for end, (token, length) in (
            self._automaton.iter(text) if self._automaton else ()
        ):
            if end > resolved_end and is_compatible(table[end + 1 - length], token):
                table[end + 1], resolved_end = token, end
        return table

    def split(self, text: str) -> list[str]:
        """Tokenize ``text``. Each out-of-vocabulary character becomes its own token."""
        table = self.last_tokens(text)
        tokens = []
        end = len(text)
        while end:
            tokens.append(table[end])
            end -= len(table[end])
        return tokens[::-1]
