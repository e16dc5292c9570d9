"""Licence notice detection using a positional inverted index of the templates' rarest words.

Each template is indexed by its words with the highest inverse document frequency (IDF). When a
text contains such a word, its postings vote for the position where the template would start.
Positions with enough total weight become candidates, and only those are verified against the
template's key phrases and wording. This finds every match that an exhaustive scan would. The corpus
is read twice, once for document frequencies and once for notices, and is never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodesift.llm import arrays
from lodesift.llm.batches import ColumnData, flat_map_texts, apply_text_udf
from lodesift.llm.corpus import text_bytes
from lodesift.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from lodesift.llm.texts import ALPHANUMERIC, Texts, WordSpans

NOTICE_TYPE = (
    "struct<start: long, n_words: long, label: string, is_base: boolean, score: double>"
)

_SCORE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for fuzzy template matching. Base phrases must always match exactly."""

    min_score: float = 0.6
    """Minimum fraction of a template's IDF weight that must match."""
    slack: int = 4
    """Maximum number of positions that insertions may shift a word for it to still match."""
    indexed_share: float = 0.5
    """Minimum fraction of a template's words to index, rarest first."""


class _Pattern(NamedTuple):
    label: str
    words: list[int]
    key_phrases: list[list[int]]
    is_base: bool

    def refines(self, other: "_Pattern") -> bool:
        """Return whether the labels match or these key phrases contain all of ``other``'s."""
        contained = (
            any(_contains_phrase(phrase, other_phrase) for phrase in self.key_phrases)
            for other_phrase in other.key_phrases
        )
        return self.label == other.label or all(contained)


class _Notice(NamedTuple):
    start: int
    n_words: int
    label: str
    is_base: bool
    score: float


def _contains_phrase(words: list[int], phrase: list[int]) -> bool:
    return any(words[i : i + len(phrase)] == phrase for i in range(len(words)))


def _tokenize(texts: Texts) -> WordSpans:
    return texts.lower().words(ALPHANUMERIC)


def _hash_words(*texts: str) -> np.ndarray:
    return _tokenize(Texts.of(texts)).hashes()


def _compute_idf(
    docs: DataFrame, vocabulary: pd.Index, template_texts: list[str]
) -> np.ndarray:
    """Compute the IDF of each vocabulary word over all documents plus ``template_texts``."""

    def count_doc_frequencies(texts: Texts) -> np.ndarray:
        """Return each word's document frequency, followed by the total number of texts."""
        words = _tokenize(texts)
        ids = vocabulary.get_indexer(words.hashes())
        doc_word_keys = arrays.distinct(
            (arrays.segment_ids(words.bounds) * len(vocabulary) + ids)[ids >= 0]
        )
        return np.append(
            np.bincount(doc_word_keys % len(vocabulary), None, len(vocabulary)),
            texts.n_texts,
        )

    def emit_partial_counts(
        texts: Texts, _rows: pa.RecordBatch
    ) -> Iterator[ColumnData]:
        counts = count_doc_frequencies(texts)
        yield {"word": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = flat_map_texts(
        docs.select(text_bytes()), emit_partial_counts, "word int, n long"
    )
    counts = count_doc_frequencies(Texts.of(template_texts))
    for word, n in partial_counts.groupBy("word").agg(F.sum("n")).collect():
        counts[word] += n
    return np.log1p(counts[-1] / np.maximum(counts[:-1], 1))


class _TemplateIndex:
    """Inverted index from the templates' rare words to (pattern, offset, weight) postings."""

    def __init__(
        self, patterns: list[_Pattern], idf: np.ndarray, matching: MatchConfig
    ):
        self._patterns = patterns
        self._idf = idf
        self._min_score = matching.min_score
        postings, thresholds = [], []
        for pattern_id, pattern in enumerate(patterns):
            weights = idf[pattern.words] / idf[pattern.words].sum()
            rarest = np.argsort(-weights, kind="stable")
            # Index enough words that the unindexed ones alone cannot reach the minimum score.
            max_missing = (
                0 if pattern.words in pattern.key_phrases else 1 - matching.min_score
            )
            n_needed = 1 + np.searchsorted(
                np.cumsum(weights[rarest]), max_missing + _SCORE_TOLERANCE
            )
            indexed = rarest[
                : max(n_needed, math.ceil(matching.indexed_share * len(weights)))
            ]
            postings += [(pattern.words[i], pattern_id, i, weights[i]) for i in indexed]
            thresholds.append(weights[indexed].sum() - max_missing - _SCORE_TOLERANCE)
        *int_columns, self._share = np.array(sorted(postings)).reshape(-1, 4).T
        word_ids, self._pattern, self._offset = np.array(int_columns, np.int64)
        self._bounds = np.searchsorted(word_ids, np.arange(len(idf) + 1))
        self._slack = np.array(
            [0 if p.is_base else matching.slack for p in patterns], np.int64
        )
        self._quorum = np.array(thresholds)

    def _candidates(
        self, ids: np.ndarray, bounds: np.ndarray
    ) -> set[tuple[int, int, int]]:
        """Return each (row, pattern, start) where the matching indexed words have enough weight."""
        positions = np.flatnonzero(ids >= 0)
        sizes = np.diff(self._bounds)[ids[positions]]
        posting = arrays.concat_ranges(self._bounds[ids[positions]], sizes)
        positions = np.repeat(positions, sizes)
        row = np.searchsorted(bounds, positions, "right") - 1
        pattern = self._pattern[posting]
        start = positions - self._offset[posting] - bounds[row]
        votes = ((row * len(self._patterns) + pattern) << 32) + start
        order = np.argsort(votes)
        sorted_votes = votes[order]
        cum_weights = np.append(0, np.cumsum(self._share[posting[order]]))
        window_end = sorted_votes.searchsorted(votes + self._slack[pattern], "right")
        mask = (
            cum_weights[window_end] - cum_weights[sorted_votes.searchsorted(votes)]
            >= self._quorum[pattern]
        )
        hits = set(
            zip(row[mask].tolist(), pattern[mask].tolist(), start[mask].tolist())
        )
        return {
            (r, p, s - shift) for r, p, s in hits for shift in range(self._slack[p] + 1)
        }

    def _verify(self, pattern_id: int, text: np.ndarray, start: int) -> _Notice | None:
        """Return the notice if the pattern matches at ``start`` (possibly negative), else None."""
        pattern = self._patterns[pattern_id]
        window_size = self._slack[pattern_id] + 1
        region_start = max(start, 0)
        region = text[
            region_start : max(
                region_start, start + len(pattern.words) + window_size - 1
            )
        ].tolist()
        if not all(_contains_phrase(region, phrase) for phrase in pattern.key_phrases):
            return None
        padded = [-1] * (region_start - start) + region
        positions = []
        matched_words = []
        for offset, word in enumerate(pattern.words):
            if word in padded[offset : offset + window_size]:
                positions.append(start + padded.index(word, offset))
                matched_words.append(word)
        score = self._idf[matched_words].sum() / self._idf[pattern.words].sum()
        if not positions or score < self._min_score:
            return None
        n_words = max(positions) + 1 - min(positions)
        return _Notice(min(positions), n_words, pattern.label, pattern.is_base, score)

    def _most_specific(self, matches: set[tuple[int, _Notice]]) -> list[_Notice]:
        """Sort notices by position, dropping any that a better, overlapping match refines."""

        def sort_key(match: tuple[int, _Notice]) -> tuple:
            pattern = self._patterns[match[0]]
            notice = match[1]
            matched_length = round(notice.score * len(pattern.words), 9)
            return (
                -sum(map(len, pattern.key_phrases)),
                -matched_length,
                notice.n_words,
                notice,
            )

        selected, patterns_by_pos = [], defaultdict(list)
        for pattern_id, notice in sorted(matches, key=sort_key):
            pattern = self._patterns[pattern_id]
            positions = range(notice.start, notice.start + notice.n_words)
            if pattern.is_base:
                selected.append(notice)
            elif not any(
                other.refines(pattern)
                for pos in positions
                for other in patterns_by_pos[pos]
            ):
                selected.append(notice)
                for pos in positions:
                    patterns_by_pos[pos].append(pattern)
        return sorted(
            selected, key=lambda notice: (notice.start, -notice.n_words, notice.label)
        )

    def notices(self, ids: np.ndarray, bounds: np.ndarray) -> list[list[_Notice]]:
        """Return the notices of each text in a ragged array of word ids (-1 for unknown words)."""
        matches: list[set] = [set() for _ in bounds[1:]]
        for row, pattern_id, start in self._candidates(ids, bounds):
            if notice := self._verify(
                pattern_id, ids[bounds[row] : bounds[row + 1]], start
            ):
                matches[row].add((pattern_id, notice))
        return [
            self._most_specific(row_matches) if row_matches else []
            for row_matches in matches
        ]


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    matching: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and licence ``notices``, ordered by position.

    Words are runs of letters and digits, with A-Z lowercased, and positions are zero-based. Notices
    follow the ``NOTICE_TYPE`` schema. Every occurrence of a base phrase is a notice with score 1,
    even if occurrences overlap. When templates overlap, the most specific one is kept, so
    "Attribution-ShareAlike" is not also reported as "Attribution".

    A null text has no words and no notices. Each text is scanned whole by a single task, which
    needs tens of times the text's size in memory. Every row gets a result regardless of its id, and
    duplicate rows each count towards the document frequencies.
    """
    base_templates = [
        LicenseTemplate(label, phrase, (phrase,))
        for phrase, label in base_phrases.items()
    ]
    template_texts = [
        " ".join([template.text, *template.key_phrases])
        for template in (*base_templates, *templates)
    ]
    vocabulary = pd.Index(arrays.distinct(_hash_words(*template_texts)))

    def to_word_ids(text: str) -> list[int]:
        return vocabulary.get_indexer(_hash_words(text)).tolist()

    patterns = [
        _Pattern(
            label,
            to_word_ids(text),
            [to_word_ids(phrase) for phrase in key_phrases],
            group is base_templates,
        )
        for group in (base_templates, templates)
        for label, text, key_phrases in group
    ]
    index = _TemplateIndex(
        patterns, _compute_idf(docs, vocabulary, template_texts), matching
    )

    def find_notices(texts: Texts) -> ColumnData:
        words = _tokenize(texts)
        notices = index.notices(vocabulary.get_indexer(words.hashes()), words.bounds)
        return {"n_words": words.counts(), "notices": notices}

    schema = f"n_words long, notices array<{NOTICE_TYPE}>"
    return docs.select("doc_id", apply_text_udf(find_notices, schema, "text"))
