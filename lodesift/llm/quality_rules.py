"""Quality filtering based on how far a text's distributions diverge from its language profile.

A language profile is two histograms over all the language's clean documents: character classes, and
its most common words versus all other words. A text is compared with each by Jensen-Shannon
distance. Short texts have more sampling noise, so the threshold grows as length decreases and a
test is skipped below a minimum length. Count-based length and repetition rules are applied first.

Profiles stay in a DataFrame, however many language tags a corpus has. Each text is compared with
the profile for its own tag and, in case the tag is wrong, with a fixed number of main languages.
"""

import math
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    desc,
    lit,
    sort_array,
    struct,
    when,
)

from lodesift.llm import arrays
from lodesift.llm.batches import ColumnData, flat_map_texts, apply_text_udf
from lodesift.llm.corpus import store, text_bytes
from lodesift.llm.texts import Texts, WordSpans
from lodesift.scale.joins import skew_join
from lodesift.scale.ranking import top_n_per_group
from lodesift.scale.scratch import release

SYMBOLS = "#*$%&|<>"
CHARACTER_CLASSES = (
    "letter",
    "capital",
    "digit",
    "space",
    "line break",
    "pause",
    "exclamation",
    "other punctuation",
    "symbol",
    "control",
)

_NON_NEWLINE = bytes(byte != ord("\n") for byte in range(256))
_DISTANCE_SENTINEL = 4


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. Distances are square roots of divergences in bits, from 0 to 1."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    """Maximum percentage of words covered by windows that occur more than once in the text."""
    max_class_distance: float = 0.2
    min_chars_for_classes: int = 100
    max_word_distance: float = 0.25
    min_words_for_words: int = 50
    chance_factor: float = 1.5
    """Extra tolerance, as a multiple of the divergence expected from sampling noise."""
    n_common_words: int = 24
    max_reference_symbols: float = 0.1
    """Maximum symbols per word in a clean document, which must also pass the count-based rules."""
    min_language_words: int = 1000
    """Minimum words in clean documents to fit a profile. Smaller samples are mostly noise."""
    min_letter_share: float = 0.5
    """Minimum fraction of non-uppercase letters in a profile, to ensure that it describes prose."""
    n_main_languages: int = 8
    """Number of largest languages that every text is compared with, regardless of its tag."""
    max_document_share: float = 0.5
    """Maximum fraction of a main language's words that may come from a single document."""

    def limits(self, n_chars: np.ndarray, n_words: np.ndarray) -> np.ndarray:
        """Return the class and word distance thresholds for texts of the given lengths."""
        tests = (
            (
                n_chars,
                self.min_chars_for_classes,
                self.max_class_distance,
                len(CHARACTER_CLASSES),
            ),
            (
                n_words,
                self.min_words_for_words,
                self.max_word_distance,
                self.n_common_words + 1,
            ),
        )
        limits = []
        for sizes, min_size, max_distance, n_bins in tests:
            sampling_noise = (n_bins - 1) / (8 * math.log(2) * np.maximum(sizes, 1))
            threshold = np.sqrt(max_distance**2 + self.chance_factor * sampling_noise)
            limits.append(np.where(sizes < min_size, np.inf, threshold))
        return np.array(limits)


class LanguageProfile(NamedTuple):
    """The character class and word distributions of a language."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[bytes]
    word_shares: Sequence[float]
    """Relative frequency of each of ``words``, followed by that of all other words combined."""


def character_class(character: str) -> str:
    """Return the entry of ``CHARACTER_CLASSES`` that a character belongs to."""
    for members, name in (
        ("\n\r", "line break"),
        (".,;:", "pause"),
        ("!?", "exclamation"),
    ):
        if character in members:
            return name
    category = unicodedata.category(character)
    if character in SYMBOLS or category[0] == "S":
        return "symbol"
    if character.isspace():
        return "space"
    by_category = {"L": "letter", "M": "letter", "N": "digit", "P": "other punctuation"}
    return "capital" if category == "Lu" else by_category.get(category[0], "control")


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return each ``counts`` row's distance from the ``reference`` distribution, or 0 if empty."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(-1)

    totals = counts.sum(1, keepdims=True)
    observed = np.where(totals > 0, counts / np.maximum(totals, 1), reference)
    divergence = (
        entropy((observed + reference) / 2)
        - (entropy(observed) + entropy(reference)) / 2
    )
    return np.sqrt(np.clip(divergence, 0, 1))


def _compute_histograms(
    offsets: np.ndarray, bins: np.ndarray, n_bins: int
) -> np.ndarray:
    flat_bins = np.repeat(np.arange(len(offsets) - 1) * n_bins, np.diff(offsets)) + bins
    return np.bincount(flat_bins, minlength=(len(offsets) - 1) * n_bins).reshape(
        -1, n_bins
    )


def _count_char_classes(texts: Texts) -> np.ndarray:
    code_points, offsets = texts.code_points()
    occurrences = np.bincount(code_points)
    present = np.flatnonzero(occurrences)
    class_ids = np.zeros(len(occurrences), np.uint8)
    class_ids[present] = [
        CHARACTER_CLASSES.index(character_class(chr(code))) for code in present
    ]
    return _compute_histograms(offsets, class_ids[code_points], len(CHARACTER_CLASSES))


def _count_bytes(texts: Texts, target_bytes: bytes) -> np.ndarray:
    is_match = texts.octets(bytes(byte in target_bytes for byte in range(256))).view(
        bool
    )
    return np.diff(np.searchsorted(np.flatnonzero(is_match), texts.bounds))


def _mark_duplicates(
    hashes: np.ndarray, row_ids: np.ndarray, keep: str | bool
) -> np.ndarray:
    """Return a mask of the hashes that are duplicated within the same text."""
    return pd.Index(
        hashes + row_ids.astype(np.uint64) * arrays.GOLDEN_RATIO
    ).duplicated(keep)


def _count_duplicate_lines(texts: Texts, words: WordSpans) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE)
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    is_duplicate = _mark_duplicates(
        lines.hashes(), arrays.segment_ids(lines.bounds), keep="first"
    )
    return arrays.segment_sums(has_word & is_duplicate, lines.bounds)


def _count_repeated_words(words: WordSpans, width: int) -> np.ndarray:
    starts, offsets = arrays.window_starts(words.bounds, width)
    row_ids = arrays.segment_ids(offsets)
    is_repeated = _mark_duplicates(
        arrays.window_hashes(words.hashes(), width)[starts], row_ids, keep=False
    )
    row_ids, starts, ends = arrays.merge_spans(
        row_ids[is_repeated], starts[is_repeated], starts[is_repeated] + width
    )
    return arrays.segment_sums(
        ends - starts, np.searchsorted(row_ids, np.arange(len(offsets)))
    )


def _compute_count_metrics(texts: Texts, rules: QualityRules) -> dict[str, np.ndarray]:
    words = texts.words()
    n_words = words.counts()
    n_repeat_words = _count_repeated_words(words, rules.repeat_window)
    word_bytes = arrays.segment_sums(words.ends - words.starts, words.bounds)
    is_repetitive = 100 * n_repeat_words > rules.max_repeat_percent * n_words
    return {
        "n_words": n_words,
        "word_chars": word_bytes - _count_bytes(texts, bytes(range(0x80, 0xC0))),
        "n_symbols": _count_bytes(texts, SYMBOLS.encode()),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": n_repeat_words,
        "base_failed": (n_words < rules.min_words) | is_repetitive,
    }


def _language_column(docs: DataFrame) -> Column:
    """Return ``lang`` as a string, defaulting to empty if it is null or the column is missing."""
    lang = col("lang") if "lang" in docs.columns else lit(None)
    return coalesce(lang.cast("string"), lit("")).alias("lang")


def _count_reference_terms(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Count the occurrences ``n`` of each ``term`` per ``lang`` in clean documents.

    A term is a word if ``is_word`` is true, and a character class otherwise. Character class rows
    also carry ``longest``, the word count of the language's longest clean document.
    """

    def count_terms(texts: Texts, batch: pa.RecordBatch) -> Iterator[ColumnData]:
        metrics = _compute_count_metrics(texts, rules)
        has_few_symbols = (
            metrics["n_symbols"] <= rules.max_reference_symbols * metrics["n_words"]
        )
        clean_rows = batch.filter(has_few_symbols & ~metrics["base_failed"])
        languages = clean_rows["lang"].dictionary_encode()
        for code, lang in enumerate(languages.dictionary):
            lang_texts = Texts.of(
                clean_rows["text"].filter(languages.indices.to_numpy() == code)
            )
            words = lang_texts.lower().words()
            for is_word, max_doc_words, terms, counts in (
                (True, 0, *words.spelled().value_counts().flatten()),
                (
                    False,
                    words.counts().max(),
                    list(CHARACTER_CLASSES),
                    _count_char_classes(lang_texts).sum(0),
                ),
            ):
                constants = {"lang": lang, "is_word": is_word, "longest": max_doc_words}
                columns = {
                    name: pa.repeat(value, len(terms))
                    for name, value in constants.items()
                }
                yield columns | {"term": terms, "n": counts}

    schema = "lang string, is_word boolean, term binary, n long, longest long"
    counts = flat_map_texts(
        docs.select(_language_column(docs), text_bytes()), count_terms, schema
    )
    aggregations = F.sum("n").alias("n"), F.max("longest").alias("longest")
    return counts.groupBy("lang", "is_word", "term").agg(*aggregations)


def fit_language_profiles(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Fit a :class:`LanguageProfile` per language from its clean documents and store the result.

    A ``lang`` gets a profile if those documents total at least ``min_language_words`` and look like
    prose, regardless of the size of other languages. A null tag is treated as the language ``""``.
    Each row also has the language's ``n_words`` and ``document_share``, the fraction of those words
    in its longest document.
    """
    counts = store(_count_reference_terms(docs, rules))
    n = col("n")
    class_filters = [
        ~col("is_word") & (col("term") == name.encode()) for name in CHARACTER_CLASSES
    ]
    totals = counts.groupBy("lang").agg(
        F.sum(when(col("is_word"), n)).alias("n_words"),
        F.sum(when(~col("is_word"), n)).alias("n_chars"),
        array(*[F.sum(when(is_class, n)) for is_class in class_filters]).alias(
            "classes"
        ),
        F.max("longest").alias("longest"),
    )
    word_counts = counts.where("is_word")
    top_words = top_n_per_group(
        word_counts, ["lang"], [desc("n"), "term"], rules.n_common_words
    )
    common_words = sort_array(collect_list(struct("rank", "term", "n"))).alias("common")
    other_count_sql = "n_words - aggregate(common.n, 0L, (total, n) -> total + n)"
    languages = totals.where(col("n_words") >= max(1, rules.min_language_words))
    candidates = languages.join(
        top_words.groupBy("lang").agg(common_words), "lang"
    ).selectExpr(
        "lang",
        "transform(classes, n -> try_divide(n, n_chars)) AS class_shares",
        "common.term AS words",
        f"transform(array_append(common.n, {other_count_sql}), n -> n / n_words) AS word_shares",
        "n_words",
        "longest / n_words AS document_share",
    )
    letter_share = col("class_shares")[CHARACTER_CLASSES.index("letter")]
    profiles = store(candidates.where(letter_share >= rules.min_letter_share))
    release(counts)
    return profiles


def _collect_top_profiles(
    profiles: DataFrame, rules: QualityRules
) -> list[LanguageProfile]:
    eligible = profiles.where(col("document_share") <= rules.max_document_share)
    largest = eligible.orderBy(desc("n_words"), "lang").limit(rules.n_main_languages)
    return [
        LanguageProfile(*row)
        for row in largest.select(*LanguageProfile._fields).collect()
    ]


def _iter_profile_distances(
    texts: Texts, class_counts: np.ndarray, profiles: Sequence[LanguageProfile]
) -> Iterator[np.ndarray]:
    """Yield the texts' character class distances and word distances from each profile."""
    words = texts.lower().words()
    profile_hashes = [
        Texts.of(pa.array(profile.words, pa.binary())).words().hashes()
        for profile in profiles
    ]
    vocab = pd.Index(
        arrays.distinct(np.concatenate([np.empty(0, np.uint64), *profile_hashes]))
    )
    vocab_ids = vocab.get_indexer(words.hashes())
    positions = np.flatnonzero(vocab_ids >= 0)
    for profile, hashes in zip(profiles, profile_hashes):
        n_bins = len(hashes) + 1
        bins = pd.Index(hashes).get_indexer(vocab) % n_bins
        word_counts = _compute_histograms(
            positions.searchsorted(words.bounds), bins[vocab_ids[positions]], n_bins
        )
        word_counts[:, -1] += words.counts() - word_counts.sum(1)
        histograms = (class_counts, profile.class_shares), (
            word_counts,
            profile.word_shares,
        )
        yield np.array(
            [jensen_shannon_distance(n, np.array(shares)) for n, shares in histograms]
        )


def _compare_to_profiles(
    texts: Texts,
    class_counts: np.ndarray,
    main_profiles: Sequence[LanguageProfile],
    row_profiles: pa.StructArray,
) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Yield each language, the indices of the rows compared with it, and their distances."""
    for profile, distances in zip(
        main_profiles, _iter_profile_distances(texts, class_counts, main_profiles)
    ):
        yield profile.lang, np.arange(texts.n_texts), distances
    lang_codes = (
        row_profiles.flatten()[0].dictionary_encode().indices.fill_null(-1).to_numpy()
    )
    for row_ids in (
        np.flatnonzero(lang_codes == code) for code in range(lang_codes.max() + 1)
    ):
        profile = LanguageProfile(**row_profiles[row_ids[0]].as_py())
        lang_texts = Texts.of(texts.to_arrow().take(row_ids))
        yield profile.lang, row_ids, *_iter_profile_distances(
            lang_texts, class_counts[row_ids], [profile]
        )


def apply_quality_rules(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, distances from the nearest language and ``kept`` flag.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words``. A text is kept unless it is short or repetitive (``base_failed``), or too
    far from both its own language and all main languages. Ties for the nearest language go to the
    larger main language. With no profile to compare against, only the count-based rules apply.

    A text whose ``lang`` has no profile is exempt from the word test, because the common words of
    other languages say nothing about it. If there is no ``lang`` column, no text is exempt.

    A null text is treated as empty and fails. Each text is processed whole by a single task, which
    needs tens of times the text's size in memory. Every row gets a result, regardless of its id.
    """
    main_profiles = _collect_top_profiles(profiles, rules)

    def evaluate_texts(
        texts: Texts, row_profiles: pa.StructArray, is_exempt: pa.Array
    ) -> ColumnData:
        metrics = _compute_count_metrics(texts, rules)
        class_counts = _count_char_classes(texts)
        limits = rules.limits(class_counts.sum(1), metrics["n_words"])
        limits[1, is_exempt.to_numpy(zero_copy_only=False)] = np.inf
        nearest_lang = np.full(texts.n_texts, None)
        distances = np.zeros((2, texts.n_texts))
        best_cost = np.full(texts.n_texts, np.inf)
        for lang, row_ids, lang_distances in _compare_to_profiles(
            texts, class_counts, main_profiles, row_profiles
        ):
            # Prefer a language within the thresholds over a closer one that exceeds them.
            cost = lang_distances.sum(0) + _DISTANCE_SENTINEL * (
                lang_distances > limits[:, row_ids]
            ).any(0)
            is_better = cost < best_cost[row_ids]
            row_ids = row_ids[is_better]
            nearest_lang[row_ids], distances[:, row_ids], best_cost[row_ids] = (
                lang or None,
                lang_distances[:, is_better],
                cost[is_better],
            )
        return metrics | {
            "kept": ~metrics["base_failed"] & (distances <= limits).all(0),
            "nearest_lang": nearest_lang,
            "class_distance": distances[0],
            "word_distance": distances[1],
        }

    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, "
        "nearest_lang string, class_distance double, word_distance double"
    )
    is_main = col("lang").isin([profile.lang for profile in main_profiles])
    other_profiles = profiles.where(~is_main).select(
        "lang", struct(*LanguageProfile._fields).alias("own")
    )
    joined = skew_join(
        docs.select("doc_id", "text", _language_column(docs)),
        other_profiles,
        "lang",
        "left",
    )
    is_exempt = lit("lang" in docs.columns) & ~is_main & col("own").isNull()
    result = apply_text_udf(evaluate_texts, schema, "text", "own", "is_spared")
    return joined.withColumn("is_spared", is_exempt).select("doc_id", result)
