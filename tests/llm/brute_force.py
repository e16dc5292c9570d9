"""Plain Python reference implementations of the operators, over lists of ``(doc_id, text)``."""

import hashlib
import math
import re
from collections import Counter, defaultdict
from itertools import combinations
from urllib.parse import unquote, urlsplit

import numpy as np

from lodesift.llm.quality_rules import character_class

NULL_SORT_KEY = math.inf


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def sliding_windows(symbols, width: int) -> list:
    symbols = symbols if isinstance(symbols, bytes) else tuple(symbols)
    return [symbols[pos : pos + width] for pos in range(len(symbols) - width + 1)]


def merge_windows(starts, width: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent windows into maximal spans. ``starts`` must be ascending."""
    spans = []
    for start in starts:
        span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
        spans.append((span_start, start + width))
    return spans


def remove_spans(symbols, spans) -> list:
    removed_positions = {pos for start, end in spans for pos in range(start, end)}
    return [
        symbol for pos, symbol in enumerate(symbols) if pos not in removed_positions
    ]


def repeated_bytes(docs, width: int) -> list[tuple]:
    """Return each document's ID, size in bytes, removed duplicate spans and remaining bytes."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        window for _, data in encoded_docs for window in sliding_windows(data, width)
    )
    result = []
    for doc_id, data in encoded_docs:
        spans = merge_windows(
            (
                pos
                for pos, w in enumerate(sliding_windows(data, width))
                if counts[w] > 1
            ),
            width,
        )
        result.append(
            (doc_id, len(data), tuple(spans), bytes(remove_spans(data, spans)))
        )
    return result


def repeated_passages(docs, width: int) -> list[tuple]:
    """Return each document's ID, word count, removed duplicate spans and remaining words."""
    ranked_docs = [
        (doc_id, NULL_SORT_KEY if doc_id is None else doc_id, spaced_words(t))
        for doc_id, t in docs
    ]
    min_ranks = {}
    for _, rank, words in ranked_docs:
        for window in sliding_windows(words, width):
            min_ranks[window] = min(rank, min_ranks.get(window, NULL_SORT_KEY))
    result = []
    for doc_id, rank, words in ranked_docs:
        starts = (
            pos
            for pos, window in enumerate(sliding_windows(words, width))
            if min_ranks[window] < rank
        )
        spans = merge_windows(starts, width)
        result.append(
            (doc_id, len(words), tuple(spans), tuple(remove_spans(words, spans)))
        )
    return result


def contamination(docs, items, width: int = 10) -> list[tuple]:
    """Return each document's ID, word count, contaminated word positions and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in sliding_windows(words, min(width, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    result = []
    for doc_id, text in docs:
        words = plain_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for pos, ngram in enumerate(sliding_windows(words, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions |= set(range(pos, pos + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        result.append(
            (
                doc_id,
                len(words),
                tuple(sorted(hit_positions)),
                tuple(sorted(matched_ids - {None})),
            )
        )
    return result


def unigram_scores(docs, training_docs) -> list[tuple]:
    """Return each document's ID, token count, in-vocabulary token count and log10 probability."""

    def tokenize(text):
        return [*spaced_words(lower(text)), None]

    counts = Counter(token for _, text in training_docs for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    result = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        result.append(
            (doc_id, len(token_counts), sum(count > 0 for count in token_counts), score)
        )
    return result


def text_quality_stats(text) -> tuple:
    """Count words, word characters, symbols, duplicate lines and repeated words; flag failure."""
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    counts = Counter(sliding_windows(words, 8))
    spans = merge_windows(
        (
            pos
            for pos, window in enumerate(sliding_windows(words, 8))
            if counts[window] > 1
        ),
        8,
    )
    n_repeated = sum(end - start for start, end in spans)
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    fails_rules = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        fails_rules,
    )


def jensen_shannon_distance(left: Counter, right: Counter) -> float:
    divergence = 0
    for key in left.keys() | right.keys():
        probabilities = left[key] / left.total(), right[key] / right.total()
        divergence += sum(
            p * math.log2(2 * p / sum(probabilities)) / 2 for p in probabilities if p
        )
    return math.sqrt(max(divergence, 0))


def quality_verdicts(docs) -> list[tuple]:
    """Return the ID, verdict, nearest language and both distances per ``(doc_id, text, lang)``."""
    clean_texts_by_lang = defaultdict(list)
    profiles = {}
    eligible_langs = []
    for _, text, lang in docs:
        n_words, _, n_symbols, *_, fails_rules = text_quality_stats(text)
        if not fails_rules and n_symbols <= 0.1 * n_words:
            clean_texts_by_lang[lang].append(text)
    for lang, texts in clean_texts_by_lang.items():
        word_counts = Counter(spaced_words(lower(" ".join(texts))))
        class_counts = Counter(map(character_class, "".join(texts)))
        if (
            word_counts.total() >= 1000
            and 2 * class_counts["letter"] >= class_counts.total()
        ):
            profiles[lang] = (
                class_counts,
                word_counts,
                sorted(word_counts, key=lambda w: (-word_counts[w], w))[:24],
            )
            if all(
                2 * len(spaced_words(text)) <= word_counts.total() for text in texts
            ):
                eligible_langs.append((-word_counts.total(), lang))

    def compare_to_profile(text, lang, check_words):
        class_counts, word_counts, top_words = profiles[lang]
        words = spaced_words(lower(text))
        histograms = (
            Counter(w in top_words and w for w in sample)
            for sample in (words, word_counts.elements())
        )
        class_distance = jensen_shannon_distance(
            Counter(map(character_class, text)), class_counts
        )
        word_distance = jensen_shannon_distance(*histograms)
        noise_factor = 1.5 / (8 * math.log(2))
        is_outlier = len(
            text
        ) >= 100 and class_distance**2 > 0.2**2 + noise_factor * 9 / len(text)
        if check_words and len(words) >= 50:
            is_outlier |= word_distance**2 > 0.25**2 + noise_factor * 24 / len(words)
        return (
            is_outlier,
            class_distance + word_distance,
            lang,
            class_distance,
            word_distance,
        )

    result = []
    top_langs = [lang for _, lang in sorted(eligible_langs)[:8]]
    for doc_id, text, lang in docs:
        candidates = [
            candidate for candidate in (*top_langs, lang) if candidate in profiles
        ]
        is_outlier, _, *nearest = min(
            compare_to_profile(text, candidate, lang in profiles)
            for candidate in candidates
        )
        result.append(
            (doc_id, not is_outlier and not text_quality_stats(text)[-1], *nearest)
        )
    return result


def near_duplicate_groups(
    docs, width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    """Return each document's ID, shingle count and the minimum ID in its connected component."""
    tokenized_docs = [spaced_words(lower(text)) for _, text in docs]
    shingle_sets = [
        set(sliding_windows(words, min(width, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    groups = [{row} for row in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        sizes = sorted((len(shingle_sets[a]), len(shingle_sets[b])))
        if (
            sizes[0]
            and 100 * sizes[0] >= threshold_percent * sizes[1]
            and groups[a] is not groups[b]
        ):
            n_shared = len(shingle_sets[a] & shingle_sets[b])
            if 100 * n_shared >= threshold_percent * (sum(sizes) - n_shared):
                merged = groups[a] | groups[b]
                for row in merged:
                    groups[row] = merged
    min_ids = [
        min({docs[row][0] for row in group} - {None}, default=None) for group in groups
    ]
    return [
        (doc[0], len(shingles), min_id)
        for doc, shingles, min_id in zip(docs, shingle_sets, min_ids)
    ]


def find_phrase_matches(text, phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Return the start position and label of every phrase occurrence."""
    words = plain_words(text)
    return sorted(
        (pos, label)
        for phrase, label in phrases.items()
        for pos, window in enumerate(sliding_windows(words, len(phrase.split())))
        if " ".join(window) == phrase
    )


def template_score(words, template_words, key_phrases, idf, slack: int = 4) -> float:
    """Return a template's best IDF-weighted match score at any offset, or 0 if it is below 0.6."""
    best_score = 0
    phrases = [tuple(plain_words(phrase)) for phrase in key_phrases]
    for start in range(1 - len(template_words) - slack, len(words)):
        region = words[max(start, 0) : start + len(template_words) + slack]
        if all(phrase in sliding_windows(region, len(phrase)) for phrase in phrases):
            matched_words = (
                word
                for pos, word in enumerate(template_words, start)
                if word in words[max(pos, 0) : max(pos + slack + 1, 0)]
            )
            best_score = max(
                best_score,
                sum(map(idf.get, matched_words)) / sum(map(idf.get, template_words)),
            )
    return best_score if best_score >= 0.6 else 0


def url_verdict(url, rules, default: str = "allow") -> tuple:
    """Return the URL's host, path, most specific matching rule and verdict."""

    def apply_rules(host, path, fallback):
        matching_rules = [
            (
                len(domain + prefix),
                len(domain),
                verdict == "block",
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matching_rules, default=(None, fallback))[-2:]

    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    host, path = lower(host), re.split("[?#]", after_scheme[len(host) :])[0]
    segments = []
    for segment in unquote(path).split("/"):
        segments = {"..": segments[:-1], ".": segments}.get(
            segment, [*segments, segment]
        )
    normalized_path = re.sub(
        "/+", "/", "/" + "/".join(segments) + "/" * (segment in (".", ".."))
    )
    normalized_host = (urlsplit(f"//{host}").hostname or "").removesuffix(".")
    return (
        host,
        path,
        *apply_rules(
            host,
            path,
            fallback=apply_rules(normalized_host, normalized_path, default)[1],
        ),
    )


def periodic_runs(words: list[str], min_length: int = 12) -> list[tuple[int, int, int]]:
    """Return the start, length and period of every periodic run by trying each period."""
    word_ids = {word: word_id for word_id, word in enumerate(words)}
    symbols = np.array([word_ids[word] for word in words])
    periods = {}
    for period in range(1, len(words) // 2 + 1):
        is_match = np.r_[False, symbols[period:] == symbols[:-period], False]
        starts, ends = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2).T
        is_long = ends + period - starts >= max(min_length, 2 * period)
        for start, end in zip(starts[is_long].tolist(), ends[is_long].tolist()):
            periods.setdefault((start, end + period - start), period)
    runs = [(*span, period) for span, period in periods.items()]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapsed(words: list[str], runs) -> list[str]:
    return remove_spans(
        words, [(start + period, start + length) for start, length, period in runs]
    )


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_leaf_hash(values) -> str:
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def build_merkle_tree(nodes: list[str]) -> tuple[str, list[list[tuple]]]:
    """Return the root hash and each leaf's proof: one ``(sibling or None, is_left)`` per level."""
    proofs, level = [[] for _ in nodes], 0
    while len(nodes) > 1:
        for leaf_index, proof in enumerate(proofs):
            sibling_index = leaf_index >> level ^ 1
            proof.append(
                (
                    nodes[sibling_index] if sibling_index < len(nodes) else None,
                    sibling_index % 2 == 0,
                )
            )
        nodes, level = [
            sha256(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)
        ], level + 1
    return nodes[0], proofs


def merkle_root_from_proof(digest: str, proof) -> str:
    for sibling, is_left in proof:
        digest = sha256(sibling, digest) if is_left else sha256(digest, sibling or "")
    return digest


def manifest_entries(records) -> list[tuple]:
    """Return the ID, leaf, subroot, root and proof per ``(doc_id, source, lang, n_chars, text)``."""
    shards = defaultdict(list)
    for record in records:
        doc_id, lang = record[0], record[2]
        shard_key = lang is not None, (lang or "").encode()
        shards[shard_key].append((doc_id is not None, doc_id, merkle_leaf_hash(record)))
    sorted_shards = [sorted(shards[shard_key]) for shard_key in sorted(shards)]
    trees = [
        build_merkle_tree([leaf for _, _, leaf in shard]) for shard in sorted_shards
    ]
    root, shard_proofs = build_merkle_tree([subroot for subroot, _ in trees])
    return [
        (doc_id, leaf, subroot, root, (*proof, *shard_proof))
        for shard, (subroot, proofs), shard_proof in zip(
            sorted_shards, trees, shard_proofs
        )
        for (_, doc_id, leaf), proof in zip(shard, proofs)
    ]


def min_sequence_count(lengths, capacity: int, bin_loads: tuple[int, ...] = ()) -> int:
    """Return the optimal bin count by trying each item in every open bin and in a new one."""
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = [(*bin_loads, first)] + [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate(bin_loads)
        if load + first <= capacity
    ]
    return min(
        min_sequence_count(rest, capacity, candidate) for candidate in candidates
    )
