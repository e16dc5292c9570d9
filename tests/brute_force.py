"""Brute-force reference implementations and synthetic inputs for testing the library."""

import random
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping
from itertools import combinations


def random_baskets(seed: int, n_baskets: int = 60, n_items: int = 14) -> list[set[str]]:
    """Generate skewed baskets: one item is in most of them, and two contain nearly all items."""
    rng = random.Random(seed)
    items = [
        "0439",
        "439",
        "a",
        "A",
        "é",
        "😀",
        *map("item{}".format, range(n_items - 6)),
    ]
    weights = [1 / (rank + 1) for rank in range(n_items)]
    baskets = [
        set(rng.choices(items, weights, k=rng.randint(1, 8))) for _ in range(n_baskets)
    ]
    return [*baskets, set(items), set(items[1:]), baskets[0]]


def supports(
    baskets: Iterable[set[str]], max_size: int, minimum: int = 1
) -> dict[tuple, int]:
    """Return the support of each itemset of up to ``max_size`` items that reaches ``minimum``."""
    counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, max_size + 1)
        for itemset in combinations(sorted(basket), size)
    )
    return {itemset: count for itemset, count in counts.items() if count >= minimum}


def shingles(text: str | None, length: int = 5) -> set[str]:
    """Return the set of character shingles of the given length."""
    return {
        text[start : start + length] for start in range(len(text or "") - length + 1)
    }


def jaccard_pairs(
    sets: Mapping[int, set], threshold: float
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair of non-empty sets that meets the threshold."""
    non_empty_keys = sorted(key for key in sets if sets[key])
    pairs = combinations(non_empty_keys, 2)
    scores = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in pairs}
    return {pair: score for pair, score in scores.items() if score >= threshold}


def connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> list[tuple]:
    """Return each node with the minimum node and the size of its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return sorted(
        (node, min(component), len(component)) for node, component in components.items()
    )


def words_after(text: str, phrase: str) -> list[str]:
    """Return the word after each occurrence of a phrase by scanning every position."""
    word_chars = set("abcdefghijklmnopqrstuvwxyz0123456789_")
    matches = []
    text = f"\n{text.lower()}\n\n"
    for start in range(1, len(text)):
        if text.startswith(phrase, start) and text[start - 1] not in word_chars:
            word_start = word_end = start + len(phrase) + 1
            while text[word_end] in word_chars:
                word_end += 1
            if text[word_start - 1] in " \t\v\f" and word_end > word_start:
                matches.append(text[word_start:word_end])
    return matches
