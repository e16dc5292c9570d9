"""Synthetic baskets, ratings and texts shared across tests."""

import random

# Items are honey, jam, milk, tea, rice, salt and yeast. At minimum support 2, the only frequent
# 4-itemset is {h, j, m, t}. Milk is in 2 of the 3 baskets with {h, j, t}, but in 7 of 10 overall.
BASKETS = ["hjmt", "mr", "hjt", "rs", "hjmty", "m", "mt", "rs", "jm", "mr"]

# Every item except "flat" (zero variance) has mean 3. A and B are T's neighbors, C is negatively
# correlated with T, and D has one co-rater with T. Only u4 has rated two neighbors but not T.
_RATINGS_BY_ITEM = {
    "T": {"u1": 5, "u2": 3, "u3": 1},
    "A": {"u1": 5, "u2": 3, "u3": 1, "u4": 4, "u5": 2},
    "B": {"u1": 4, "u3": 1, "u4": 5, "u6": 2},
    "C": {"u1": 1, "u3": 5, "u4": 3},
    "D": {"u1": 5, "u4": 1},
    "E": {"u1": 2, "u5": 4},
    "flat": {"u1": 4, "u2": 4, "u4": 4},
}

SAMPLE_RATINGS = [
    (user, item, float(rating), 1)
    for item, by_user in _RATINGS_BY_ITEM.items()
    for user, rating in by_user.items()
]
SAMPLE_RATING_LINES = [",".join(map(str, rating)) for rating in SAMPLE_RATINGS]
PREDICTION_FOR_U4 = 3 + 20 / 14


def make_synthetic_texts() -> list[str | None]:
    """Build revision chains of varied text length, near and exact duplicates, and edge cases."""
    rng = random.Random(0)

    def random_word() -> str:
        return "".join(rng.choices("abcdeé😀", k=rng.randint(2, 7)))

    texts = []
    for n_words in (2, 3, 5, 9, 14, 22, 40, 90, 300):
        words = [random_word() for _ in range(n_words)]
        for _ in range(7):
            texts.append(" ".join(words))
            for _ in range(1 + n_words // 25):
                words[rng.randrange(n_words)] += rng.choice("xyz")
    template = " ".join(random_word() for _ in range(30))
    texts += [f"{template} {number}" for number in range(15)] + [
        template[:90],
        template[:110],
    ]
    short_texts = [
        "abcdefgh",
        "abcdefghi",
        "abcde",
        "abcde",
        "aaaaaa",
        "aaaaaaaaa",
        "abcd",
        "abcd",
    ]
    return [
        *texts,
        texts[30],
        texts[30],
        texts[31],
        *short_texts,
        "ABCDE",
        "a\nb\u0301 c",
        "",
        None,
    ]
