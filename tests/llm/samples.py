"""Synthetic test corpora. All text is generated from random syllables."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import table

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "doc variant row start anchor digest spans piece node size score label n kept length offset "
    "serial key keys first component host path rule verdict n_words probabilities"
).split()

_SYLLABLES = "ka lo mi ren tus va ne or pi shu del ba é zo".split()
_FUNCTION_WORDS = "the of and to a in is that it for".split()


def prose(seed: int, n_words: int, function_words=_FUNCTION_WORDS) -> str:
    """Generate sentences in which about a third of the words are Zipf-weighted function words."""
    rng, words = random.Random(seed), []
    weights = [1 / rank for rank in range(1, len(function_words) + 1)]
    for _ in range(n_words):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        if rng.random() < 1 / 3:
            (word,) = rng.choices(function_words, weights)
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.08)
        )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def junk(seed: int, n_words: int) -> str:
    """Generate corrupted prose. The seed selects one of four corruption types."""
    words = prose(seed, n_words).split()
    variants = (
        " ".join(word + "#*$%&"[len(word) % 5] * 3 for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(word for word in words if len(word) > 4),
        " ".join(word for word in words[: n_words // 20] for _ in range(20)),
    )
    return variants[seed % len(variants)]


def make_edge_case_documents() -> list[tuple]:
    """Cover nulls, blanks, duplicate rows and IDs, Unicode, repetition and long texts and words."""
    passage = prose(1, 120)
    long_text = prose(2, 60_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE"),
        (6, passage),
        (6, passage),
        (6, prose(3, 70)),
        (None, passage),
        (None, prose(4, 70)),
        (None, None),
        (-7, f"{prose(5, 30)}\n{passage.replace(' ', '  ')}\n\n{prose(6, 30)}"),
        (
            8,
            "Ünï\u00a0çödé 日本語 🙂\x00x\x1c\u2028 İ ΣΑΣ e\u0301 \u0301a <|endoftext|>\n"
            * 12,
        ),
        (9, "ab " * 400),
        (10, f"{long_text} {passage}"),
        (11, "z" * 70_000),
        (2**62, long_text[100_000:140_000]),
    ]


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal column names."""
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMNS})


def documents(spark: SparkSession, docs: list[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame that also has the colliding columns."""
    return with_colliding_columns(table(spark, DOCS_SCHEMA, docs))


def sort_records(records) -> list[tuple]:
    """Sort tuples in the same order as ``tests.helpers.rows``."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )
