"""Column expressions that split text into words, contexts, shingles and fields."""

from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
    when,
)

SHINGLE_LENGTH = 5

# Character classes for a context word and for the single separator between it and the preceding
# phrase (ASCII whitespace other than a line break).
WORD_CHAR = "[a-z0-9_]"
WORD_SEPARATOR = r"[ \t\x0B\f]"

NonAsciiMode = Literal["truncate", "drop"]
_WORD_CONTINUATION_PATTERNS = {"truncate": WORD_CHAR, "drop": r"[\p{L}\p{N}_]"}


def _find_all(text: Column | str, pattern: str, group: int = 1) -> Column:
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace into lowercase tokens, keeping punctuation attached."""
    return _find_all(lower(text), r"\S+", group=0)


def extract_words(text: Column | str) -> Column:
    """Extract every maximal run of word characters from the lowercased text."""
    return _find_all(lower(text), f"{WORD_CHAR}+", group=0)


def extract_words_after(
    lower_text: Column, phrase: str, non_ascii: NonAsciiMode = "truncate"
) -> Column:
    """Extract the word after each occurrence of the literal ``phrase`` in lowercase text, in order.

    Matches are zero-width, so occurrences may chain ("i feel i feel ok") and overlap. A word is
    truncated at its first non-ASCII letter, or skipped with ``non_ascii="drop"``.
    """
    if not phrase:
        raise ValueError("the phrase must not be empty")
    if non_ascii not in _WORD_CONTINUATION_PATTERNS:
        raise ValueError(f"non_ascii must be 'truncate' or 'drop', not {non_ascii!r}")
    phrase = phrase.lower()
    escaped_phrase = "".join(f"\\x{{{ord(character):x}}}" for character in phrase)
    continuation = _WORD_CONTINUATION_PATTERNS[non_ascii]
    pattern = f"(?<!{continuation})(?={escaped_phrase}{WORD_SEPARATOR}({WORD_CHAR}++)(?!{continuation}))"
    # Most crawl lines do not contain the phrase, and a substring check is far cheaper than the regex.
    return when(lower_text.contains(phrase), _find_all(lower_text, pattern)).otherwise(
        array()
    )


def extract_phrase_contexts(lower_text: Column, phrase_length: int) -> Column:
    """Extract each candidate phrase of ``phrase_length`` characters with its separator and next word."""
    return _find_all(
        lower_text,
        f"(?s)(?<!{WORD_CHAR})(?=(.{{{phrase_length}}}{WORD_SEPARATOR}{WORD_CHAR}++)).",
    )


def extract_bigrams(text: Column | str) -> Column:
    """Extract each pair of words with exactly one separator between them, as ``"first second"``."""
    normalized = regexp_replace(lower(text), r"[\t\x0B\f]", " ")
    return _find_all(
        normalized, f"(?<!{WORD_CHAR})(?=({WORD_CHAR}++ {WORD_CHAR}++)){WORD_CHAR}++"
    )


def shingles(
    text: Column | str, length: int = SHINGLE_LENGTH, skip_first: bool = False
) -> Column:
    """Return the distinct substrings of ``length`` code points. Null and shorter texts have none.

    A single regex scans the text once. Taking a substring at each position would decode the text
    from the start every time.
    """
    if skip_first:
        text = substr(text, lit(2))
    return array_distinct(
        _find_all(coalesce(text, lit("")), f"(?s)(?=(.{{{length}}})).")
    )


def trim_field(field: Column) -> Column:
    """Trim leading and trailing spaces and tabs from a field of a comma-separated line."""
    return btrim(field, lit(" \t"))
