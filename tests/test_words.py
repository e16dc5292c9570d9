"""Tests for word counts, word contexts and crawl pages. All texts are synthetic."""

import random
from collections import Counter
from datetime import date

import pytest
from hypothesis import given, strategies
from hypothesis import settings as hypothesis_settings

from lodesift.operators import contexts, pages, words
from tests import brute_force
from tests.helpers import collect_as_dict, rows, table

WORDS_AFTER_I_FEEL = {
    "I feel GOOD, and i feel good.": ("good", "good"),
    "i feel i feel fine": ("i", "fine"),
    "hi feel bad": (),
    "i feelings ok": (),
    "i feel  spaced": (),
    "i feel\u00a0joined": (),
    "i feel\ttabbed": ("tabbed",),
    "i feel\nnext": (),
    "i feel café": ("caf",),
    "i feel élan": (),
    "éi feel odd": ("odd",),
    "i feel don't": ("don",),
    "😀i feel 100_x!": ("100_x",),
    "": (),
    None: (),
}


def make_lines_df(spark, texts):
    return table(spark, "line_text string", [(text,) for text in texts])


def test_tokenization_keeps_punctuation_and_splits_on_ascii_whitespace_only(spark):
    texts = [
        (1, "Rain, rain\v\tRAIN\r\nÉté"),
        (2, "rain\u00a0rain  rain"),
        (3, None),
        (4, " \f "),
    ]
    documents_df = table(spark, "doc_id long, text string", texts)
    expected = {"rain,": 1, "rain": 3, "été": 1, "rain rain": 1}
    assert collect_as_dict(words.word_count(documents_df)) == expected
    assert collect_as_dict(words.term_counts(documents_df))[1, "rain"] == 2


def test_counts_are_merged_before_min_count_filter(spark):
    first_df = table(spark, "word string, n long", [("good", 20), ("bad", 30)])
    second_df = table(spark, "word string, n long", [("good", 15), ("sad", 29)])
    assert collect_as_dict(words.filter_by_min_count(first_df, 30)) == {"bad": 30}
    merged_df = words.merge_counts(first_df, second_df)
    assert collect_as_dict(words.filter_by_min_count(merged_df, 30)) == {
        "good": 35,
        "bad": 30,
    }


@pytest.mark.parametrize("n_tasks", [1, 8, 300])
def test_heavy_hitters_stay_within_error_bounds_when_sketch_overflows(spark, n_tasks):
    rng = random.Random(0)
    tokens = [f"w{int(rng.paretovariate(0.1))}" for _ in range(60_000)]
    exact_counts = Counter(tokens)
    threshold = len(tokens) / 100
    lines_df = make_lines_df(
        spark,
        [" ".join(tokens[start : start + 50]) for start in range(0, len(tokens), 50)],
    )
    estimates = collect_as_dict(
        words.find_heavy_hitters(
            lines_df.repartition(n_tasks), share=0.01, text="line_text"
        )
    )
    assert len(exact_counts) > 20_000
    assert {word for word, n in exact_counts.items() if n >= threshold} <= set(
        estimates
    )
    assert all(exact_counts[word] >= threshold / 2 for word in estimates)
    assert all(
        abs(estimate - exact_counts[word]) <= threshold / 4
        for word, estimate in estimates.items()
    )


@pytest.mark.parametrize("texts", [[], ["", None]])
def test_heavy_hitters_are_empty_for_input_without_words(spark, texts):
    assert (
        rows(words.find_heavy_hitters(make_lines_df(spark, texts), text="line_text"))
        == []
    )


def test_extracts_words_after_phrase(spark):
    result_df = make_lines_df(spark, WORDS_AFTER_I_FEEL).withColumn(
        "words", contexts.matches()
    )
    assert collect_as_dict(result_df) == WORDS_AFTER_I_FEEL


def test_non_ascii_words_can_be_dropped_instead_of_truncated(spark):
    lines_df = make_lines_df(spark, ["i feel café", "i feel fine — really"])
    assert rows(contexts.extract_context_words(lines_df, non_ascii="drop")) == [
        (1, "fine")
    ]


@pytest.mark.parametrize("max_searched", [64, 0], ids=["searched", "joined"])
@hypothesis_settings(max_examples=4)
@given(seed=strategies.integers(0, 1000))
def test_context_counts_by_phrase_match_brute_force(spark, max_searched, seed):
    phrases = [
        "very very",
        "Very Very",
        "e.g.",
        "a+",
        ":)",
        " so",
        "\\E",
        "même",
        "😀",
        "",
        None,
    ]
    tokens = [
        "very",
        "VERY",
        "e.g.",
        "exg.",
        "a+",
        ":)",
        "so",
        "\\e",
        "même",
        "😀",
        "x_1",
    ]
    separators = [" "] * 8 + ["", "  ", "\t", ", ", "\u00a0"]
    rng = random.Random(seed)
    texts = [
        "".join(rng.choice(tokens) + rng.choice(separators) for _ in range(40))
        for _ in range(30)
    ]
    expected = Counter(
        (phrase, word)
        for phrase in {phrase.lower() for phrase in phrases if phrase}
        for text in texts
        for word in brute_force.words_after(text, phrase)
    )
    phrases_df = table(spark, "phrase string", [(phrase,) for phrase in phrases])
    result_df = contexts.count_context_words_by_phrase(
        make_lines_df(spark, texts), phrases_df, max_searched
    )
    assert collect_as_dict(result_df) == expected


def test_top_next_words_requires_exactly_one_separator(spark):
    lines_df = make_lines_df(spark, ["A b a\tb a c", "a  d, a\u00a0e a"])
    result_df = contexts.top_next_words(lines_df, min_count=3, limit=1)
    assert rows(result_df) == [("a", "b", 1, 2, 2 / 3)]


@pytest.mark.parametrize("lines_per_block", [3, 1000])
def test_body_words_get_host_and_fetch_date_from_warc_headers(spark, lines_per_block):
    records = [
        ["i feel homeless", ""],
        [
            "WARC/1.0",
            "WARC-Target-URI: http://One.Example:80/?next=http://two.example",
            "WARC-Target-URI: http://three.example/",
            "WARC-Date: 2024-09-20T23:59:59Z",
            "Note: i feel overhead",
            "",
            *["filler"] * 9,
            "i feel far",
        ],
        ["WARC/1.0", "WARC-Date: 2024-02-30T00:00:00Z", ""],
        ["WARC-Target-URI: http://in-the-body.example", "i feel lost"],
        ["WARC/1.0", "WARC-Target-URI: http://four.example", "i feel bodiless"],
    ]
    texts = [text for record in records for text in record]
    numbered_lines = [("file", 2 * index, text) for index, text in enumerate(texts)]
    lines_df = table(
        spark,
        "file_path string, line_no long, line_text string",
        reversed(numbered_lines),
    )
    result_df = pages.extract_page_context_words(
        lines_df, lines_per_block=lines_per_block
    )
    assert rows(result_df, "word", "host", "fetch_date") == [
        ("far", "one.example", date(2024, 9, 20)),
        ("lost", None, None),
    ]


def test_audit_crawl_reports_each_discrepancy_type(spark):
    manifest_df = table(
        spark, "file_path string", [("ok",), ("twice",), ("twice",), ("gone",)]
    )
    texts = [("ok", "WARC/1.0"), ("ok", "😀"), ("twice", ""), ("stray", "ab")]
    lines_df = table(spark, "file_path string, line_text string", texts)
    assert rows(pages.audit_crawl(manifest_df, lines_df)) == [
        ("gone", 1, 0, 0, 0, "missing"),
        ("ok", 1, 2, 9, 1, "ok"),
        ("stray", 0, 1, 2, 0, "unlisted"),
        ("twice", 2, 1, 0, 0, "repeated"),
    ]
