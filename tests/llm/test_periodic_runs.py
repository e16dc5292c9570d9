"""Tests for periodic runs and convolution matching against brute force over all periods and shifts."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lodesift.llm import convolution
from lodesift.llm.periodic_runs import find_periodic_runs, longest_run
from tests.helpers import rows
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, sort_records, prose


def make_repetitive_texts() -> list[str]:
    """Return tandem repeats of many periods and offsets, nested repeats, and run-rich sequences."""
    rng, texts = random.Random(0), []
    for period in range(1, 140):
        repeat_unit = [f"w{i}" for i in range(period)]
        for length_delta in (-1, 0):
            run_words = (repeat_unit * 12)[: max(12, 2 * period) + length_delta]
            texts.append(
                " ".join([f"x{n}" for n in range(rng.randrange(40))] + run_words)
            )
    previous, fibonacci = "a", "ab"
    while len(fibonacci) < 900:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(2100))
    sequences = [
        fibonacci,
        thue_morse,
        ("a" * 70 + "b") * 5,
        (("ab" * 7 + "c") * 3 + "d") * 4,
    ]
    sequences += [
        "".join(rng.choices("ab", [9, 1 + n % 9], k=n)) for n in range(0, 400, 5)
    ]
    return texts + [" ".join(text) for text in sequences]


def collect_periodic_runs(spark, docs, *args):
    results = find_periodic_runs(documents(spark, docs), *args).collect()
    collapsed_words = [brute_force.spaced_words(row.collapsed) for row in results]
    assert [row.n_words - row.n_dropped for row in results] == list(
        map(len, collapsed_words)
    )
    return sort_records(
        (row.doc_id, list(map(tuple, row.runs)), words)
        for row, words in zip(results, collapsed_words)
    )


def expected_periodic_runs(docs, *args):
    tokenized_docs = [(doc_id, brute_force.spaced_words(text)) for doc_id, text in docs]
    results = [
        (doc_id, brute_force.periodic_runs(words, *args), words)
        for doc_id, words in tokenized_docs
    ]
    return sort_records(
        (doc_id, runs, brute_force.collapsed(words, runs))
        for doc_id, runs, words in results
    )


@given(
    st.integers(1, 6),
    st.integers(1, 64),
    st.sampled_from([1, 40_000, 2**31 - 1]),
    st.randoms(),
)
def test_match_blocks_agrees_with_direct_comparison(log2_size, width, max_value, rng):
    size, width = 1 << log2_size, min(width, 1 << log2_size)
    windows = np.array([rng.choices([0, max_value], [1, 5], k=3) for _ in range(size)])
    blocks = windows[size - width :]
    expected = [
        (windows[shift : shift + width] == blocks).all(0)
        for shift in range(size - width + 1)
    ]
    np.testing.assert_array_equal(convolution.match_blocks(blocks, windows), expected)


def test_sum_divisible_by_one_ntt_prime_is_not_a_match():
    prime, _ = convolution._NTT_FIELDS[0]
    remainder, values = prime, []
    while remainder:
        values.append(int(remainder**0.5))
        remainder -= values[-1] ** 2
    block = np.array(values)[:, None]
    assert (block**2).sum() == prime
    assert not convolution.match_blocks(block, np.zeros((16, 1), int)).any()


@pytest.mark.parametrize("min_length", [2, 12, 33])
def test_runs_match_brute_force_on_repetitive_texts(spark, min_length):
    docs = list(enumerate(make_repetitive_texts()))
    assert collect_periodic_runs(spark, docs, min_length) == expected_periodic_runs(
        docs, min_length
    )


def test_runs_match_brute_force_on_edge_cases(spark):
    assert collect_periodic_runs(
        spark, make_edge_case_documents()
    ) == expected_periodic_runs(make_edge_case_documents())


def test_runs_do_not_cross_document_boundaries(spark):
    docs_df = documents(spark, [(n, "la " * 11) for n in range(50)]).coalesce(1)
    assert set(rows(find_periodic_runs(docs_df), "runs", "n_dropped")) == {((), 0)}


def test_collapsing_keeps_one_period_and_surrounding_whitespace(spark):
    docs_df = documents(
        spark, [(1, " So:\n" + "again and\t" * 7 + "again.\n\nEnd"), (2, None)]
    )
    assert rows(find_periodic_runs(docs_df)) == [
        (1, 17, ((1, 14, 2),), 12, " So:\nagain and\tagain.\n\nEnd"),
        (2, 0, (), 0, ""),
    ]


def test_longest_run_breaks_ties_by_earliest_start(spark):
    docs_df = documents(spark, [(1, "a " * 12 + "b c " * 7 + "d " * 14), (2, "no run")])
    longest_df = find_periodic_runs(docs_df).select("doc_id", longest_run("runs"))
    assert rows(longest_df) == [(1, (12, 14, 2)), (2, None)]


def test_very_long_runs_are_not_truncated(spark):
    docs = [
        (1, "a " * 200_000),
        (2, ("a " * 50_000 + "b ") * 2),
        (3, f"{prose(1, 70_000)} " * 2),
    ]
    actual = rows(find_periodic_runs(documents(spark, docs)), "doc_id", "runs")
    assert actual == [
        (1, ((0, 200_000, 1),)),
        (2, ((0, 50_000, 1), (0, 100_002, 50_001), (50_001, 50_000, 1))),
        (3, ((0, 140_000, 70_000),)),
    ]


def test_empty_input_produces_no_runs(spark):
    assert collect_periodic_runs(spark, []) == []
