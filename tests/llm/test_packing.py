"""Tests for tokenization and sequence packing: exact round trips and bounds on packing plans."""

import math
import os
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lodesift.llm import tokenizing
from lodesift.llm.packing import assemble_sequences, pack_pieces
from lodesift.llm.packing_plan import (
    find_best_fit_patterns,
    find_exact_patterns,
    plan_patterns,
)
from lodesift.llm.queries import word_vocabulary
from lodesift.llm.tokenizing import ID_DTYPE, Vocabulary, tokenize_into_pieces
from tests.helpers import rows, table
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, sort_records

PIECES_SCHEMA = "doc_id long, piece int, length long"
HISTOGRAM_STRATEGY = st.dictionaries(st.integers(1, 30), st.integers(1, 9))


def byte_vocabulary() -> Vocabulary:
    return Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=50256
    )


@given(HISTOGRAM_STRATEGY)
def test_plan_assigns_every_piece_once_within_capacity(counts):
    patterns = plan_patterns(counts, 30)
    assert (
        Counter(length for pattern in patterns.elements() for length in pattern)
        == counts
    )
    assert all(0 < sum(pattern) <= 30 for pattern in patterns)


@given(HISTOGRAM_STRATEGY)
def test_histogram_best_fit_matches_per_piece_best_fit(counts):
    bin_loads = []
    for length in sorted(Counter(counts).elements(), reverse=True):
        best_load = max((load for load in bin_loads if load + length <= 30), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    assert sorted(map(sum, find_best_fit_patterns(counts, 30).elements())) == sorted(
        bin_loads
    )


def test_plan_is_optimal_for_up_to_six_small_pieces():
    for n_pieces in range(7):
        for lengths in combinations_with_replacement(range(1, 9), n_pieces):
            n_sequences = plan_patterns(Counter(lengths), 8).total()
            assert n_sequences == brute_force.min_sequence_count(lengths, 8), lengths


def test_plan_is_within_one_sequence_of_optimal_when_exact_fits_are_rare():
    rng = random.Random(0)
    for _ in range(200):
        lengths = rng.choices(range(300, 1100), k=8)
        n_sequences = plan_patterns(Counter(lengths), 2048).total()
        assert n_sequences - brute_force.min_sequence_count(lengths, 2048) in (
            0,
            1,
        ), lengths


def test_exact_patterns_fill_gaps_with_up_to_three_available_pieces():
    exact_patterns, remaining = find_exact_patterns(
        {100: 1, 93: 3, 7: 2, 60: 1, 20: 2, 55: 2, 15: 4}, 100
    )
    assert exact_patterns == {
        (100,): 1,
        (93, 7): 2,
        (60, 20, 20): 1,
        (55, 15, 15, 15): 1,
    }
    assert remaining == {93: 1, 55: 1, 15: 1}


def test_exact_complements_beat_best_fit_alone():
    counts = {51: 6, 27: 6, 26: 6, 23: 12}
    assert (
        plan_patterns(counts, 100).total(),
        find_best_fit_patterns(counts, 100).total(),
    ) == (9, 11)


def test_plan_is_no_worse_than_best_fit_on_uniform_lengths():
    counts = Counter(random.Random(0).choices(range(1, 2049), k=1_000))
    assert (
        plan_patterns(counts, 2048).total()
        <= find_best_fit_patterns(counts, 2048).total()
    )


@pytest.mark.parametrize("median", [60, 300, 700])
def test_plan_is_near_optimal_for_billions_of_pieces(median):
    rng = random.Random(0)
    lengths = Counter(
        int(median * rng.lognormvariate(0, 1)) % 2048 + 1 for _ in range(50_000)
    )
    counts = {length: n * 100_003 for length, n in lengths.items()}
    lower_bound = math.ceil(sum(length * n for length, n in counts.items()) / 2048)
    assert plan_patterns(counts, 2048).total() <= 1.001 * lower_bound


@pytest.mark.parametrize(
    "vocabulary, is_forgetful",
    [(word_vocabulary, False), (word_vocabulary, True), (byte_vocabulary, False)],
)
def test_token_ids_round_trip_through_packed_sequences(
    spark, monkeypatch, vocabulary, is_forgetful
):
    if is_forgetful:
        monkeypatch.setattr(tokenizing, "_SLOT_BITS", 3)
        monkeypatch.setattr(tokenizing, "_REMEMBERED_IDS", 50)
    docs = make_edge_case_documents()
    vocabulary = vocabulary()
    tokenizer = Tokenizer.from_file(vocabulary.path)
    expected = []
    docs += [(20, "a " * 62 + "a"), (21, "a " * 63 + "a")]
    for doc_id, text in docs:
        ids = (
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            vocabulary.end_id,
        )
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]
    packed_df = pack_pieces(
        tokenize_into_pieces(documents(spark, docs), vocabulary, 64), 64
    )
    sequences = {
        n: np.frombuffer(ids, ID_DTYPE)
        for n, ids, _ in rows(assemble_sequences(packed_df))
    }
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) == 64
    pieces = packed_df.collect()
    unpacked_ids = (
        tuple(sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in pieces
    )
    assert sort_records(
        (*row[:3], ids) for row, ids in zip(pieces, unpacked_ids)
    ) == sort_records(expected)


def test_packing_is_independent_of_partitioning_and_extra_columns(spark):
    pieces_df = table(spark, PIECES_SCHEMA, [(n, 0, 1 + n * n % 9) for n in range(200)])
    colliding_df = pieces_df.selectExpr(
        "*", "0 AS offset", "0 AS serial", "0 AS rank", "0 AS row"
    )
    packed_df = pack_pieces(colliding_df.repartition(7), 10)
    assert rows(packed_df.drop("serial", "rank", "row")) == rows(
        pack_pieces(pieces_df, 10)
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        rows(
            pack_pieces(
                tokenize_into_pieces(documents(spark, []), word_vocabulary(), 8), 8
            )
        )
        == []
    )


def test_rejects_invalid_piece_lengths_and_vocabulary_config(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            table(
                spark, PIECES_SCHEMA, [(1, 0, 9), (2, 0, 0), (3, 0, None), (4, 0, 8)]
            ),
            8,
        )
    with pytest.raises(ValueError, match="white space"):
        invalid_vocabulary = replace(byte_vocabulary(), splits_at_white_space=True)
        tokenize_into_pieces(documents(spark, []), invalid_vocabulary, 8)
