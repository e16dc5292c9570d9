"""Test shingling, MinHash signatures and similarity search against all-pairs comparison."""

import random
from itertools import combinations
from statistics import mean

import pytest

from lodesift.functions.minhash import choose_band_width
from lodesift.functions.text import shingles
from lodesift.operators import documents
from lodesift.plans.documents import SignatureIndex, compare_documents
from lodesift.sources.results import Run
from tests import brute_force
from tests.helpers import collect_as_dict, find_single_path, rows, settings, table
from tests.samples import make_synthetic_texts

TEXTS = make_synthetic_texts()
SHINGLE_SETS = {doc_id: brute_force.shingles(text) for doc_id, text in enumerate(TEXTS)}
COLLECTION_IDS = [None if doc_id % 11 == 0 else doc_id // 45 for doc_id in SHINGLE_SETS]


@pytest.fixture(scope="module")
def corpus(spark):
    schema = "doc_id long, collection_id long, text string"
    return table(spark, schema, zip(SHINGLE_SETS, COLLECTION_IDS, TEXTS))


def test_char_shingles_are_code_point_substrings(corpus):
    expected = sorted(
        (doc_id, shingle) for doc_id in SHINGLE_SETS for shingle in SHINGLE_SETS[doc_id]
    )
    assert rows(documents.char_shingles(corpus)) == expected


def test_skip_first_omits_first_shingle(spark):
    texts_df = table(spark, "text string", [("😀bcd",), ("abc",), ("aaaa",)])
    actual = collect_as_dict(
        texts_df.withColumn("shingles", shingles("text", 3, skip_first=True))
    )
    assert actual == {"😀bcd": ("bcd",), "abc": (), "aaaa": ("aaa",)}


def test_minhash_signature_depends_only_on_shingle_set(corpus):
    signatures_df = documents.compute_minhash_signatures(corpus)
    assert collect_as_dict(signatures_df, "doc_id", "n_shingles") == {
        n: len(s) for n, s in SHINGLE_SETS.items() if s
    }
    signatures = collect_as_dict(signatures_df, "doc_id", "signature")
    long_signatures = collect_as_dict(
        documents.compute_minhash_signatures(corpus.repartition(3), 256),
        "doc_id",
        "signature",
    )
    assert signatures == {
        doc_id: signature[:100] for doc_id, signature in long_signatures.items()
    }
    assert signatures[TEXTS.index("aaaaaa")] == signatures[TEXTS.index("aaaaaaaaa")]


def test_compares_all_pairs_within_collection_with_accurate_estimates(
    corpus, small_tiles, tmp_path
):
    pairs_df = compare_documents(corpus, Run.start(str(tmp_path), "corpus"))
    expected = {
        (a, b): (
            len(SHINGLE_SETS[a] & SHINGLE_SETS[b]) / len(union)
            if (union := SHINGLE_SETS[a] | SHINGLE_SETS[b])
            else None
        )
        for a, b in combinations(SHINGLE_SETS, 2)
        if COLLECTION_IDS[a] is not None and COLLECTION_IDS[a] == COLLECTION_IDS[b]
    }
    assert collect_as_dict(pairs_df, "doc_a", "doc_b", "jaccard") == expected
    estimates = collect_as_dict(
        pairs_df.dropna(subset="estimate"), "doc_a", "doc_b", "estimate"
    )
    assert estimates.keys() == {
        (a, b) for a, b in expected if SHINGLE_SETS[a] and SHINGLE_SETS[b]
    }
    errors = [
        abs(estimates[pair] - expected[pair])
        for pair in estimates
        if expected[pair] > 0.2
    ]
    assert max(errors) < 0.2 and mean(errors) < 0.05
    assert find_single_path(tmp_path, "signatures_corpus_*").is_dir()


def test_lsh_band_width_increases_with_threshold():
    assert [
        choose_band_width(256, threshold, 0.01) for threshold in (0.7, 0.8, 1.0)
    ] == [6, 8, 256]
    with pytest.raises(ValueError, match="too few"):
        choose_band_width(4, 0.1, 0.01)


def test_signature_index_matches_and_adds_new_documents_idempotently(
    spark, corpus, tmp_path
):
    existing_df, new_df = (corpus.filter(f"doc_id % 2 = {parity}") for parity in (0, 1))
    similar_pairs = brute_force.jaccard_pairs(SHINGLE_SETS, 0.7).items()
    expected = {
        (a, b) if a % 2 else (b, a): score
        for (a, b), score in similar_pairs
        if (a + b) % 2
    }
    index = SignatureIndex(spark, str(tmp_path))
    index.add(existing_df)
    actual = collect_as_dict(index.match_and_add(new_df, corpus))
    assert actual.items() <= expected.items() and len(actual) >= 0.98 * len(expected)
    assert collect_as_dict(index.match_and_add(new_df, corpus)) == actual
    assert rows(index.table.read(), "doc_id") == [
        (doc_id,) for doc_id in SHINGLE_SETS if SHINGLE_SETS[doc_id]
    ]
