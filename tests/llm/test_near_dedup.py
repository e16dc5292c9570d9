"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, avg

from lodesift.llm import lsh_forest
from lodesift.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from lodesift.llm.shingle_sets import (
    BRANCH_BITS,
    BRANCH_LEVELS,
    SimilarityConfig,
    compute_sketch,
)
from tests.helpers import rows, table
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    sort_records,
    prose,
)


def make_numbered_words(start: int, count: int) -> str:
    return " ".join(f"w{n}" for n in range(start, start + count))


def make_borderline_docs() -> list[tuple]:
    """Return a pair at the similarity threshold, a pair just below it, and a long revision chain."""
    pairs = [
        make_numbered_words(0, 104),
        make_numbered_words(0, 79),
        make_numbered_words(500, 104),
        make_numbered_words(500, 78),
    ]
    chain = [make_numbered_words(1000 + 12 * step, 104) for step in range(20)]
    return list(enumerate(pairs, 100)) + [
        (200 + 7 * n % 20, text) for n, text in enumerate(chain)
    ]


def make_near_duplicate_docs(n_docs: int) -> list[tuple]:
    """Return revisions of a text, without the original. Many have few or no near duplicates."""
    return [
        (n, replace_random_words(prose(0, 150), n, 1 + n % 6)) for n in range(n_docs)
    ]


def test_groups_match_brute_force_on_edge_case_and_borderline_rows(spark):
    docs = make_edge_case_documents() + make_borderline_docs()
    actual = rows(find_near_duplicate_groups(documents(spark, docs)))
    assert actual == sort_records(brute_force.near_duplicate_groups(docs))
    assert [row[2] for row in actual if row[0] in (101, 103, 213)] == [100, 103, 200]


def test_groups_match_brute_force_in_dense_cluster(spark, small_tiles):
    docs = make_near_duplicate_docs(90)
    groups_df = find_near_duplicate_groups(
        documents(spark, docs), SimilarityConfig(region_size=2)
    )
    assert rows(groups_df) == sort_records(brute_force.near_duplicate_groups(docs))


@pytest.mark.parametrize("size", [4, 100])
def test_pairs_at_threshold_share_roots_at_expected_rate(spark, size):
    n_words = size + 4, 3 * size // 4 + 4
    doc_sets = [
        [(n, make_numbered_words(200 * n, count)) for n in range(2_000)]
        for count in n_words
    ]
    left_df, right_df = (
        documents(spark, docs).select(
            "doc_id", compute_sketch("text", SimilarityConfig())
        )
        for docs in doc_sets
    )
    shared_df = left_df.join(right_df, "doc_id").select(
        F.size(array_intersect(left_df.roots, right_df.roots)).alias("n")
    )
    min_shared, mean_shared = shared_df.agg(F.min("n"), avg("n")).first()
    assert min_shared > 0 and mean_shared == pytest.approx(
        SimilarityConfig.n_trees * 0.75**4, rel=0.03
    )


def test_dense_root_uses_longer_prefix_than_sparse_root(spark):
    top_level_shift = BRANCH_BITS * (BRANCH_LEVELS - 1)
    sparse = [(node, 10, 1, node << top_level_shift, 3) for node in range(3)]
    dense = [
        (node, 10, 2, node // 3 << top_level_shift | node, 6) for node in range(3, 9)
    ]
    schema = "node long, size long, root long, branch long, n_leaves long"
    leaves_df = table(spark, schema, sparse + dense).selectExpr(
        "*", "least(node, 7) AS component"
    )
    actual = rows(
        lsh_forest.find_forest_candidates(leaves_df, SimilarityConfig(region_size=3)),
        "node_a",
        "node_b",
    )
    region_pairs = [
        pair for start in (0, 3, 6) for pair in combinations(range(start, start + 3), 2)
    ]
    assert actual == sorted({*region_pairs, (5, 6)} - {(7, 8)})


def test_prefix_filter_finds_all_similar_pairs_across_components(spark):
    docs = make_near_duplicate_docs(40) + make_borderline_docs()
    shingles = {
        node: set(brute_force.sliding_windows(text.lower().split(), 5))
        for node, text in docs
    }
    component = {node: 0 if node < 20 else node for node in shingles}
    records = [
        (node, component[node], len(shingles[node]), text) for node, text in docs
    ]
    texts_df = table(
        spark, "node long, component long, size long, text string", records
    )
    candidates = lsh_forest.find_prefix_filter_candidates(texts_df, SimilarityConfig())
    candidates = {tuple(sorted(pair)) for pair in rows(candidates, "node_a", "node_b")}
    cross_component_pairs = [
        (a, b)
        for a, b in combinations(sorted(shingles), 2)
        if component[a] != component[b]
    ]
    similar_pairs = {
        (a, b)
        for a, b in cross_component_pairs
        if 4 * len(shingles[a] & shingles[b]) >= 3 * len(shingles[a] | shingles[b])
    }
    assert similar_pairs <= candidates <= set(cross_component_pairs)
    assert len(candidates) < len(cross_component_pairs) / 3


@pytest.mark.parametrize(
    "docs, kept",
    [
        ([], []),
        (
            [
                (2, "a b"),
                (1, "A  B"),
                (1, "A  B"),
                (None, "a b"),
                (None, "c"),
                (3, None),
                (4, ""),
            ],
            [(None, "c"), (1, "A  B"), (3, None), (4, "")],
        ),
    ],
    ids=["empty", "odd rows"],
)
def test_drop_near_duplicates_keeps_one_row_per_group(spark, docs, kept):
    assert rows(drop_near_duplicates(documents(spark, docs))) == rows(
        documents(spark, kept)
    )
