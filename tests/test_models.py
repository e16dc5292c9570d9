"""Tests for trained models using closed-form solutions, holdout accuracy and synthetic clusters."""

import random

import numpy as np
import pytest
from lodesift.models.inverted_file import CoarseQuantizer
from lodesift.models.neighbor_weights import learn_neighbor_weights
from lodesift.models.next_items import fit_next_items
from lodesift.models.word_vectors import (
    CELLS_PER_WORD,
    find_candidate_neighbors,
    find_nearest_words,
)
from lodesift.operators.neighbors import all_similarities, top_k_neighbors
from lodesift.operators.ratings import RatingMatrix
from lodesift.queries.neighbors_sql import HOLDOUT_SPLIT_CTE
from lodesift.scale.scratch import materialize
from tests.comparison import connect_duckdb
from tests.helpers import RATINGS_SCHEMA, rows, settings, table

VECTORS_SCHEMA = "word long, vector array<double>"


def make_two_cluster_ratings(n_users=60, n_items=12, density=0.7):
    """Build noisy ratings where even users prefer even items and odd users prefer odd items."""
    rng = random.Random(0)
    return [
        (
            f"u{user}",
            f"i{item}",
            (1.5 if (user + item) % 2 else 4.5) + rng.uniform(-0.5, 0.5),
            1,
        )
        for user in range(n_users)
        for item in range(n_items)
        if rng.random() < density
    ]


def load_held_out_split(data_dir):
    with connect_duckdb(data_dir) as conn:
        splits = ("training", "held_out")
        return [
            conn.sql(f"WITH {HOLDOUT_SPLIT_CTE} FROM {split}").df() for split in splits
        ]


def test_neighbor_weights_match_closed_form_ridge_solution(spark):
    matrix = RatingMatrix.of(table(spark, RATINGS_SCHEMA, make_two_cluster_ratings()))
    centered = matrix.cells.toPandas().pivot(
        index="user_id", columns="item_id", values="centred"
    )
    actual = learn_neighbor_weights(
        matrix, top_k_neighbors(all_similarities(matrix), 3)
    ).toPandas()
    assert len(actual) == 36
    for target, weights in actual.groupby("target_id"):
        raters = centered.dropna(subset=target).fillna(0)
        x = raters[weights["item_id"]].to_numpy()
        y = raters[target].to_numpy()
        expected = np.linalg.solve(x.T @ x + 10 * np.eye(3), x.T @ y)
        assert list(weights["weight"]) == pytest.approx(expected)


@pytest.mark.parametrize("n_words, share_met", [(8_000, 0.15), (64_000, 0.08)])
def test_nearest_word_search_has_high_recall_without_full_vocabulary_scan(
    spark, n_words, share_met
):
    rng = np.random.default_rng(0)
    points = np.repeat(rng.normal(size=(n_words // 8, 24)), 8, axis=0)
    points += 0.6 * rng.normal(size=(n_words, 24))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = materialize(table(spark, VECTORS_SCHEMA, enumerate(points.tolist())))
    queries_df = vectors_df.where("word % 100 = 0")
    exact_neighbors = {
        n: np.argsort(-points @ points[n])[1:6] for n in range(0, n_words, 100)
    }
    actual = rows(find_nearest_words(vectors_df, queries_df), "word", "neighbor")
    assert sum(
        neighbor in exact_neighbors[word] for word, neighbor in actual
    ) >= 0.95 * 5 * len(exact_neighbors)
    assert find_candidate_neighbors(
        vectors_df, queries_df
    ).count() < share_met * n_words * len(exact_neighbors)
    assert (
        CoarseQuantizer.fit(vectors_df).assign(vectors_df, CELLS_PER_WORD).count()
        == 2 * n_words
    )


def test_small_or_empty_vocabulary_is_searched_exhaustively(spark):
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [-1.0, 0.0])]
    )
    assert rows(find_nearest_words(vectors_df, vectors_df.limit(1))) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, -1.0),
    ]
    assert rows(find_nearest_words(table(spark, VECTORS_SCHEMA, []), vectors_df)) == []


def test_short_recommendation_lists_are_padded_with_popular_items(spark):
    baskets = {"p": "ab", "q": "abc", "r": "a", "s": "d", "t": "abcd"}
    interactions = [(user, item) for user, items in baskets.items() for item in items]
    interactions_df = table(spark, "user_id string, item_id string", interactions)
    recommendations = rows(
        fit_next_items(interactions_df).recommend(interactions_df, limit=3),
        "user_id",
        "rank",
        "item_id",
    )
    items_by_user = {
        user: "".join(item for user_id, _, item in recommendations if user_id == user)
        for user in baskets
    }
    assert items_by_user == {"p": "cd", "q": "d", "r": "bcd", "s": "abc", "t": ""}
