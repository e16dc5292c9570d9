"""Test rating deduplication, item similarity and prediction on a small, hand-checkable matrix."""

import math
import random
from itertools import combinations_with_replacement

import pytest

from lodesift.operators import neighbors
from lodesift.operators.activity import Activity
from lodesift.operators.ratings import (
    RatingMatrix,
    center_ratings,
    hold_out_latest,
    item_means,
    get_target_ratings,
    item_statistics,
    get_latest_ratings,
)
from lodesift.operators.strong_pairs import sample_rating_lists, find_similar_pairs
from lodesift.queries.common import load_rating_matrix
from lodesift.queries.common_sql import item_model_ctes
from lodesift.queries.neighbors import strong_item_pairs
from lodesift.scale import links
from lodesift.scale.scratch import materialize
from lodesift.sources.reports import read_rating_reports, write_rating_reports
from tests import brute_force
from tests.comparison import connect_duckdb
from tests.helpers import (
    LARGE_INPUT_CONF,
    RATINGS_SCHEMA,
    get_final_plan,
    collect_as_dict,
    read_report_lines,
    rows,
    settings,
    shuffles,
    table,
)
from tests.samples import SAMPLE_RATINGS


def make_targets_df(spark, *item_ids):
    return table(spark, "item_id string", [(item_id,) for item_id in item_ids])


def exact_pairs(matrix):
    return neighbors.all_similarities(matrix).filter("target_id < item_id")


@pytest.fixture(scope="module")
def matrix(spark):
    history_df = table(spark, RATINGS_SCHEMA, [*SAMPLE_RATINGS, ("u1", "T", 1.0, 0)])
    return RatingMatrix.of_history(
        history_df, Activity(min_item_users=2, min_user_items=0)
    )


@pytest.fixture(scope="module")
def similarities(spark, matrix):
    targets_df = make_targets_df(spark, "T", "T", "flat", "unknown", None)
    return materialize(neighbors.item_similarity(matrix, targets_df))


def test_keeps_latest_valid_rating_and_breaks_ties_by_highest_rating(spark):
    valid_rows = [
        ("u", "a", 5.0, 1),
        ("u", "a", 2.0, 2),
        ("u", "a", 3.0, 2),
        ("U", "a", 9.0, -1),
    ]
    invalid_rows = [
        ("u", "a", rating, 3) for rating in (None, math.nan, math.inf, -math.inf)
    ]
    invalid_rows += [("u", "a", 5.0, None), (None, "a", 5.0, 3), ("u", None, 5.0, 3)]
    latest_df = get_latest_ratings(
        table(spark, RATINGS_SCHEMA, valid_rows + invalid_rows)
    )
    assert rows(latest_df) == [("U", "a", 9.0, -1), ("u", "a", 3.0, 2)]


def test_latest_rating_is_exact_for_versions_that_do_not_pack_into_long(spark):
    timestamps = [0, -1, 2**43 - 1, 2**43, -(2**43), -(2**43) - 1, 2**63 - 1, -(2**63)]
    rating_values = [
        4.1,
        math.nextafter(4.1, 5),
        0.0,
        5e-324,
        -0.001,
        524.287,
        524.288,
        -524.288,
        1e308,
    ]
    versions = [(ts, rating) for ts in timestamps for rating in rating_values]
    version_pairs = list(enumerate(combinations_with_replacement(versions, 2)))
    history = [
        (str(n), "a", rating, ts) for n, pair in version_pairs for ts, rating in pair
    ]
    latest_df = get_latest_ratings(table(spark, RATINGS_SCHEMA, history))
    assert rows(latest_df) == sorted(
        (str(n), "a", *max(pair)[::-1]) for n, pair in version_pairs
    )


def test_latest_ratings_avoid_sort_for_typical_input_and_preserve_dtypes(spark):
    history_df = table(
        spark, RATINGS_SCHEMA, [("u", "a", 2.0, 1), ("u", "a", 1.0, 2)]
    ).repartition(2)
    assert "Sort" not in get_final_plan(get_latest_ratings(materialize(history_df)))
    for columns in (
        ("rating", "int(ts) AS ts"),
        ("int(rating) AS rating", "timestamp(ts) AS ts"),
    ):
        cast_df = history_df.selectExpr("user_id", "item_id", *columns)
        assert get_latest_ratings(cast_df).dtypes == cast_df.dtypes
        assert rows(get_latest_ratings(cast_df)) == rows(cast_df.filter("rating = 1"))


def test_item_with_constant_ratings_has_exactly_zero_norm(spark):
    constant_df = table(
        spark, RATINGS_SCHEMA, [(f"u{n}", "flat", 0.1, 1) for n in range(37)]
    )
    assert rows(item_statistics(constant_df)) == [("flat", 37, 0.1, 0.0)]


def test_neighbors_require_positive_similarity_and_two_common_users(similarities):
    assert collect_as_dict(
        similarities, "target_id", "item_id", "n_common", "sim"
    ) == pytest.approx(
        {
            ("T", "T", 3): 1.0,
            ("T", "A", 3): 8 / math.sqrt(80),
            ("T", "B", 2): 6 / math.sqrt(80),
        }
    )


def test_all_similarities_match_per_target_similarities(matrix, small_tiles):
    per_target_df = neighbors.item_similarity(matrix, matrix.items).filter(
        "target_id != item_id"
    )
    columns = ("target_id", "item_id", "n_common", "sim")
    all_pairs_df = neighbors.all_similarities(matrix)
    assert collect_as_dict(all_pairs_df, *columns) == pytest.approx(
        collect_as_dict(per_target_df, *columns)
    )


def test_target_ratings_include_raw_and_centered_values(spark, matrix):
    assert rows(
        get_target_ratings(
            matrix, make_targets_df(spark, "D", "flat", "D", "unknown", None)
        )
    ) == [
        ("D", "u1", 5.0, 2.0),
        ("D", "u4", 1.0, -2.0),
        *[("flat", user, 4.0, 0.0) for user in ("u1", "u2", "u4")],
    ]


def test_dot_products_include_negative_zero_and_single_user_results(spark, matrix):
    assert rows(
        neighbors.co_rating_dot(matrix, make_targets_df(spark, "T", "unknown"))
    ) == [
        ("T", "A", 3, 2 * 2 + 0 * 0 + -2 * -2),
        ("T", "B", 2, 2 * 1 + -2 * -2),
        ("T", "C", 2, 2 * -2 + -2 * 2),
        ("T", "D", 1, 2 * 2),
        ("T", "E", 1, 2 * -1),
        ("T", "T", 3, 2 * 2 + 0 * 0 + -2 * -2),
        ("T", "flat", 2, 0),
    ]


def test_rating_reports_are_partitioned_by_target(spark, tmp_path):
    records = [("007", "q", 4.5), ("007", "p", 2.0), ("7", "p", 1.0)]
    records += [("", "a - b", 3.0), ("é /+%*(empty)", "p", -1.0)]
    ratings_df = table(
        spark, "target_id string, user_id string, rating double", records
    )
    write_rating_reports(ratings_df, str(tmp_path / "reports"))
    assert read_report_lines(tmp_path / "reports/scope=007") == ["p - 2.0", "q - 4.5"]
    assert read_report_lines(tmp_path / "reports/scope=7") == ["p - 1.0"]
    reloaded_df = read_rating_reports(spark, str(tmp_path / "reports"))
    assert rows(reloaded_df.drop("line_no")) == sorted(records)


def test_holdout_breaks_timestamp_ties_by_highest_item_id(spark):
    history = [("u", "z", 1.0, 1), ("u", "a", 2.0, 2), ("u", "b", 3.0, 2)]
    train_df, holdout_df = hold_out_latest(table(spark, RATINGS_SCHEMA, history))
    assert rows(holdout_df) == [("u", "b", 3.0)]
    assert rows(train_df) == sorted(history[:2])


def test_sampling_finds_similar_pairs_with_high_recall(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        sims = conn.sql(
            f"WITH {item_model_ctes()} SELECT target_id, item_id, sim FROM sims"
        )
        expected = {
            (a, b): sim
            for a, b, sim in sims.fetchall()
            if a < b and round(sim, 9) >= 0.3
        }
    actual = collect_as_dict(strong_item_pairs(spark, data_dir))
    assert actual == pytest.approx({pair: expected[pair] for pair in actual})
    assert len(actual) >= 0.97 * len(expected) > 0


def test_sampling_shuffles_far_fewer_rows_than_exact_model(spark, data_dir):
    rating_matrix = load_rating_matrix(spark, data_dir)
    n_exact_pairs = sum(
        math.comb(n, 2)
        for n in collect_as_dict(
            rating_matrix.cells.groupBy("user_id").count()
        ).values()
    )
    assert sample_rating_lists(rating_matrix).count() < 0.1 * n_exact_pairs


def test_sketches_estimate_similarity_of_popular_items(spark):
    rating_expr = (
        "pmod(hash(id, IF(pmod(hash(id, item_id), 4) = 0, item_id, ''), 1), 5)"
    )
    cells_df = spark.range(40_000).selectExpr(
        "id", "explode(array('a', 'b', 'c')) AS item_id"
    )
    rating_matrix = RatingMatrix.of(
        cells_df.selectExpr("id user_id", "item_id", f"{rating_expr} * 1d rating")
    )
    expected = collect_as_dict(exact_pairs(rating_matrix).drop("n_common"))
    assert (
        max(
            collect_as_dict(
                sample_rating_lists(rating_matrix).groupBy("item").count()
            ).values()
        )
        < 2 * 4096
    )
    pairs_df = materialize(find_similar_pairs(rating_matrix))
    assert collect_as_dict(
        pairs_df.filter("n_common < 10000").drop("n_common")
    ) == pytest.approx(expected, abs=0.05)


def test_similar_pairs_match_exact_pairs_with_long_user_histories(spark, small_tiles):
    rng = random.Random(0)
    baskets = brute_force.random_baskets(seed=4, n_items=30)
    user_items = [
        (f"u{n}", item) for n, basket in enumerate(baskets) for item in sorted(basket)
    ]
    rating_matrix = RatingMatrix.of(
        table(
            spark,
            RATINGS_SCHEMA,
            [(*pair, rng.randint(1, 5), 1) for pair in user_items],
        )
    )
    expected = collect_as_dict(exact_pairs(rating_matrix).filter("sim >= 0.3"))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_as_dict(find_similar_pairs(rating_matrix)) == pytest.approx(
            expected
        )
    assert len(expected) > 20


def test_sampling_finds_pair_dominated_by_single_user(spark):
    history = [("fan", item, 9.0, 1) for item in "ab"] + [
        ("both", item, 3.0, 1) for item in "ab"
    ]
    history += [(f"{item}{n}", item, 2.0, 1) for item in "ab" for n in range(6)]
    pairs_df = find_similar_pairs(
        RatingMatrix.of(table(spark, RATINGS_SCHEMA, history))
    )
    assert collect_as_dict(pairs_df, "n_common", "sim") == pytest.approx({2: 36 / 42})


def test_centering_splits_hot_item_across_tasks(spark, small_tiles):
    columns = (
        "id AS user_id",
        "IF(id < 20000, -1, id div 2) AS item_id",
        "double(id % 2) AS rating",
    )
    ratings_df = spark.range(40_000).selectExpr(*columns)
    with settings(spark, LARGE_INPUT_CONF), shuffles(spark) as shuffle_metrics:
        centred = collect_as_dict(
            center_ratings(ratings_df, item_means(ratings_df)), "user_id", "centred"
        )
    assert centred == {user: user % 2 - 0.5 for user in range(40_000)}
    assert shuffle_metrics.most_rows < 15_000
