"""Test the total and per-task shuffle volume of the operators on tables too large to
broadcast."""

import pytest
from pyspark.sql import functions as F
from lodesift.operators.activity import (
    Activity,
    distinct_interactions,
    drop_inactive_users,
    build_user_baskets,
)
from lodesift.operators.neighbors import neighbor_pairs
from lodesift.operators.ratings import RatingMatrix, get_active_ratings
from lodesift.operators.rules import complete_baskets
from lodesift.operators.svd import truncated_svd
from lodesift.scale import links
from lodesift.scale.groups import GroupedRows
from lodesift.scale.partitions import TASK_BYTES_CONF_KEY
from lodesift.scale.ranking import IdEncoder
from lodesift.scale.scratch import materialize
from tests.helpers import (
    LARGE_INPUT_CONF,
    RATINGS_SCHEMA,
    rows,
    settings,
    shuffles,
    table,
)


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(spark, LARGE_INPUT_CONF):
        yield


def make_clustered_ratings(spark, n_users, n_clusters, cluster_size=30):
    """Generate unordered ratings in which each user rates about half the items of one cluster."""
    user_expr = f"id div {cluster_size}"
    item_expr = f"id % {cluster_size * n_clusters}"
    sampled_df = (
        spark.range(n_users * cluster_size)
        .filter("xxhash64(id) < 0")
        .repartition(8, "id")
    )
    rating_expr = "double(pmod(hash(id), 5)) AS rating"
    return materialize(
        sampled_df.selectExpr(
            f"{user_expr} user_id", f"{item_expr} item_id", rating_expr, "id AS ts"
        )
    )


def test_deduplication_and_activity_filters_use_two_shuffles(spark):
    ratings_df = make_clustered_ratings(spark, 600, 10)
    with shuffles(spark) as shuffle_metrics:
        active_df = get_active_ratings(ratings_df, Activity(2, 2))
    assert rows(active_df) == rows(ratings_df)
    assert shuffle_metrics.rows < 2.1 * ratings_df.count()


def test_duplicate_ratings_do_not_make_item_hot(spark, small_tiles):
    duplicate_rows = [("u0", "lonely", 1.0, ts) for ts in range(3000)]
    hot_item_rows = [
        (f"u{user}", "hot", float(ts), ts) for user in range(1500) for ts in (1, 2)
    ]
    active_df = get_active_ratings(
        table(spark, RATINGS_SCHEMA, duplicate_rows + hot_item_rows), Activity(2, 1)
    )
    assert rows(active_df) == sorted(hot_item_rows[1::2])


def test_single_user_pairs_are_not_shuffled(spark):
    id_exprs = "id div 200 AS user_id", "IF(id % 200 < 2, id % 200, id) AS item_id"
    matrix = RatingMatrix.of(
        spark.range(2000).selectExpr(*id_exprs, "double(id div 200) AS rating")
    )
    with shuffles(spark) as shuffle_metrics:
        actual = rows(neighbor_pairs(matrix), "n_common", "sim")
    assert actual == [(10, pytest.approx(1.0))]
    assert shuffle_metrics.rows < 20_000


@pytest.mark.parametrize("min_count", [1, 3])
def test_salt_buckets_count_pairs_of_large_groups_once(spark, small_tiles, min_count):
    user_groups = GroupedRows.of(
        make_clustered_ratings(spark, 40, 2, 16).drop("ts"), ["user_id"], "item_id"
    )
    salted_counts_df = user_groups.pair_counts(min_count, "rating", rare_first=True)
    assert rows(salted_counts_df) == rows(user_groups.pair_counts(min_count, "rating"))


def test_svd_does_not_reshuffle_cells_on_each_iteration(spark):
    cells_df = make_clustered_ratings(spark, 600, 20).drop("ts").toDF("i", "j", "value")
    with shuffles(spark) as shuffle_metrics:
        truncated_svd(cells_df, rank=2)
    assert shuffle_metrics.rows < 4.5 * cells_df.count()


def test_basket_recommendation_candidates_are_shuffled_once(spark):
    rule_exprs = "array(0L) AS antecedent", "id AS consequent", "id / 100 AS confidence"
    carts_df = spark.range(2000).selectExpr(
        "id div 2 AS basket_id", "id % 2 * 24 AS item_id"
    )
    with shuffles(spark) as shuffle_metrics:
        actual = rows(
            complete_baskets(spark.range(1, 25).selectExpr(*rule_exprs), carts_df)
        )
    assert actual == [
        (cart, n, 24 - n, (24 - n) / 100) for cart in range(1000) for n in (1, 2, 3)
    ]
    assert shuffle_metrics.rows < 1.7 * 24_000


def test_id_encoder_preserves_sort_order_and_round_trips(spark):
    known_df = table(
        spark, "id string, n int", [("b", 1), ("é", 2), ("B", 3), ("b", 4)]
    )
    encoder = IdEncoder(known_df, "id")
    encoded_df = encoder.encode(
        known_df.union(table(spark, "id string, n int", [("new", 5)]))
    )
    assert rows(encoded_df) == [(1, 3), (2, 1), (2, 4), (3, 2)]
    assert rows(encoder.decode(encoded_df)) == rows(known_df)


def test_users_with_similar_items_share_replicated_adjacency_lists(spark, monkeypatch):
    pairs_df = make_clustered_ratings(spark, 2000, 10).select("user_id", "item_id")
    endpoint_exprs = "id div 100 AS item_id", "1000 + id % 100 AS target_id"
    links_df = spark.range(30_000).selectExpr(*endpoint_exprs, "xxhash64(id) AS weight")
    max_weight = F.max("weight").alias("best")
    checksum_expr = "bit_xor(xxhash64(user_id, target_id, best))"
    expected = rows(
        links.aggregate_over_links(pairs_df, links_df, max_weight).selectExpr(
            checksum_expr
        )
    )
    monkeypatch.setattr(links, "MAX_BROADCAST_LINKS", 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "48"}), shuffles(
        spark
    ) as shuffle_metrics:
        assert (
            rows(
                links.aggregate_over_links(pairs_df, links_df, max_weight).selectExpr(
                    checksum_expr
                )
            )
            == expected
        )
    assert shuffle_metrics.bytes < 4 * 100 * pairs_df.count()


def test_svd_of_tall_matrix_avoids_reshuffling_row_vectors(spark):
    cells_df = make_clustered_ratings(spark, 4000, 2).drop("ts").toDF("i", "j", "value")
    with shuffles(spark) as shuffle_metrics:
        truncated_svd(cells_df, rank=5)
    assert shuffle_metrics.bytes < 6 * 4000 * 16 * 8


def measure_max_task_rows(spark, transform):
    """Yield the maximum shuffle rows read by one task, for a baseline input and one 4x as large."""
    for n_users in (2000, 8000):
        ratings_df = make_clustered_ratings(spark, n_users, n_users // 50)
        with settings(spark, {TASK_BYTES_CONF_KEY: "25000"}), shuffles(
            spark
        ) as shuffle_metrics:
            result_df = materialize(transform(ratings_df))
        assert result_df.count() == ratings_df.count()
        yield shuffle_metrics.most_rows


def test_deduplication_parallelism_scales_with_input_size(spark):
    max_rows_small, max_rows_large = measure_max_task_rows(spark, distinct_interactions)
    assert max_rows_large < 1.5 * max_rows_small


def test_user_filter_parallelism_scales_with_input_size(spark):
    max_rows_small, max_rows_large = measure_max_task_rows(
        spark, lambda df: drop_inactive_users(df, 2)
    )
    assert max_rows_large < 1.5 * max_rows_small


def test_build_user_baskets_uses_two_shuffles(spark):
    ratings_df = make_clustered_ratings(spark, 600, 10)
    with shuffles(spark) as shuffle_metrics:
        baskets_df = build_user_baskets(ratings_df, Activity(2, 2))
    assert rows(baskets_df) == rows(ratings_df, "user_id", "item_id")
    assert shuffle_metrics.rows < 2.1 * ratings_df.count()
