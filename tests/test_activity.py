"""Tests for activity filters and the approximate statistics used to choose their thresholds."""

from bisect import bisect_left, bisect_right

import pytest

from lodesift.operators.activity import (
    Activity,
    compute_k_core,
    activity_funnel,
    distinct_interactions,
    filter_by_activity,
)
from lodesift.queries import activity
from tests.comparison import connect_duckdb
from tests.helpers import (
    LARGE_INPUT_CONF,
    get_final_plan,
    rows,
    settings,
    shuffles,
    table,
)

MIN_TWO_ACTIVITY = Activity(min_item_users=2, min_user_items=2)
INTERACTIONS_SCHEMA = "user_id string, item_id string"
DENSE_INTERACTIONS = [("p", "x"), ("p", "y"), ("q", "x"), ("q", "y")]
CHAIN_INTERACTIONS = [(f"u{n}", f"i{n + step}") for n in range(5) for step in (0, 1)]


@pytest.fixture
def pairs(spark):
    edge_cases = [(None, "x"), ("p", None), ("u0", "i0")]
    return distinct_interactions(
        table(
            spark,
            INTERACTIONS_SCHEMA,
            DENSE_INTERACTIONS + CHAIN_INTERACTIONS + edge_cases,
        )
    )


def test_each_filter_is_applied_once(pairs):
    assert (
        rows(filter_by_activity(pairs, MIN_TWO_ACTIVITY))
        == DENSE_INTERACTIONS + CHAIN_INTERACTIONS[2:-2]
    )


def test_filters_share_single_column_pruned_scan(spark, data_dir):
    plan = get_final_plan(activity.without_inactive_users(spark, data_dir))
    assert plan.count("FileScan") == 1
    assert "ReadSchema: struct<user_id:string,item_id:string>" in plan


def test_k_core_prunes_entire_chain(pairs):
    assert rows(compute_k_core(pairs, MIN_TWO_ACTIVITY)) == DENSE_INTERACTIONS


def test_funnel_reports_zero_counts_for_fully_filtered_category(spark):
    ratings = [
        ("full", *pair) for pair in [*DENSE_INTERACTIONS, ("p", "rare"), ("idle", "x")]
    ]
    schema = "category string, user_id string, item_id string"
    ratings_df = table(spark, schema, [*ratings, ("void", None, "x")])
    funnel_df = activity_funnel(ratings_df, "category", MIN_TWO_ACTIVITY)
    assert rows(funnel_df) == [
        ("full", 6, 6, 1, 5, 1, 4, 2, 2),
        ("void", 1, 0, 0, 0, 0, 0, 0, 0),
    ]


def test_quantile_rank_error_is_within_a_tenth_of_a_percent(spark, data_dir):
    quantiles = rows(activity.activity_quantiles(spark, data_dir))
    assert len(quantiles) == 10
    with connect_duckdb(data_dir) as conn:
        for side, percent, population, value in quantiles:
            counts = conn.sql(
                f"""SELECT count(DISTINCT (user_id, item_id)) FROM ratings
                WHERE user_id NOT NULL AND item_id NOT NULL GROUP BY {side}_id ORDER BY 1"""
            ).fetchall()
            assert population == len(counts)
            assert 100 * bisect_right(counts, (value,)) / population >= percent - 0.1
            assert 100 * bisect_left(counts, (value,)) / population <= percent + 0.1


def test_distinct_counts_are_estimated_per_utc_year(spark, data_dir):
    with connect_duckdb(data_dir) as conn:
        exact_counts = conn.sql(
            """SELECT category, unnest([year(loaded_at AT TIME ZONE 'UTC')::TEXT, 'all']) AS period,
                user_id, item_id FROM ratings"""
        ).aggregate(
            "category, period, count(*), count(DISTINCT user_id), count(DISTINCT item_id)"
        )
        expected_rows = sorted(exact_counts.fetchall())
    for actual, expected in zip(
        rows(activity.distinct_raters(spark, data_dir)), expected_rows, strict=True
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


@pytest.mark.parametrize(
    "sides, active",
    [
        (("user_id", "item_id"), "user_id < 20000"),
        (("item_id", "user_id"), "user_id < 10000"),
    ],
)
def test_skewed_item_or_user_is_filtered_across_multiple_tasks(
    spark, small_tiles, sides, active
):
    interactions_df = (
        spark.range(40_002)
        .selectExpr("id div 2", "IF(id % 2 = 0, -1, id div 4)")
        .toDF(*sides)
    )
    with settings(spark, LARGE_INPUT_CONF), shuffles(spark) as shuffle_metrics:
        actual = rows(filter_by_activity(interactions_df, MIN_TWO_ACTIVITY))
    assert actual == rows(interactions_df.filter(active))
    assert shuffle_metrics.most_rows < 15_000
