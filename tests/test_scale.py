"""Test that the skew-handling utilities match plain Spark results and split hot keys."""

import random
from collections import defaultdict
from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from lodesift import filesystem
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import skew_join, tiled_join
from lodesift.scale.pinned import PrepartitionedTable
from lodesift.scale.ranking import with_global_row_number, top_n_per_group
from lodesift.scale.scratch import materialize, release, scratch_scope, get_shared_dir
from tests.helpers import get_final_plan, collect_as_dict, rows, settings, table

AGGRESSIVE_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture(scope="module")
def weights() -> dict[int, dict[int, float]]:
    """Return member weights by group, with group sizes ranging from 1 to all 40 members."""
    rng = random.Random(1)
    sizes = [40, 33, 20, 9, 7, *(rng.randint(1, 6) for _ in range(60))]
    return {
        group: {
            member: float(rng.randint(-4, 4)) for member in rng.sample(range(40), size)
        }
        for group, size in enumerate(sizes)
    }


@pytest.fixture
def groups(spark, small_tiles, weights) -> GroupedRows:
    members = [(g, m, w) for g, group in weights.items() for m, w in group.items()]
    return GroupedRows.of(table(spark, "g long, m long, w double", members), ["g"], "m")


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(spark):
    facts_df = spark.range(90_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "id"
    )
    with settings(spark, AGGRESSIVE_SKEW_JOIN_CONF):
        counts_df = facts_df.groupBy("key").count()
        plain_join_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
            for joined_df in (
                facts_df.join(counts_df, "key"),
                skew_join(facts_df, counts_df, "key"),
            )
        )
        assert "skew=true" not in get_final_plan(plain_join_df)
        assert "skew=true" in get_final_plan(skew_join_df)
        assert rows(skew_join_df) == rows(plain_join_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_plain_join_on_null_and_duplicate_keys(spark, how):
    left_df = table(spark, "k string, a int", [("x", 1), ("x", 1), (None, 2), ("y", 3)])
    right_df = table(
        spark, "k string, b int", [("x", 4), ("x", 5), (None, 6), ("z", 7)]
    )
    assert rows(skew_join(left_df, right_df, "k", how)) == rows(
        left_df.join(right_df, "k", how)
    )


def test_tiled_join_distributes_hot_key_and_preserves_rows(spark, small_tiles):
    left_df = spark.range(90).selectExpr("IF(id < 60, 0, id) AS k", "id div 2 AS a")
    right_df = spark.range(80).selectExpr("IF(id < 50, 0, id) AS k", "id AS b")
    joined_df = tiled_join(left_df, right_df, ["k"])
    assert rows(joined_df) == rows(left_df.join(right_df, "k"))
    rows_per_task = collect_as_dict(
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert max(rows_per_task.values()) < sum(rows_per_task.values()) / 3


def test_prepartitioned_table_joins_without_reshuffling(spark, small_tiles):
    facts_df = spark.range(300).selectExpr("IF(id < 200, 0, id % 7) AS k", "id")
    vector_df = spark.range(5).selectExpr("id AS k", "id * 10 AS v")
    with PrepartitionedTable(facts_df, ["k"], salt="id") as prepartitioned:
        joined_df = prepartitioned.join(vector_df)
        assert rows(joined_df) == rows(facts_df.join(vector_df, "k"))
        plan_above_cache, cache_scan, _ = get_final_plan(joined_df).partition(
            "InMemoryTableScan"
        )
        assert cache_scan and "Exchange" not in plan_above_cache
        assert (
            joined_df.filter("k = 0").select(spark_partition_id()).distinct().count()
            > 1
        )


def test_tiling_emits_each_pair_once(groups, weights):
    expected = [
        (g, *pair) for g in weights for pair in combinations(sorted(weights[g]), 2)
    ]
    assert groups.long is not None
    assert rows(groups.pairs(), "g", "m_a", "m_b") == sorted(expected)


def test_pair_self_join_reuses_exchange(spark):
    members_df = materialize(spark.range(100).selectExpr("id % 9 AS g", "id AS m"))
    plan = get_final_plan(GroupedRows.of(members_df, ["g"], "m").pairs())
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("min_count", [1, 2, 4])
def test_pair_counts_include_oversized_groups(groups, weights, min_count):
    products = defaultdict(list)
    for group in weights.values():
        for a, b in combinations(sorted(group), 2):
            products[a, b].append(group[a] * group[b])
    expected = [
        (*pair, len(terms), sum(terms)) for pair, terms in sorted(products.items())
    ]
    actual = rows(groups.pair_counts(min_count, weight="w"))
    assert actual == [row for row in expected if row[2] >= min_count]


def test_pair_counts_avoid_enumerating_pairs_of_huge_group(spark):
    huge_group_df = spark.range(1_000_000).selectExpr("0L AS g", "id AS m")
    small_groups_df = table(spark, "g long, m long", [(1, 5), (1, 7), (2, 5), (2, -1)])
    assert rows(
        GroupedRows.of(huge_group_df.union(small_groups_df), ["g"], "m").pair_counts(2)
    ) == [(5, 7, 2)]


def test_finds_small_and_large_groups_containing_each_pair(spark, groups, weights):
    candidate_pairs = [
        (a, b) for a, b in combinations(range(40), 2) if (a + b) % 5 == 0
    ]
    expected = [
        (g, a, b)
        for g in weights
        for a, b in candidate_pairs
        if {a, b} <= weights[g].keys()
    ]
    actual_df = groups.holders(table(spark, "m_a long, m_b long", candidate_pairs))
    assert rows(actual_df, "g", "m_a", "m_b") == sorted(expected)


def test_top_n_per_group_applies_partial_limit_before_shuffle(spark):
    numbers_df = spark.range(1000).selectExpr("id % 2 AS g", "id")
    top_df = top_n_per_group(numbers_df, ["g"], [desc("id")], 2)
    assert rows(top_df) == [(0, 996, 2), (0, 998, 1), (1, 997, 2), (1, 999, 1)]
    assert "row_number(), 2, Partial" in get_final_plan(top_df)


def test_global_row_number_spans_range_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(spark.range(500), [desc("id")], "number")
    assert len(numbered_df.inputFiles()) > 1
    assert collect_as_dict(numbered_df) == {value: 500 - value for value in range(500)}
    assert rows(with_global_row_number(spark.range(0), ["id"], "number")) == []


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        path = filesystem.qualify_path(
            spark, materialize(spark.range(1)).inputFiles()[0]
        )
        assert path.startswith(filesystem.qualify_path(spark, get_shared_dir(spark)))
        assert filesystem.exists(spark, path)
    assert not filesystem.exists(spark, path)


def test_retained_table_exists_until_outer_scope_exits(spark):
    with scratch_scope():
        with scratch_scope() as retain:
            path = retain(materialize(spark.range(1))).inputFiles()[0]
        assert filesystem.exists(spark, path)
    assert not filesystem.exists(spark, path)


def test_release_ignores_non_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "kept"))
    external_df = spark.read.parquet(str(tmp_path / "kept"))
    release(external_df)
    assert external_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
