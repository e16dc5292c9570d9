"""Apriori candidate generation, to inspect or size a mining run (Agrawal and Srikant 1994).

Mining itself only counts itemsets that occur in at least one basket. These operators also list
candidates with zero support.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    array_union,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    expr,
    get,
    lit,
    size,
    sort_array,
    zeroifnull,
)

from lodesift.operators.itemsets import (
    MAX_SIZE,
    MIN_SUPPORT,
    ItemsetLevel,
    build_first_level,
    build_next_level,
    merge_sibling_itemsets,
)
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import materialize


def _prefix() -> Column:
    return F.slice("items", 1, size("items") - 1).alias("prefix")


def generate_pair_candidates(items: ItemsetLevel, min_support: int = 1) -> DataFrame:
    """Return the pairs of frequent ``items`` that reach ``min_support``, with their ``support``.

    Pairs with zero support are candidates too, but there are quadratically many. They are
    counted by :func:`candidate_level_counts`, not listed.
    """
    pairs = merge_sibling_itemsets(items.bitmaps.supports(min_support), items)
    return pairs.select(*items.scope, "items", col("n").alias("support"))


def generate_prefix_candidates(itemsets: DataFrame) -> DataFrame:
    """Return the union of each pair of sorted ``items`` arrays that differ only in the last item."""
    with_prefix = itemsets.select(_prefix(), element_at("items", -1).alias("last"))
    pairs = GroupedRows.of(with_prefix, ["prefix"], "last").pairs()
    return pairs.select(concat("prefix", array("last_a", "last_b")).alias("items"))


def prune_candidates(candidates: DataFrame, level: ItemsetLevel) -> DataFrame:
    """Keep the candidates for which every size-k subset of ``items`` is frequent in ``level``."""
    frequent = level.sets.select(*level.scope, col("items").alias("subset"))
    for position in range(level.k + 1):
        subsets = candidates.withColumn(
            "subset", array_remove("items", get("items", position))
        )
        candidates = skew_join(subsets, frequent, frequent.columns, "semi").drop(
            "subset"
        )
    return candidates


def generate_next_candidates(level: ItemsetLevel) -> DataFrame:
    """Generate every itemset of size ``level.k + 1`` whose subsets are all frequent.

    Each row has the ``items`` and the two siblings ``set_no_a`` and ``set_no_b`` that form them.
    Pairing siblings gives the same itemsets as pruning :func:`generate_prefix_candidates`, but
    avoids pairing up all the items that co-occur with a popular item. The siblings are themselves
    two of a union's subsets, so only the subsets that omit a shared item are looked up.
    """
    itemsets = level.sets.select(*level.scope, "parent_no", "set_no", "items")
    frequent = level.sets.select(*level.scope, col("items").alias("subset"))
    shared_first = array_union(array_intersect("items_a", "items_b"), "items_a")
    items = array_union(shared_first, "items_b").alias("items")
    siblings = GroupedRows.of(itemsets, ["parent_no", *level.scope], "set_no").pairs()
    unions = siblings.select(*level.scope, "set_no_a", "set_no_b", items)
    for position in range(level.k - 1):
        subset = sort_array(array_remove("items", get("items", position)))
        unions = skew_join(
            unions.withColumn("subset", subset), frequent, frequent.columns, "semi"
        )
    return unions.drop("subset").withColumn("items", sort_array("items"))


def count_observed_candidates(level: ItemsetLevel) -> DataFrame:
    """Return the candidates of :func:`generate_next_candidates` with nonzero support ``n``."""
    unions = merge_sibling_itemsets(level.bitmaps.supports(1), level)
    return unions if level.k == 1 else prune_candidates(unions, level)


def count_all_candidates(level: ItemsetLevel) -> DataFrame:
    """Return :func:`generate_next_candidates` as ``k``, ``items`` and ``support`` (possibly 0)."""
    counts = level.bitmaps.supports(1)
    with_counts = generate_next_candidates(level).join(
        counts, ["set_no_a", "set_no_b"], "left"
    )
    return with_counts.select(
        *level.scope,
        lit(level.k + 1).alias("k"),
        "items",
        zeroifnull("n").alias("support")
    )


def candidate_level_counts(
    baskets: DataFrame, min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE
) -> DataFrame:
    """Count the candidates that are generated, survive pruning and are frequent, per size ``k``.

    Generated candidates are counted from the sizes of the prefix groups, without being enumerated.
    """
    baskets = materialize(baskets)
    metrics = ("n_generated", "n_candidates", "n_frequent")

    def aggregate_metrics(
        df: DataFrame, k: int, agg_expr: Column, *names: str
    ) -> DataFrame:
        metric_cols = [
            (agg_expr if name in names else lit(0)).alias(name) for name in metrics
        ]
        return df.groupBy().agg(lit(k).alias("k"), *metric_cols)

    row_count = count("*")
    pair_count = zeroifnull(F.sum(expr("count * (count - 1) div 2")))
    level = build_first_level(baskets, min_support)
    metric_dfs = [
        aggregate_metrics(
            baskets, 1, count_distinct("item_id"), "n_generated", "n_candidates"
        )
    ]
    metric_dfs.append(aggregate_metrics(level.sets, 1, row_count, "n_frequent"))
    for k in range(2, max_size + 1):
        prefix_groups = level.sets.groupBy(_prefix()).count()
        if k == 2:
            metric_dfs.append(
                aggregate_metrics(
                    prefix_groups, k, pair_count, "n_generated", "n_candidates"
                )
            )
        else:
            metric_dfs.append(
                aggregate_metrics(prefix_groups, k, pair_count, "n_generated")
            )
            metric_dfs.append(
                aggregate_metrics(
                    generate_next_candidates(level), k, row_count, "n_candidates"
                )
            )
        level = build_next_level(level, is_last=k == max_size)
        metric_dfs.append(aggregate_metrics(level.sets, k, row_count, "n_frequent"))
    totals = [F.sum(name).alias(name) for name in metrics]
    return reduce(DataFrame.union, metric_dfs).groupBy("k").agg(*totals)


def trim_baskets(
    baskets: DataFrame, previous: ItemsetLevel, level: ItemsetLevel
) -> DataFrame:
    """Keep only the baskets and items that can still form itemsets larger than ``level``.

    Baskets that contain no candidate of that level's size are dropped, and items outside its
    frequent itemsets are removed. A basket that loses all its items keeps one row with a null
    ``item_id``.
    """
    basket_key = ["basket_id", *level.scope]
    item_key = ["item_id", *level.scope]
    if previous.k == 1:
        eligible_baskets = (
            previous.holdings()
            .rows.groupBy(*basket_key)
            .count()
            .filter("count > 1")
            .drop("count")
        )
    else:
        eligible_baskets = _find_baskets_with_candidates(previous, level)
    frequent_items = level.sets.select(
        explode("items").alias("item_id"), *level.scope
    ).distinct()
    trimmed = materialize(skew_join(baskets, frequent_items, item_key, "semi"))
    eligible_baskets = materialize(eligible_baskets)
    empty_baskets = eligible_baskets.join(
        trimmed.select(*basket_key).distinct(), basket_key, "anti"
    )
    return skew_join(trimmed, eligible_baskets, basket_key, "semi").unionByName(
        empty_baskets, allowMissingColumns=True
    )


def _find_baskets_with_candidates(
    previous: ItemsetLevel, level: ItemsetLevel
) -> DataFrame:
    """Return the baskets containing a candidate of :func:`generate_next_candidates` for ``previous``.

    Any basket with a frequent itemset of ``level`` qualifies. The remaining baskets have few
    siblings to pair.
    """
    basket_key = ["basket_id", *level.scope]
    confirmed = level.bitmaps.merged().holders()
    if level.scope:
        confirmed = skew_join(
            confirmed, level.sets.select("set_no", *level.scope), "set_no"
        )
    confirmed = materialize(confirmed.select(*basket_key).distinct())
    candidates = materialize(
        generate_next_candidates(previous).select("set_no_a", "set_no_b")
    )
    return confirmed.union(
        previous.holdings(needless=confirmed)
        .holders(candidates)
        .select(*basket_key)
        .distinct()
    )
