"""User-item interactions, and filters that remove rare items and inactive users.

Rows have ``user_id`` and ``item_id``. The columns named in ``scope`` split them into groups that
are processed together but independently of each other.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
)

from lodesift.functions.numeric import utc_year
from lodesift.scale.joins import find_hot_keys, with_group_size
from lodesift.scale.partitions import repartition_by_input_size
from lodesift.scale.scratch import materialize, materialize_with, release


@dataclass(frozen=True)
class Activity:
    """Minimum users per item and items per user required to pass the activity filters."""

    min_item_users: int
    min_user_items: int


BASKET_THRESHOLDS = Activity(min_item_users=10, min_user_items=5)
RATING_THRESHOLDS = Activity(min_item_users=25, min_user_items=10)

ITEM_SALT_COL = "_item_piece"


def repartition_by_item(
    ratings: DataFrame, thresholds: Activity, scope: Sequence[str] = ()
) -> DataFrame:
    """Repartition rows so that deduplicating and dropping rare items need no further shuffle.

    Hot items, which are guaranteed to have enough users, are salted by user. Only their rows have
    a non-null ``ITEM_SALT_COL``. Include that column when grouping; :func:`drop_rare_items`
    removes it.
    """
    keys = ["item_id", *scope]
    non_null = ratings.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    pairs = non_null.select(*keys, "user_id").distinct()
    hot_keys = find_hot_keys(
        pairs, keys, xxhash64(*pairs.columns), thresholds.min_item_users
    )
    salt = pmod(xxhash64("user_id"), "_pieces").alias(ITEM_SALT_COL)
    salted = non_null.join(hot_keys, keys, "left").select(*ratings.columns, salt)
    return repartition_by_input_size(salted, *keys, ITEM_SALT_COL)


def distinct_interactions(ratings: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the distinct user-item pairs in which neither ID is null.

    Duplicates are rare, so deduplication runs after the shuffle. Map-side deduplication would
    require each task to hold every pair in its input partition.
    """
    pairs = ratings.select(*scope, "user_id", "item_id")
    non_null = pairs.filter("user_id IS NOT NULL AND item_id IS NOT NULL")
    skip_repartition = non_null.isStreaming or ITEM_SALT_COL in scope
    return (
        non_null
        if skip_repartition
        else repartition_by_input_size(non_null, *non_null.columns)
    ).distinct()


def _count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(count("*").alias("n"))


def _filter_by_group_size(
    df: DataFrame, keys: Sequence[str], min_size: int
) -> DataFrame:
    if min_size <= 1:
        return df
    return (
        with_group_size(df, keys, min_size)
        .filter(col("_size") >= min_size)
        .drop("_size")
    )


def drop_rare_items(
    pairs: DataFrame, min_users: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop items with fewer than ``min_users`` users. Rows must be unique per user and item."""
    keys = ["item_id", *scope]
    if ITEM_SALT_COL not in pairs.columns or min_users <= 1:
        return _filter_by_group_size(pairs.drop(ITEM_SALT_COL), keys, min_users)
    group_size = count("*").over(Window.partitionBy(*keys, ITEM_SALT_COL))
    is_frequent = col(ITEM_SALT_COL).isNotNull() | (col("_size") >= min_users)
    non_null = pairs.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    return (
        non_null.withColumn("_size", group_size)
        .filter(is_frequent)
        .drop("_size", ITEM_SALT_COL)
    )


def drop_inactive_users(
    pairs: DataFrame, min_items: int, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop users with fewer than ``min_items`` items. Rows must be unique per user and item."""
    return _filter_by_group_size(pairs, ["user_id", *scope], min_items)


def filter_by_activity(
    pairs: DataFrame, thresholds: Activity, scope: Sequence[str] = ()
) -> DataFrame:
    """Drop rare items, then inactive users, once each. Items may end up below their threshold."""
    item_filtered = drop_rare_items(pairs, thresholds.min_item_users, scope)
    return drop_inactive_users(item_filtered, thresholds.min_user_items, scope)


def compute_k_core(
    pairs: DataFrame, thresholds: Activity = BASKET_THRESHOLDS
) -> DataFrame:
    """Return the largest subset of the pairs that satisfies both thresholds at once."""
    core, previous_stats = materialize_with(pairs, n=count("*"))
    while True:
        filtered, stats = materialize_with(
            filter_by_activity(core, thresholds), n=count("*")
        )
        release(core)
        if stats == previous_stats:
            return filtered
        core, previous_stats = filtered, stats


def build_user_baskets(
    ratings: DataFrame,
    thresholds: Activity = BASKET_THRESHOLDS,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Materialize one basket per active user as rows of ``basket_id`` (the user) and ``item_id``."""
    partitioned = repartition_by_item(
        ratings.select(*scope, "user_id", "item_id"), thresholds, scope
    )
    active = filter_by_activity(
        distinct_interactions(partitioned, [*scope, ITEM_SALT_COL]), thresholds, scope
    )
    return materialize(active.withColumnRenamed("user_id", "basket_id"))


def build_baskets(baskets: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per ``basket_id`` with its sorted ``items``. Needed for export, not mining."""
    return baskets.groupBy(*scope, "basket_id").agg(
        sort_array(collect_list("item_id")).alias("items")
    )


def activity_funnel(
    ratings: DataFrame, by: str, thresholds: Activity = BASKET_THRESHOLDS
) -> DataFrame:
    """Count the rows, items and users that each filter drops and retains, per value of ``by``."""
    pairs = materialize(distinct_interactions(ratings, [by]))
    item_filtered = materialize(drop_rare_items(pairs, thresholds.min_item_users, [by]))
    active = drop_inactive_users(item_filtered, thresholds.min_user_items, [by])
    n = col("n")
    is_rare = n < thresholds.min_item_users
    is_inactive = n < thresholds.min_user_items
    item_counts = _count_by_keys(pairs, [by, "item_id"]).groupBy(by)
    user_counts = _count_by_keys(item_filtered, [by, "user_id"]).groupBy(by)
    stages = [
        item_counts.agg(
            F.sum(n).alias("n_pairs"),
            count_if(is_rare).alias("items_dropped"),
            F.sum(when(~is_rare, n)).alias("pairs_after_items"),
        ),
        user_counts.agg(
            count_if(is_inactive).alias("users_dropped"),
            F.sum(when(~is_inactive, n)).alias("pairs_left"),
            count_if(~is_inactive).alias("users_left"),
        ),
        active.groupBy(by).agg(count_distinct("item_id").alias("items_left")),
    ]
    funnel = ratings.groupBy(by).agg(count("*").alias("n_raw"))
    for stage in stages:
        funnel = funnel.join(stage, by, "left")
    return funnel.fillna(0, funnel.columns[1:])


def activity_quantiles(
    pairs: DataFrame, percents: Sequence[int] = (50, 75, 90, 95, 99)
) -> DataFrame:
    """Compute exact quantiles of items per user and of users per item.

    The quantiles come from a histogram, which stays small: it takes a trillion pairs to produce
    1.5 million distinct counts.
    """
    ids_by_side = create_map(lit("user"), "user_id", lit("item"), "item_id")
    counts = _count_by_keys(
        pairs.select(explode(ids_by_side).alias("side", "id")), ["side", "id"]
    )
    side_window = Window.partitionBy("side")
    return (
        counts.groupBy("side", "n")
        .count()
        .withColumn("population", F.sum("count").over(side_window))
        .withColumn("at_most", F.sum("count").over(side_window.orderBy("n")))
        .withColumn("percent", explode(lit(list(percents))))
        .filter("100 * at_most >= percent * population")
        .groupBy("side", "percent", "population")
        .agg(F.min("n").alias("activity"))
    )


def estimate_distinct_counts(
    ratings: DataFrame, by: str, precision: int = 14
) -> DataFrame:
    """Estimate distinct users and items per ``by``, for each UTC year of ``loaded_at`` and overall.

    Each year is aggregated into HyperLogLog sketches, with an error of about 1% at the default
    precision. The period "all" merges those sketches, so the ratings are scanned once.
    """

    def build_sketch(col_name: str) -> Column:
        return hll_sketch_agg(
            when(col(col_name).isNotNull(), xxhash64(col_name)), precision
        )

    yearly_sketches = ratings.groupBy(
        by, utc_year("loaded_at").cast("string").alias("year")
    ).agg(
        count("*").alias("n"),
        build_sketch("user_id").alias("users"),
        build_sketch("item_id").alias("items"),
    )
    return (
        yearly_sketches.withColumn("period", explode(array("year", lit("all"))))
        .groupBy(by, "period")
        .agg(
            F.sum("n").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
            hll_sketch_estimate(hll_union_agg("items")).alias("approx_items"),
        )
    )
