"""Queries on the user-item interactions in ``ratings`` and the effect of the activity filters."""

from pyspark.sql import DataFrame, SparkSession

from lodesift.operators import activity
from lodesift.operators.activity import BASKET_THRESHOLDS
from lodesift.queries.common import load_rating_baskets, format_baskets
from lodesift.sources.tables import load_table


def distinct_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user-item pairs in ``ratings``."""
    return activity.distinct_interactions(load_table(spark, data_dir, "ratings"))


def without_rare_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions with items that have at least ten users."""
    interactions = distinct_interactions(spark, data_dir)
    return activity.drop_rare_items(interactions, BASKET_THRESHOLDS.min_item_users)


def without_inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interactions of users with at least five items after rare items are dropped."""
    interactions = without_rare_items(spark, data_dir)
    return activity.drop_inactive_users(interactions, BASKET_THRESHOLDS.min_user_items)


def build_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one sorted basket per active user."""
    baskets = activity.build_baskets(load_rating_baskets(spark, data_dir))
    return format_baskets(baskets).withColumnRenamed("basket_id", "user_id")


def activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-core of the interactions: at least ten users per item, five items per user."""
    return activity.compute_k_core(distinct_interactions(spark, data_dir))


def activity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what the rare-item and inactive-user filters drop and retain, per category."""
    return activity.activity_funnel(
        load_table(spark, data_dir, "ratings"), by="category"
    )


def activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of items per user and users per item, for tuning the filter thresholds."""
    return activity.activity_quantiles(distinct_interactions(spark, data_dir))


def distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user and item counts per category, by load year and overall."""
    return activity.estimate_distinct_counts(
        load_table(spark, data_dir, "ratings"), by="category"
    )
