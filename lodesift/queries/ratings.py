"""Queries that ingest ``rating_lines`` and deduplicate and mean-center ``ratings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lodesift.operators import ratings
from lodesift.operators.ratings import USER_ITEM_KEY
from lodesift.plans.ratings import (
    latest_ratings_table,
    load_rating_lines,
    upsert_ratings,
)
from lodesift.queries.common import (
    load_rating_lines_table,
    load_rating_matrix,
    create_scratch_run,
)
from lodesift.sources.ratings import (
    audit_rating_files,
    parse_once,
    parse_ratings,
    quarantine,
)
from lodesift.sources.tables import load_table


def _load_active_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings.get_active_ratings(load_table(spark, data_dir, "ratings"))


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every input line with its parsed fields or its rejection reason."""
    return load_rating_lines(
        load_rating_lines_table(spark, data_dir),
        create_scratch_run(spark, "rating_lines"),
    )


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which input files would fail a strict read, with error counts and the first bad line."""
    return audit_rating_files(
        parse_ratings(load_rating_lines_table(spark, data_dir)), file="file_name"
    )


def ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the new batch into the latest ratings table and return each row with its ``action``."""
    run = create_scratch_run(spark, "rating_lines")
    table = latest_ratings_table(spark, run.path("latest"))
    upsert_ratings(load_table(spark, data_dir, "ratings"), table)
    new_ratings = quarantine(
        parse_once(load_rating_lines_table(spark, data_dir)), run.path("quarantine")
    )
    action = (
        when(col("replaced").isNull(), "inserted").otherwise("updated").alias("action")
    )
    actions = upsert_ratings(new_ratings, table).select(*USER_ITEM_KEY, action)
    merged = (
        table.read()
        .select(*USER_ITEM_KEY, "rating", "ts")
        .join(actions, list(USER_ITEM_KEY), "left")
    )
    return merged.fillna({"action": "unchanged"})


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each user and item."""
    return ratings.get_latest_ratings(load_table(spark, data_dir, "ratings"))


def item_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's rating count, mean and norm after applying the activity filters."""
    return ratings.item_statistics(_load_active_ratings(spark, data_dir))


def item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's mean rating after applying the activity filters."""
    return ratings.item_means(_load_active_ratings(spark, data_dir))


def centred_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subtract the item mean from each rating that passes the activity filters."""
    active_ratings = _load_active_ratings(spark, data_dir)
    return ratings.center_ratings(
        active_ratings, ratings.item_means(active_ratings)
    ).select(*USER_ITEM_KEY, "centred")


def item_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Euclidean norm of each item's mean-centered ratings."""
    return ratings.item_norms(centred_ratings(spark, data_dir))


def target_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and mean-centered ratings for ``target_items``."""
    targets = load_table(spark, data_dir, "target_items")
    return ratings.get_target_ratings(load_rating_matrix(spark, data_dir), targets)
