"""Build the mean-centred user-item matrix from rating histories.

Ratings have ``user_id``, ``item_id``, ``rating`` and a timestamp ``ts`` of any orderable type.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    greatest,
    lit,
    rint,
    shiftleft,
    shiftright,
    sqrt,
    struct,
    var_pop,
    when,
)
from pyspark.sql.types import IntegralType

from lodesift.functions.itemsets import frequency_ordered_id
from lodesift.functions.numeric import is_finite
from lodesift.operators.activity import (
    ITEM_SALT_COL,
    RATING_THRESHOLDS,
    Activity,
    repartition_by_item,
    filter_by_activity,
)
from lodesift.scale.joins import salted_join, skew_join
from lodesift.scale.scratch import materialize, release

USER_ITEM_KEY = ("user_id", "item_id")

# A timestamp and a rating (in thousandths) are packed into one long. The bit widths are enough for
# epoch milliseconds and percentage ratings.
_RATING_SCALE_FACTOR = 1000
_RATING_BITS = 20
_RATING_OFFSET = 1 << _RATING_BITS - 1
_TIMESTAMP_LIMIT = 1 << 63 - _RATING_BITS


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a non-null user, item and timestamp and a finite rating."""
    return ratings.dropna(subset=[*USER_ITEM_KEY, "ts"]).filter(is_finite("rating"))


def _pack_version() -> Column:
    """Pack ``ts`` and ``rating`` into an order-preserving long, or null if packing is lossy."""
    ts = col("ts").cast("long")
    rating = col("rating")
    scaled_rating = rint(rating * _RATING_SCALE_FACTOR)
    rating_fits = (scaled_rating / _RATING_SCALE_FACTOR == rating) & (
        F.abs(scaled_rating) < _RATING_OFFSET
    )
    packed = shiftleft(ts, _RATING_BITS).bitwiseOR(
        (scaled_rating + _RATING_OFFSET).try_cast("long")
    )
    return when(
        rating_fits & ts.between(-_TIMESTAMP_LIMIT, _TIMESTAMP_LIMIT - 1), packed
    )


def _unpack_version(packed: Column) -> Column:
    ts = shiftright(packed, _RATING_BITS)
    scaled_rating = packed - shiftleft(ts, _RATING_BITS) - _RATING_OFFSET
    return struct(
        ts.alias("ts"), (scaled_rating / _RATING_SCALE_FACTOR).alias("rating")
    )


def get_latest_ratings(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest rating per user and item, along with any ``extra_aggs``.

    Ties go to the higher rating. Rows with a null user, item or timestamp, or without a finite
    rating, are ignored.

    Taking the max of a (timestamp, rating) struct forces a sort aggregate, which sorts before and
    after the shuffle. Packing both into one long allows a hash aggregate instead. A second scan
    finds the rows that cannot be packed losslessly, and only those are sorted. The sort aggregate
    is also used for streams, other column types and the output of :func:`repartition_by_item`,
    which needs no further shuffle and requires that sort order downstream anyway.
    """
    valid_df = filter_valid_ratings(ratings)
    latest = F.max(struct("ts", "rating")).alias("latest")
    ts_type = valid_df.schema["ts"].dataType
    can_pack = (
        isinstance(ts_type, IntegralType) and ("rating", "double") in valid_df.dtypes
    )
    if ITEM_SALT_COL in valid_df.columns:
        latest_df = valid_df.groupBy("item_id", ITEM_SALT_COL, "user_id").agg(
            latest, *extra_aggs
        )
    elif can_pack and not valid_df.isStreaming:
        packed_df = valid_df.groupBy(*USER_ITEM_KEY).agg(
            F.max(_pack_version()).alias("packed"), *extra_aggs
        )
        fallback_df = (
            valid_df.filter(_pack_version().isNull())
            .groupBy(*USER_ITEM_KEY)
            .agg(latest)
        )
        max_version = greatest("latest", _unpack_version(col("packed")))
        latest_df = (
            packed_df.join(fallback_df, list(USER_ITEM_KEY), "left")
            .withColumn("latest", max_version)
            .drop("packed")
        )
    else:
        latest_df = valid_df.groupBy(*USER_ITEM_KEY).agg(latest, *extra_aggs)
    ts = col("latest.ts").cast(ts_type).alias("ts")
    return latest_df.select(
        *USER_ITEM_KEY,
        "latest.rating",
        ts,
        *latest_df.drop(*USER_ITEM_KEY, "latest").columns,
    )


def get_changed_ratings(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` latest ratings that are new or supersede an ``existing`` rating.

    ``replaced`` holds the superseded rating, or null for a new user-item pair.
    """
    existing_versions = existing.select(
        *USER_ITEM_KEY, struct("ts", "rating").alias("old")
    )
    is_changed = col("old").isNull() | (struct("ts", "rating") > col("old"))
    changed_df = incoming.join(existing_versions, list(USER_ITEM_KEY), "left").filter(
        is_changed
    )
    return changed_df.select(
        *USER_ITEM_KEY, "rating", "ts", col("old.rating").alias("replaced")
    )


def _deduplicate_by_item_partition(ratings: DataFrame, activity: Activity) -> DataFrame:
    valid_df = filter_valid_ratings(ratings).select(*USER_ITEM_KEY, "rating", "ts")
    return get_latest_ratings(repartition_by_item(valid_df, activity))


def get_active_ratings(
    ratings: DataFrame, activity: Activity = RATING_THRESHOLDS
) -> DataFrame:
    """Materialize the latest ratings whose user and item meet the activity thresholds."""
    return materialize(
        filter_by_activity(_deduplicate_by_item_partition(ratings, activity), activity)
    )


def hold_out_latest(ratings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ratings into a training set and a holdout set of each user's latest rating.

    Ties go to the greatest item id. In the holdout set, the rating column is named ``actual``.
    """
    latest = F.max(struct("ts", "item_id", "rating"))
    holdout_cols = latest["item_id"].alias("item_id"), latest["rating"].alias("actual")
    holdout_df = materialize(ratings.groupBy("user_id").agg(*holdout_cols))
    return (
        materialize(ratings.join(holdout_df, list(USER_ITEM_KEY), "anti")),
        holdout_df,
    )


def _guard_zero_variance(if_constant: Column, otherwise: Column) -> Column:
    """Use ``if_constant`` when all ratings are equal, so rounding cannot give a nonzero norm."""
    return when(F.min("rating") == F.max("rating"), if_constant).otherwise(otherwise)


def item_statistics(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each item's ``n_ratings``, ``mean_rating`` and centred ``norm`` in one pass."""
    return ratings.groupBy("item_id").agg(
        count("*").alias("n_ratings"),
        _guard_zero_variance(F.min("rating"), avg("rating")).alias("mean_rating"),
        _guard_zero_variance(lit(0.0), sqrt(var_pop("rating") * count("*"))).alias(
            "norm"
        ),
        *extra_aggs,
    )


def item_statistics_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`item_statistics` from user counts ``n`` per ``item_id`` and ``rating``."""
    n, rating = col("n"), col("rating")
    positive_counts = counts.filter(n > 0)
    means = positive_counts.groupBy("item_id").agg(
        _guard_zero_variance(F.min(rating), F.sum(n * rating) / F.sum(n)).alias(
            "mean_rating"
        )
    )
    return (
        skew_join(positive_counts, means, "item_id")
        .groupBy("item_id")
        .agg(
            F.sum(n).alias("n_ratings"),
            F.max("mean_rating").alias("mean_rating"),
            sqrt(F.sum(n * (rating - col("mean_rating")) ** 2)).alias("norm"),
        )
    )


def item_means(ratings: DataFrame) -> DataFrame:
    """Return the ``mean_rating`` of each item."""
    return item_statistics(ratings).select("item_id", "mean_rating")


def center_ratings(ratings: DataFrame, means: DataFrame) -> DataFrame:
    """Join ``means`` and add ``centred``, the rating minus its item's ``mean_rating``."""
    joined_df = salted_join(ratings, means, "item_id", salt="user_id")
    return joined_df.withColumn("centred", col("rating") - col("mean_rating"))


def item_norms(centred: DataFrame) -> DataFrame:
    """Compute the Euclidean ``norm`` of each item's ``centred`` ratings."""
    return centred.groupBy("item_id").agg(
        sqrt(F.sum(col("centred") ** 2)).alias("norm")
    )


class RatingMatrix(NamedTuple):
    """A user-item matrix centred on item means. ``item_no`` is a compact surrogate key."""

    cells: DataFrame
    """``user_id``, ``item_id``, ``item_no``, ``rating`` and ``centred``."""
    items: DataFrame
    """``item_id``, ``item_no``, ``n_ratings``, ``mean_rating`` and ``norm``."""

    @classmethod
    def of_history(
        cls, ratings: DataFrame, activity: Activity = RATING_THRESHOLDS
    ) -> RatingMatrix:
        """Build the matrix from the rows of :func:`get_active_ratings`, dropping ``ts`` early."""
        latest_df = _deduplicate_by_item_partition(ratings, activity).drop("ts")
        active_df = materialize(filter_by_activity(latest_df, activity))
        matrix = cls.of(active_df)
        release(active_df)
        return matrix

    @classmethod
    def of(cls, ratings: DataFrame) -> RatingMatrix:
        """Build the matrix from ratings that are unique per user and item."""
        ratings = materialize(ratings)
        item_stats = item_statistics(ratings).withColumn(
            "item_no", frequency_ordered_id("n_ratings")
        )
        items = materialize(item_stats)
        cells = center_ratings(ratings, items).select(
            *USER_ITEM_KEY, "item_no", "rating", "centred"
        )
        return cls(materialize(cells), items)

    def most_rated_item(self) -> DataFrame:
        """Return the most-rated ``item_id`` as a targets DataFrame. Ties go to the lowest id."""
        return (
            self.items.orderBy(desc("n_ratings"), "item_id").limit(1).select("item_id")
        )


def get_target_ratings(matrix: RatingMatrix, targets: DataFrame) -> DataFrame:
    """Return ``target_id``, ``user_id``, ``rating`` and ``centred`` for the items in ``targets``.

    Targets are deduplicated, and unknown targets produce no rows.
    """
    target_cells = skew_join(
        matrix.cells, targets.select("item_id").distinct(), "item_id", "semi"
    )
    return target_cells.select(
        col("item_id").alias("target_id"), "user_id", "rating", "centred"
    )
