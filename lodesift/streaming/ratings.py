"""Streaming jobs over raw rating files and parsed ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    collect_set,
    count,
    count_if,
    current_timestamp,
    expr,
    inline,
    lit,
    pmod,
    struct,
    unix_seconds,
)

from lodesift.functions.numeric import is_finite
from lodesift.operators.ratings import (
    USER_ITEM_KEY,
    item_statistics_from_counts,
    get_latest_ratings,
    filter_valid_ratings,
)
from lodesift.plans.recommenders import ItemModel
from lodesift.scale.scratch import materialize
from lodesift.sources.lines import with_line_numbers, with_read_order
from lodesift.sources.ratings import (
    FIELDS,
    VALID,
    parse_once,
    parse_ratings,
    rejected_lines,
    valid_ratings,
    without_valid_text,
)
from lodesift.streaming.sink import Maintained, start, open_managed_table, upsert

SECONDS_PER_WEEK = 604_800


def ingest_rating_lines(
    lines: DataFrame, folder: str, interval: str | None = None
) -> Maintained:
    """Append deduplicated valid ratings to ``ratings`` and rejected lines to ``quarantine``.

    The state store retains every rating, so duplicates are dropped however late they arrive, and no
    stored table is read. A stream cannot assign line numbers and the state store loses row order,
    so a second scan bypasses the store with each line's status, and each batch numbers those rows.
    """
    ratings, quarantine = (
        open_managed_table(lines, folder, name) for name in ("ratings", "quarantine")
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        materialized_df = materialize(with_read_order(batch_df))
        quarantine.write(
            batch_id, rejected_lines(materialized_df.filter("status IS NOT NULL"))
        )
        ratings.write(
            batch_id, materialized_df.filter("status IS NULL").select(*FIELDS)
        )

    parsed_df = parse_ratings(lines)
    deduplicated_df = valid_ratings(parsed_df).dropDuplicates()
    status_df = without_valid_text(parsed_df).drop(*FIELDS)
    combined_df = deduplicated_df.unionByName(status_df, allowMissingColumns=True)
    return start(combined_df, folder, process_batch, ratings, interval)


def keep_latest_ratings(
    ratings: DataFrame, folder: str, interval: str | None = None
) -> Maintained:
    """Maintain ``latest``: the latest rating and the row count (``n_seen``) per user and item."""
    latest = get_latest_ratings(ratings, count("*").alias("n_seen"))
    return upsert(latest, folder, "latest", USER_ITEM_KEY, interval)


def _build_rating_changelog(ratings: DataFrame) -> DataFrame:
    """Emit the current (``n`` = 1) and previous (-1) ``rating`` for each user and item in a batch.

    The state for a user and item holds its few versions, each tagged with the timestamp of the
    batch it arrived in. Spark reuses that timestamp when it replays a batch.
    """
    batch_ts = current_timestamp()
    versions = collect_set(struct("ts", "rating", "arrived")).alias("versions")
    updated_df = (
        filter_valid_ratings(ratings)
        .withColumn("arrived", batch_ts)
        .groupBy(*USER_ITEM_KEY)
        .agg(versions)
    )
    previous_versions = F.filter(
        "versions", lambda version: version["arrived"] != batch_ts
    )
    changes = [
        struct(
            array_max(history)["rating"].alias("rating"),
            lit(delta).cast("long").alias("n"),
        )
        for history, delta in (("versions", 1), (previous_versions, -1))
    ]
    return updated_df.select("item_id", inline(array(*changes))).dropna()


def track_item_statistics(
    ratings: DataFrame, folder: str, interval: str | None = None
) -> Maintained:
    """Maintain ``statistics``: each item's count, mean and norm over its users' latest ratings.

    An update must retract the rating it replaces. Running floating-point sums would accumulate
    rounding error, so the job keeps integer counts per item and rating value instead. That is the
    only table a batch reads, and it grows with the number of items, not the number of ratings.
    """
    counts = open_managed_table(ratings, folder, "rating_counts", ["item_id", "rating"])
    statistics = open_managed_table(ratings, folder, "statistics", ["item_id"])

    def sum_counts(df: DataFrame) -> DataFrame:
        return df.groupBy(*counts.keys).agg(F.sum("n").alias("n"))

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        deltas = materialize(sum_counts(batch_df))
        histograms = sum_counts(
            deltas.union(counts.before(batch_id, deltas, matching=["item_id"]))
        )
        statistics.write(
            batch_id, item_statistics_from_counts(counts.write(batch_id, histograms))
        )

    return start(
        _build_rating_changelog(ratings), folder, process_batch, statistics, interval
    )


def track_weekly_ratings(
    ratings: DataFrame, folder: str, interval: str | None = None
) -> Maintained:
    """Maintain ``weeks``: the rating count and mean per category and event-time ``week_start``.

    ``n_late`` counts the ratings that were loaded more than a week after their event time.
    """
    ts = col("ts")
    loaded_at_ceil = unix_seconds(
        col("loaded_at") + expr("INTERVAL 999999 MICROSECONDS")
    )
    weekly_stats = (
        ratings.filter(ts.isNotNull() & is_finite("rating"))
        .groupBy("category", (ts - pmod(ts, lit(SECONDS_PER_WEEK))).alias("week_start"))
        .agg(
            count("*").alias("n_ratings"),
            avg("rating").alias("mean_rating"),
            count_if(loaded_at_ceil - SECONDS_PER_WEEK > ts).alias("n_late"),
        )
    )
    return upsert(weekly_stats, folder, "weeks", ["category", "week_start"], interval)


def score_rating_lines(
    lines: DataFrame, folder: str, model: ItemModel, interval: str | None = None
) -> Maintained:
    """Score valid lines with a saved model and append those with a ``prediction`` to ``scores``."""
    scores = open_managed_table(lines, folder, "scores")
    predictor = model.predictor()

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        valid_df = with_line_numbers(parse_once(batch_df)).filter(
            col("status") == VALID
        )
        predictions = predictor.predict(valid_df.drop("line_text", "status", "ts"))
        scores.write(batch_id, predictions.filter("prediction IS NOT NULL"))

    return start(lines, folder, process_batch, scores, interval)
