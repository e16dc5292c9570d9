"""Next-item recommendation from implicit feedback: who rated what, ignoring the rating values.

For each item, the model keeps the other items that its users are most likely to rate (Deshpande and
Karypis 2004). Users are scored only against these top-N lists, never against the full catalogue.
Inputs are distinct pairs of ``user_id`` and ``item_id``.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    sequence,
    try_divide,
    zeroifnull,
)

from lodesift.functions.numeric import round_for_ranking
from lodesift.operators.neighbors import N_NEIGHBORS, count_item_cooccurrences
from lodesift.scale.joins import skew_join
from lodesift.scale.links import aggregate_over_links
from lodesift.scale.ranking import with_global_row_number, top_n_per_group
from lodesift.scale.scratch import materialize

_USER_ITEM_KEY = ["user_id", "item_id"]


class NextItemModel(NamedTuple):
    """Item-to-item conditional probabilities, with a popularity fallback."""

    links: DataFrame
    """``item_id``, ``target_id`` and the ``probability`` of rating the target given the item."""
    popularity: DataFrame
    """``item_id``, ``n_users`` and the 1-based popularity rank ``place`` (lower id wins ties)."""

    def recommend(self, interactions: DataFrame, limit: int = 10) -> DataFrame:
        """Return each user's top ``limit`` unseen items, with ``rank`` and ``score``.

        The score is the sum of the probabilities from the user's items. Short lists are backfilled
        with popular items, scored by their negated popularity rank.
        """
        interactions = interactions.select(*_USER_ITEM_KEY)
        order = [desc("score"), "item_id"]
        score = round_for_ranking(F.sum("probability")).alias("score")
        scored = aggregate_over_links(
            interactions, self.links, score
        ).withColumnRenamed("target_id", "item_id")
        personalized = materialize(top_n_per_group(scored, ["user_id"], order, limit))
        filled_users = personalized.filter(col("rank") == limit)
        unfilled_users = (
            interactions.groupBy("user_id")
            .count()
            .join(filled_users, "user_id", "anti")
        )
        candidate_ranks = explode(sequence(lit(1).cast("long"), col("count") + limit))
        fallback = (
            skew_join(
                unfilled_users.withColumn("place", candidate_ranks),
                self.popularity,
                "place",
            )
            .join(
                interactions.union(personalized.select(*_USER_ITEM_KEY)),
                _USER_ITEM_KEY,
                "anti",
            )
            .select(*_USER_ITEM_KEY, (-col("place")).cast("double").alias("score"))
        )
        top_items = top_n_per_group(
            personalized.drop("rank").unionByName(fallback), ["user_id"], order, limit
        )
        return top_items.select("user_id", "rank", "item_id", "score")

    def hit_rates(
        self,
        interactions: DataFrame,
        recommendations: DataFrame,
        held_out: DataFrame,
        limit: int = 10,
    ) -> DataFrame:
        """Compute leave-one-out hit rates for the recommendations and for a popularity baseline.

        A held-out item is a baseline hit if its popularity rank, minus the number of the user's own
        items ranked above it, is within ``limit``. This avoids building the baseline's lists.
        """
        item_ranks = self.popularity.select("item_id", "place")
        targets = skew_join(
            held_out.select(*_USER_ITEM_KEY), item_ranks, "item_id", "left"
        )
        seen_ranks = skew_join(interactions, item_ranks, "item_id").selectExpr(
            "user_id", "place AS own_place"
        )
        more_popular = skew_join(seen_ranks, targets, "user_id").filter(
            "own_place < place"
        )
        rank_offsets = more_popular.groupBy("user_id").count()
        outcomes = targets.join(rank_offsets, "user_id", "left").join(
            recommendations, _USER_ITEM_KEY, "left"
        )
        is_baseline_hit = col("place") - zeroifnull("count") <= limit
        return outcomes.agg(
            count("*").alias("n_users"),
            try_divide(count("rank"), count("*")).alias("hit_rate"),
            try_divide(count_if(is_baseline_hit), count("*")).alias("popular_hit_rate"),
        )


def fit_next_items(
    interactions: DataFrame, n_neighbors: int = N_NEIGHBORS
) -> NextItemModel:
    """Fit the model, keeping each item's ``n_neighbors`` most frequently co-occurring items."""
    cooccurrences = count_item_cooccurrences(
        interactions.selectExpr("user_id AS basket_id", "item_id")
    )
    neighbors = top_n_per_group(
        cooccurrences, ["item_id"], [desc("n_common"), "other_id"], n_neighbors
    )
    counts = interactions.groupBy("item_id").agg(count("*").alias("n_users"))
    return NextItemModel(
        neighbors.selectExpr(
            "item_id", "other_id AS target_id", "n_common / n_item AS probability"
        ),
        with_global_row_number(counts, [desc("n_users"), "item_id"], "place"),
    )
