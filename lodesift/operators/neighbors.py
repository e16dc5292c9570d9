"""Item-item similarity.

``sim`` is the cosine similarity of two items' centred rating vectors, with missing ratings treated
as zero. Norms cover all of an item's ratings, so it differs from the correlation over shared users.
Two items are neighbours if they share at least two users and ``sim`` is positive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, try_divide

from lodesift.functions.itemsets import frequency_ordered_id
from lodesift.functions.numeric import round_for_ranking, score_desc
from lodesift.operators.graphs import label_components
from lodesift.operators.ratings import RatingMatrix, get_target_ratings
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import (
    symmetrize_pairs,
    join_pair_details,
    skew_join,
    tiled_join,
)
from lodesift.scale.ranking import top_n_per_group
from lodesift.scale.scratch import materialize

N_NEIGHBORS = 50
MIN_COMMON_USERS = 2
# Floating-point error can turn a sum that should be zero into a tiny positive number.
MIN_SIMILARITY = 1e-12


def _score_and_filter_neighbors(pairs: DataFrame) -> DataFrame:
    """Compute ``sim`` from ``dot``, ``norm_a`` and ``norm_b``, and keep only neighbour pairs."""
    scored = pairs.withColumn("sim", try_divide("dot", col("norm_a") * col("norm_b")))
    return scored.filter(
        (col("n_common") >= MIN_COMMON_USERS) & (col("sim") > MIN_SIMILARITY)
    )


def co_rating_dot(matrix: RatingMatrix, targets: DataFrame) -> DataFrame:
    """Return shared user count ``n_common`` and ``dot`` product per ``target_id`` and ``item_id``."""
    target_ratings = get_target_ratings(matrix, targets).selectExpr(
        "target_id", "user_id", "centred AS target_centred"
    )
    ratings = matrix.cells.select("user_id", "item_id", "centred")
    product = col("centred") * col("target_centred")
    return (
        tiled_join(ratings, materialize(target_ratings), ["user_id"])
        .groupBy("target_id", "item_id")
        .agg(count("*").alias("n_common"), F.sum(product).alias("dot"))
    )


def item_similarity(matrix: RatingMatrix, targets: DataFrame) -> DataFrame:
    """Return :func:`co_rating_dot` plus ``sim`` for each target's neighbours, including itself."""
    norms = matrix.items.select("item_id", "norm")
    dot_products = skew_join(
        co_rating_dot(matrix, targets), norms.toDF("item_id", "norm_a"), "item_id"
    )
    dot_products = skew_join(
        dot_products, norms.toDF("target_id", "norm_b"), "target_id"
    )
    return _score_and_filter_neighbors(dot_products).select(
        "target_id", "item_id", "n_common", "dot", "sim"
    )


def _resolve_item_ids(dot_products: DataFrame, matrix: RatingMatrix) -> DataFrame:
    joined = join_pair_details(
        dot_products, matrix.items.select("item_no", "item_id", "norm"), "item_no"
    )
    neighbors = _score_and_filter_neighbors(joined.withColumnRenamed("n", "n_common"))
    return neighbors.select("item_id_a", "item_id_b", "n_common", "sim")


def neighbor_pairs(matrix: RatingMatrix) -> DataFrame:
    """Return each neighbour pair once, as ``item_id_a``, ``item_id_b``, ``n_common`` and ``sim``."""
    by_user = GroupedRows.of(
        matrix.cells.select("user_id", "item_no", "centred"), ["user_id"], "item_no"
    )
    dot_products = by_user.pair_counts(
        MIN_COMMON_USERS, weight="centred", rare_first=True
    )
    return _resolve_item_ids(dot_products.filter("dot > 0"), matrix)


def all_similarities(matrix: RatingMatrix) -> DataFrame:
    """Return neighbour pairs in both directions as ``target_id`` and ``item_id``; no self-pairs."""
    return symmetrize_pairs(neighbor_pairs(matrix), "item_id", ("target_id", "item_id"))


def top_k_neighbors(similarities: DataFrame, limit: int = N_NEIGHBORS) -> DataFrame:
    """Return each target's most similar other items with a ``rank``, breaking ties by lower id."""
    candidates = similarities.filter("target_id != item_id")
    return top_n_per_group(
        candidates, ["target_id"], [score_desc("sim"), "item_id"], limit
    )


def diff_neighbors(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each ``item_id`` and ``neighbor_id`` whose :func:`top_k_neighbors` rank changed.

    ``old_rank`` is null for added neighbours; ``new_rank`` and ``new_sim`` are null for removed ones.
    """
    key_exprs = "target_id AS item_id", "item_id AS neighbor_id"
    before = old.selectExpr(*key_exprs, "rank AS old_rank")
    after = new.selectExpr(*key_exprs, "rank AS new_rank", "sim AS new_sim")
    return before.join(after, ["item_id", "neighbor_id"], "full").filter(
        "NOT old_rank <=> new_rank"
    )


def cluster_items(matrix: RatingMatrix, min_sim: float = 0.3) -> DataFrame:
    """Cluster items into connected components of neighbours with similarity >= ``min_sim``.

    Each item is returned with its cluster's ``family_id`` and ``family_size``.
    """
    similar_pairs = neighbor_pairs(matrix).filter(round_for_ranking("sim") >= min_sim)
    nodes = matrix.items.select("item_id")
    edges = similar_pairs.select("item_id_a", "item_id_b")
    components = label_components(nodes, edges)
    return components.toDF("item_id", "family_id", "family_size")


def count_item_cooccurrences(
    baskets: DataFrame, min_common: int = MIN_COMMON_USERS
) -> DataFrame:
    """Return each ``item_id`` and ``other_id`` that share ``n_common`` >= ``min_common`` baskets.

    ``n_item`` and ``n_other`` are the two items' individual basket counts.
    """
    baskets = materialize(baskets)
    counts = baskets.groupBy("item_id").count().filter(col("count") >= min_common)
    items = materialize(
        counts.select(
            frequency_ordered_id("count").alias("item_no"), "item_id", "count"
        )
    )
    basket_items = materialize(
        skew_join(baskets, items, "item_id").select("basket_id", "item_no")
    )
    pairs = GroupedRows.of(basket_items, ["basket_id"], "item_no").pair_counts(
        min_common, rare_first=True
    )
    pairs = symmetrize_pairs(pairs, "item_no", ("item_no", "other_no"))
    pairs = skew_join(pairs, items.toDF("item_no", "item_id", "n_item"), "item_no")
    pairs = skew_join(pairs, items.toDF("other_no", "other_id", "n_other"), "other_no")
    return pairs.select(
        "item_id", "other_id", col("n").alias("n_common"), "n_item", "n_other"
    )


def top_cooccurring_items(baskets: DataFrame, limit: int = 10) -> DataFrame:
    """Return each item's most frequently co-occurring items, with ``rank`` and ``jaccard``."""
    order_by = [desc("n_common"), "other_id"]
    top_pairs = top_n_per_group(
        count_item_cooccurrences(baskets), ["item_id"], order_by, limit
    )
    jaccard = expr("n_common / (n_item + n_other - n_common)").alias("jaccard")
    return top_pairs.select("item_id", "other_id", "rank", "n_common", jaccard)
