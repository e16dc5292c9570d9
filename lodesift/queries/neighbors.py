"""Item-item similarity and collaborative filtering queries over ``ratings``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodesift.models.neighbor_weights import learn_neighbor_weights
from lodesift.operators import graphs, neighbors, prediction
from lodesift.operators.itemsets import MIN_SUPPORT
from lodesift.operators.ratings import RatingMatrix, get_active_ratings, hold_out_latest
from lodesift.operators.strong_pairs import find_similar_pairs
from lodesift.plans.item_model_refresh import refresh_item_model
from lodesift.plans.recommenders import build_item_model
from lodesift.queries.common import (
    load_rating_lines_table,
    load_rating_baskets,
    load_rating_matrix,
    create_scratch_run,
)
from lodesift.scale.scratch import new_scratch_path
from lodesift.sources.ratings import parse_once, quarantine
from lodesift.sources.tables import load_table

NEIGHBOR_COUNT_GRID = (2, 3, 5, 10, 50)


def _build_target_similarities(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame]:
    """Return the rating matrix and the item similarities for ``target_items``."""
    matrix = load_rating_matrix(spark, data_dir)
    return matrix, neighbors.item_similarity(
        matrix, load_table(spark, data_dir, "target_items")
    )


def _build_holdout_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[RatingMatrix, DataFrame, DataFrame]:
    """Return the training matrix, its similarities and each user's held-out latest rating."""
    training, held_out = hold_out_latest(
        get_active_ratings(load_table(spark, data_dir, "ratings"))
    )
    matrix = RatingMatrix.of(training)
    return matrix, neighbors.all_similarities(matrix), held_out


def co_rating_dots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-rater count and dot product between each target and its co-rated items."""
    targets = load_table(spark, data_dir, "target_items")
    return neighbors.co_rating_dot(load_rating_matrix(spark, data_dir), targets)


def item_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the similarity between each target item and all of its neighbors."""
    return _build_target_similarities(spark, data_dir)[1]


def top_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target and non-rater, return the 50 most similar items that the user rated."""
    rated_neighbors = prediction.evidence_for_non_raters(
        *_build_target_similarities(spark, data_dir)
    )
    top_k = prediction.top_neighbors(rated_neighbors)
    return top_k.select("target_id", "user_id", "rank", "item_id", "sim", "centred")


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each target item's rating for the users who have not rated it."""
    return prediction.predict_ratings(*_build_target_similarities(spark, data_dir))


def learned_neighbor_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit regression weights for each target's 50 nearest neighbors."""
    matrix, similarities = _build_target_similarities(spark, data_dir)
    weights = learn_neighbor_weights(matrix, neighbors.top_k_neighbors(similarities))
    return weights.select("target_id", "item_id", "sim", "weight")


def non_rater_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each target, return the mean-centered ratings of the users who have not rated it."""
    targets = load_table(spark, data_dir, "target_items")
    return prediction.unrated_user_ratings(load_rating_matrix(spark, data_dir), targets)


def completed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of observed and predicted ratings for each target."""
    matrix, similarities = _build_target_similarities(spark, data_dir)
    predictions = prediction.predict_ratings(matrix, similarities)
    targets = load_table(spark, data_dir, "target_items")
    return prediction.complete_item_row(matrix, targets, predictions)


def all_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 nearest neighbors of every item."""
    model = build_item_model(
        load_table(spark, data_dir, "ratings"), new_scratch_path(spark)
    )
    id_exprs = "target_id AS item_id", "item_id AS neighbor_id"
    return model.neighbors.selectExpr(*id_exprs, "rank", "n_common", "sim")


def neighbor_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return neighbors added, removed or re-ranked by a model refresh from ``rating_lines``."""
    run = create_scratch_run(spark, "rating_lines")
    refresh_item_model(load_table(spark, data_dir, "ratings"), run.path("model"))
    new_ratings = quarantine(
        parse_once(load_rating_lines_table(spark, data_dir)), run.path("quarantine")
    )
    return refresh_item_model(new_ratings, run.path("model"))


def top_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top 10 unrated items for every active user."""
    matrix = load_rating_matrix(spark, data_dir)
    return prediction.recommend(
        matrix, neighbors.top_k_neighbors(neighbors.all_similarities(matrix))
    )


def holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's held-out latest rating with its prediction from the remaining ratings."""
    matrix, similarities, held_out = _build_holdout_inputs(spark, data_dir)
    return prediction.Predictor.of(matrix, similarities).predict(held_out)


def neighbor_count_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the holdout RMSE of several neighborhood sizes with the item-mean baseline."""
    matrix, similarities, held_out = _build_holdout_inputs(spark, data_dir)
    return prediction.error_by_neighbor_count(
        matrix, similarities, held_out, NEIGHBOR_COUNT_GRID
    )


def strong_item_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find item pairs with similarity >= 0.3. Popular items' users are sampled, so a few pairs may be missed."""
    similar_pairs = find_similar_pairs(load_rating_matrix(spark, data_dir))
    return similar_pairs.selectExpr("item_a", "item_b", "sim AS estimate")


def item_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster items into the connected components of the thresholded similarity graph."""
    return neighbors.cluster_items(load_rating_matrix(spark, data_dir))


def also_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequently co-rated items for every item."""
    return neighbors.top_cooccurring_items(load_rating_baskets(spark, data_dir))


def item_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each item's PageRank in the graph of frequent pairs."""
    pairs = neighbors.count_item_cooccurrences(
        load_rating_baskets(spark, data_dir), MIN_SUPPORT
    )
    edges = pairs.selectExpr(
        "item_id AS node", "other_id AS other", "n_common AS weight"
    )
    return graphs.pagerank(edges).withColumnRenamed("node", "item_id")
