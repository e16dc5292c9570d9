"""Neighbour weights learned by regression instead of from similarity (Bell and Koren 2007)."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode, expr, lit, struct

from lodesift.operators.ratings import RatingMatrix, get_target_ratings
from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import materialize

L2_PENALTY = 10.0


def learn_neighbor_weights(
    matrix: RatingMatrix, neighbors: DataFrame, penalty: float = L2_PENALTY
) -> DataFrame:
    """Add a ``weight`` to each target's ranked neighbours, by ridge regression over its raters.

    Spark aggregates the normal equations, so a task solves one small linear system per target
    regardless of the number of raters. A rater contributes at most one value per neighbour.
    """
    neighbors = materialize(neighbors)
    join_keys = ["target_id", "user_id"]
    target_ratings = get_target_ratings(
        matrix, neighbors.selectExpr("target_id AS item_id")
    )
    features = (
        skew_join(
            matrix.cells, neighbors.select("target_id", "item_id", "rank"), "item_id"
        )
        .join(target_ratings.selectExpr(*join_keys, "centred AS outcome"), join_keys)
        .groupBy(*join_keys, "outcome")
        .agg(collect_list(struct("rank", "centred")).alias("values"))
    )
    # Give the target rank 0, so that column 0 is the right-hand side of the system.
    with_target = expr("array_append(values, struct(0 AS rank, outcome AS centred))")
    equations = (
        features.withColumn("row", explode("values"))
        .withColumn("column", explode(with_target))
        .groupBy("target_id", col("row.rank").alias("i"), col("column.rank").alias("j"))
        .agg(F.sum(col("row.centred") * col("column.centred")).alias("total"))
    )

    def solve(key: tuple, entries: pd.DataFrame) -> pd.DataFrame:
        size = int(entries["i"].max())
        system = np.zeros((size, size + 1))
        system[entries["i"] - 1, entries["j"]] = entries["total"]
        weights = np.linalg.solve(system[:, 1:] + penalty * np.eye(size), system[:, 0])
        return pd.DataFrame(
            {"target_id": key[0], "rank": range(1, size + 1), "weight": weights}
        )

    schema = neighbors.select("target_id", "rank", lit(0.0).alias("weight")).schema
    weights = equations.groupBy("target_id").applyInPandas(solve, schema)
    return neighbors.join(weights, ["target_id", "rank"])
