"""Connected components and PageRank on edge lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from lodesift.scale.joins import symmetrize_pairs, skew_join
from lodesift.scale.pinned import PrepartitionedTable
from lodesift.scale.scratch import materialize, materialize_with, release

_ITERATIONS_PER_TABLE = 5


def _CHECKPOINT_INTERVAL(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with the minimum id among itself and its neighbours, as ``least``.

    ``is_settled`` marks nodes that could be the centre or a leaf of a star.
    """
    node, neighbor = col("node"), col("other")
    return (
        symmetrize_pairs(edges, "node", ("node", "other"))
        .groupBy(node)
        .agg(
            least(node, F.min(neighbor)).alias("least"),
            ((F.min(neighbor) > node) | (count("*") == 1)).alias("is_settled"),
        )
    )


def _summarize_neighborhoods(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step.

    Large-star connects each node's higher neighbours to the minimum of its neighbourhood.
    Small-star does the same for its lower neighbours and the node itself.
    """
    low = col("node_a")
    high = col("node_b")
    min_node = col("least")
    min_neighbors = _CHECKPOINT_INTERVAL(edges).select(
        col("node").alias("node_a"), min_node
    )
    large_star = (
        skew_join(edges, min_neighbors, "node_a")
        .select(min_node.alias("node_a"), high)
        .distinct()
    )
    small_star = skew_join(
        large_star, large_star.groupBy(high).agg(F.min(low).alias("least")), "node_b"
    )
    relinked_node = when(low == min_node, high).otherwise(low)
    return small_star.select(
        min_node.alias("node_a"), relinked_node.alias("node_b")
    ).distinct()


def _contract_stars(edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to its ``component``, identified by its minimum node (the root).

    Roots have no row of their own. ``edges`` must have two columns. Star contraction (Kiveris et
    al. 2014) converges in a roughly logarithmic number of passes even on long chains, and only
    ever aggregates a node's neighbours.
    """
    endpoints = least(*edges.columns).alias("node_a"), greatest(*edges.columns).alias(
        "node_b"
    )
    current_edges = materialize(
        edges.select(*endpoints).filter("node_a < node_b").distinct()
    )
    while not _CHECKPOINT_INTERVAL(current_edges).filter("NOT is_settled").isEmpty():
        contracted = materialize(_summarize_neighborhoods(current_edges))
        release(current_edges)
        current_edges = contracted
    return current_edges.selectExpr("node_b AS node", "node_a AS component")


def label_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a single-column table with its ``component`` and component ``size``."""
    non_roots = _contract_stars(edges)
    labelled = nodes.toDF("node").join(non_roots, "node", "left")
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    with_counts = skew_join(
        labelled, non_roots.groupBy("component").count(), "component", "left"
    )
    return with_counts.select(
        "node", "component", (zeroifnull("count") + 1).alias("size")
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` and degree ``n_links``.

    The graph is weighted and undirected: ``edges`` must list each edge in both directions as
    ``node``, ``other`` and a positive ``weight``.
    """
    edges = materialize(edges)
    nodes, metrics = materialize_with(
        edges.groupBy("node").agg(
            count("*").alias("n_links"), F.sum("weight").alias("total")
        ),
        n=count("*"),
    )
    transition_prob = (col("weight") / col("total")).alias("share")
    transitions = materialize(
        skew_join(edges, nodes, "node").select("node", "other", transition_prob)
    )
    uniform_score = 1 / max(metrics["n"], 1)
    new_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") * col("share")
    )
    scores = checkpoint = nodes.select("node", lit(uniform_score).alias("score"))
    with PrepartitionedTable(transitions, ["node"], salt="other") as out_edges:
        for iteration in range(1, iterations + 1):
            contributions = out_edges.join(scores).groupBy(col("other").alias("node"))
            scores = contributions.agg(new_score.alias("score"))
            if iteration % _ITERATIONS_PER_TABLE == 0 or iteration == iterations:
                scores = materialize(scores)
                release(checkpoint)
                checkpoint = scores
    return nodes.join(scores, "node").select("node", "n_links", "score")
