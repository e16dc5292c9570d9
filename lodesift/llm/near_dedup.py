"""Near-duplicate detection using an LSH forest, with candidates verified on full shingle sets.

Documents with identical shingle sets are collapsed into one node. Edges are then found in three
rounds, each comparing only nodes that are not yet connected: each node's best candidates, all
remaining forest candidates, and an exact search among nodes whose oversized root bucket still spans
multiple components.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    inline,
    max_by,
    monotonically_increasing_id,
    struct,
)

from lodesift.llm import lsh_forest, shingle_sets
from lodesift.llm.corpus import (
    DOC_KEY,
    doc_id,
    doc_key_columns,
    to_keyed_rows,
    to_keyed_texts,
    store,
    materialize_with_count,
)
from lodesift.llm.lsh_forest import PAIR_COLUMNS
from lodesift.llm.shingle_sets import SimilarityConfig
from lodesift.operators.graphs import _contract_stars
from lodesift.scale.joins import join_pair_details, skew_join
from lodesift.scale.scratch import release


class _SimilarityGraph(NamedTuple):
    """The ``text``, ``size`` and component label of each ``node`` that shares an LSH root."""

    texts: DataFrame
    labels: DataFrame
    likeness: SimilarityConfig

    def link(self, candidates: DataFrame) -> _SimilarityGraph:
        """Verify cross-component candidate pairs and merge the components of those that match."""
        candidate_pairs, n_candidates = materialize_with_count(
            candidates.select(*PAIR_COLUMNS)
        )
        if not n_candidates:
            return self
        text_pairs = join_pair_details(
            candidate_pairs, self.texts.select("node", "text"), "node"
        )
        is_match = shingle_sets.compare_shingle_sets("text_a", "text_b", self.likeness)
        edges = (
            text_pairs.select("component_a", "component_b", is_match)
            .filter("is_link")
            .drop("is_link")
        )
        edges, n_edges = materialize_with_count(edges)
        release(candidate_pairs)
        if not n_edges:
            return self
        component_mapping = _contract_stars(edges).toDF("component", "united")
        labels = skew_join(self.labels, component_mapping, "component", "left")
        labels = store(
            labels.select("node", coalesce("united", "component").alias("component"))
        )
        release(edges, self.labels)
        return self._replace(labels=labels)

    def undecided(self, leaves: DataFrame) -> DataFrame:
        """Return texts under roots that exceed ``region_size`` and span multiple components."""
        oversized = leaves.filter(col("n_leaves") > self.likeness.region_size)
        oversized = oversized.select("root", "node").join(self.labels, "node")
        spans_components = (F.min("component") < F.max("component")).alias("is_mixed")
        mixed_roots = oversized.groupBy("root").agg(spans_components).filter("is_mixed")
        nodes = (
            skew_join(oversized, mixed_roots, "root", "semi")
            .select("node", "component")
            .distinct()
        )
        return self.texts.join(nodes, "node")


def _select_best_candidates(candidates: DataFrame) -> DataFrame:
    """Select each node's strongest candidate (likeliest match) and lowest (keeps paths short)."""
    pair = struct(*PAIR_COLUMNS)
    best_pair_aggs = max_by(pair, struct("strength", -col("node_a"))), F.min(pair)
    best_pairs = candidates.groupBy("node_b").agg(
        array_distinct(array(*best_pair_aggs)).alias("pairs")
    )
    return best_pairs.select(inline("pairs"))


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares an LSH root with another node."""
    leaves = store(lsh_forest.find_colliding_leaves(nodes))
    colliding_nodes = nodes.select("node", "size", *DOC_KEY).join(
        leaves.select("node").distinct(), "node"
    )
    texts = skew_join(to_keyed_texts(docs), colliding_nodes, DOC_KEY).select(
        "node", "size", "text"
    )
    texts = store(texts.distinct())
    graph = _SimilarityGraph(
        texts, texts.select("node", col("node").alias("component")), config
    )
    initial_candidates = lsh_forest.find_forest_candidates(
        leaves.withColumn("component", col("node")), config
    )
    graph = graph.link(_select_best_candidates(initial_candidates))
    graph = graph.link(
        lsh_forest.find_forest_candidates(leaves.join(graph.labels, "node"), config)
    )
    unresolved, n_unresolved = materialize_with_count(graph.undecided(leaves))
    if n_unresolved:
        graph = graph.link(lsh_forest.find_prefix_filter_candidates(unresolved, config))
    labels = store(graph.labels)
    release(leaves, texts, unresolved)
    return labels


def _assign_duplicate_groups(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``DOC_KEY``, ``doc_id``, ``n_shingles``, ``component_id`` and ``first``.

    ``first`` identifies the representative row of the group.
    """
    sketches = store(
        docs.select(
            doc_id(), *doc_key_columns(), shingle_sets.compute_sketch("text", config)
        )
    )
    sketch_aggs = [
        any_value(name).alias(name) for name in ("size", "roots", "branches")
    ]
    nodes = store(
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min(struct(*DOC_KEY, "doc_id")).alias("first"), *sketch_aggs)
        .select(
            "*",
            "first.doc",
            "first.variant",
            monotonically_increasing_id().alias("node"),
        )
    )
    labelled = nodes.select("node", "digest", "first").join(
        _find_connected_components(docs, nodes, config), "node", "left"
    )
    labelled = labelled.withColumn("component", coalesce("component", "node"))
    representatives = labelled.groupBy("component").agg(F.min("first").alias("first"))
    groups = skew_join(
        labelled.select("digest", "component"), representatives, "component"
    )
    representative = coalesce("first", struct(*DOC_KEY, "doc_id"))
    return skew_join(sketches, groups, "digest", "left").select(
        *DOC_KEY,
        "doc_id",
        col("size").alias("n_shingles"),
        representative["doc_id"].alias("component_id"),
        representative.alias("first"),
    )


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, its group's smallest id.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
    forms a single shingle. A text that is null or has no words matches nothing. Every row gets a
    result and is matched on its own text, even if its id is duplicated. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. Each text is shingled whole by a
    single task, which needs tens of times the text's size in memory.
    """
    return _assign_duplicate_groups(docs, config).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_near_duplicate_groups`.

    Rows are returned unchanged. If several rows share that id, only one is kept.
    """
    is_representative = "doc = first.doc AND variant = first.variant"
    representatives = (
        _assign_duplicate_groups(docs, config)
        .filter(is_representative)
        .select(*DOC_KEY)
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(*DOC_KEY))
    unique_rows = to_keyed_rows(docs).withColumn("nth", row_number).filter("nth = 1")
    return unique_rows.join(representatives.distinct(), DOC_KEY, "semi").select("row.*")
