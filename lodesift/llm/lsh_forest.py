"""Candidate pairs from an LSH forest (Bawa et al. 2005), plus exact search for oversized buckets.

Each tree is a sorted ordering of the signatures, so texts with a longer common prefix are closer
together. A text's candidates are its two neighbours and its region: the shallowest ancestor node
with at most ``region_size`` texts. Sparse parts of a tree are therefore searched at the root and
dense parts at greater depth, which bounds the candidates per text however many near-duplicates it
has.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    lead,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from lodesift.llm.corpus import store
from lodesift.llm.shingle_sets import (
    BRANCH_BITS,
    BRANCH_LEVELS,
    SimilarityConfig,
    explode_shingles,
)
from lodesift.operators.documents import PAIR_COMPARISON_COST
from lodesift.scale.joins import skew_join, get_tile_size, tiled_join, add_column_suffix
from lodesift.scale.scratch import release

PAIR_COLUMNS = ["node_a", "node_b", "component_a", "component_b"]


def find_colliding_leaves(nodes: DataFrame) -> DataFrame:
    """Return each ``node``, ``size`` and ``branch`` under every ``root`` with ``n_leaves`` > 1."""
    paths = inline(
        arrays_zip(col("roots").alias("root"), col("branches").alias("branch"))
    )
    roots = nodes.select(explode("roots").alias("root"))
    shared_roots = (
        roots.groupBy("root").agg(count("*").alias("n_leaves")).filter("n_leaves > 1")
    )
    return skew_join(nodes.select("node", "size", paths), shared_roots, "root")


def _common_prefix_length(branch: Column, other_branch: Column) -> Column:
    """Return two leaves' common prefix length below the root, or null if the other is missing."""
    prefix_diffs = (
        shiftright(branch.bitwiseXOR(other_branch), BRANCH_BITS * n)
        for n in range(BRANCH_LEVELS)
    )
    return reduce(add, ((diff == 0).cast("int") for diff in prefix_diffs))


def _passes_size_filter(
    size: Column, other_size: Column, config: SimilarityConfig
) -> Column:
    return 100 * least(size, other_size) >= config.percent * greatest(size, other_size)


def find_forest_candidates(leaves: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return candidate pairs as ``PAIR_COLUMNS``, lower node first, with their ``strength``.

    ``strength`` is the sum of the pair's common prefix lengths. Pairs within one ``component`` and
    pairs that fail the size filter are excluded. All other pairs under a root with at most
    ``region_size`` leaves are included. A root too large for one task is salted into partitions
    that are sorted separately.
    """
    leaf_hash = xxhash64("node", "root")
    partition_size = max(config.region_size, get_tile_size(leaves.sparkSession))
    salt = pmod(leaf_hash, ceil(col("n_leaves") / partition_size))
    window = Window.partitionBy("root", "part").orderBy("branch", "lot")
    branch = col("branch")
    region_size = config.region_size
    leaf = struct("node", "component", "size", "branch")
    next_leaves = array(
        *[lead("leaf", offset).over(window) for offset in range(1, region_size)]
    )
    # A tree node is oversized if one of its leaves shares its prefix with the leaf region_size
    # rows later.
    oversized_depth = _common_prefix_length(
        branch, lead(branch, region_size).over(window)
    )
    depth = coalesce(
        F.max("crowding").over(window.rowsBetween(-region_size, 0)) + 1, lit(0)
    )

    def is_candidate(other: Column, n_between: Column) -> Column:
        is_near = (n_between == 0) | (
            _common_prefix_length(branch, other["branch"]) >= col("depth")
        )
        is_cross_component = other["component"] != col("component")
        return (
            is_cross_component
            & is_near
            & _passes_size_filter(col("size"), other["size"], config)
        )

    endpoints = least("leaf", "other"), greatest("leaf", "other")
    prefix_length = config.root_depth + _common_prefix_length(
        branch, col("other.branch")
    )
    return (
        leaves.withColumns({"lot": leaf_hash, "part": salt, "leaf": leaf})
        .withColumns({"ahead": next_leaves, "crowding": oversized_depth})
        .withColumn("depth", depth)
        .withColumn("other", explode(F.filter("ahead", is_candidate)))
        .groupBy(
            *[
                endpoint[name]
                for name in ("node", "component")
                for endpoint in endpoints
            ]
        )
        .agg(F.sum(prefix_length))
        .toDF(*PAIR_COLUMNS, "strength")
    )


def _build_prefix_postings(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each text's rarest shingles, with the number of shingles ``left`` from that position.

    A shingle found in only one component cannot link two components. Such shingles rank first and
    count towards the prefix length, but are not emitted.
    """
    shingles = explode_shingles(texts, config)
    spans_components = F.min("component") < F.max("component")
    counts = shingles.groupBy("shingle").agg(
        count("*").alias("n"), spans_components.alias("is_mixed")
    )
    shared_shingles = skew_join(shingles, counts.filter("is_mixed"), "shingle")
    n_remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("n"), "shingle")
    )
    ranked = shared_shingles.select(
        "shingle", "node", "component", "size", n_remaining.cast("long").alias("left")
    )
    return ranked.filter(100 * col("left") >= config.percent * col("size"))


def find_prefix_filter_candidates(
    texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return every cross-component pair that could reach the threshold, as ``PAIR_COLUMNS``.

    ``texts`` has ``node``, ``component``, ``size`` and ``text``. This is a prefix-filtered join
    with a positional filter, so it has no false negatives. For each shingle, the component with the
    most postings is left off the probe side, so a large cluster of near-duplicates is not
    self-joined.
    """
    percent = config.percent
    # Largest set size with which the remaining shingles can still reach the threshold.
    max_match_size = floor(col("left") * (100 + percent) / percent) - col("size")
    postings = store(
        _build_prefix_postings(texts, config)
        .withColumn("room", max_match_size)
        .drop("left")
    )
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("n"), F.min("size").alias("size"), F.max("room").alias("room")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("n_components"),
        max_by("component", struct("n", "component")).alias("largest"),
        F.min("size").alias("least_size"),
        F.max("room").alias("most_room"),
    )
    pruned_postings = store(
        skew_join(postings, shingle_stats.filter("n_components > 1"), "shingle")
        .filter("least_size <= room AND size <= most_room")
        .select(*postings.columns, expr("component != largest AS asks"))
    )
    release(postings)
    probe_side = add_column_suffix(pruned_postings.filter("asks"), "_a", ["shingle"])
    return (
        tiled_join(
            probe_side,
            add_column_suffix(pruned_postings, "_b", ["shingle"]),
            ["shingle"],
            PAIR_COMPARISON_COST,
        )
        .filter("component_a != component_b AND (node_a < node_b OR NOT asks_b)")
        .filter("size_a <= room_b AND size_b <= room_a")
        .select(*PAIR_COLUMNS)
        .distinct()
    )
