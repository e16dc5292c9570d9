"""Merkle manifest of a corpus: a single root digest and an inclusion proof for every document.

Given a trusted root, any document or shard can be verified independently of the others. Texts are
hashed map-side, so only digests are shuffled and stored.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
    zeroifnull,
)

from lodesift.llm.corpus import doc_id, store, materialize_with_metrics
from lodesift.llm.merkle_sweeps import BAND_HEIGHT, MerkleForest
from lodesift.scale.joins import skew_join
from lodesift.scale.ranking import with_global_row_number
from lodesift.scale.scratch import scratch_scope

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


class Manifest(NamedTuple):
    """Manifest tables, usable with ``save_model`` and ``load_model``. Digests are lowercase hex."""

    shards: DataFrame
    """One row per ``shard`` (as a string), with its ``n_leaves``, ``subroot`` and the ``root``."""
    entries: DataFrame
    """One row per input row, with its ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    A proof lists each ``sibling`` on the path from the leaf to the root, with an ``is_left`` flag.
    """


def _length_prefixed(name: str) -> Column:
    """Encode a column as ``<byte length>:<value>``, or ``-`` if it is null."""
    value = col(name).cast("string")
    byte_length = octet_length(value).cast("string")
    return coalesce(concat(byte_length, lit(":"), value), lit("-"))


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the SHA-256 of a row's ``fields``, length-prefixed so the encoding is unambiguous."""
    return sha2(concat(*map(_length_prefixed, fields)), 256).alias("leaf")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Recompute the Merkle root from a leaf digest and its proof.

    A node without a sibling is hashed alone and appears as a proof step with a null ``sibling``.
    """

    def hash_with_sibling(digest: Column, step: Column) -> Column:
        sibling = coalesce(step["sibling"], lit(""))
        pair = when(step["is_left"], concat(sibling, digest))
        return sha2(pair.otherwise(concat(digest, sibling)), 256)

    return aggregate(proof, leaf, hash_with_sibling)


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    shard_by: str = "lang",
    band_height: int = BAND_HEIGHT,
) -> Manifest:
    """Hash each row to a leaf, each shard's leaves to a subroot, and the subroots to the root.

    Leaves are sorted by ``doc_id`` and shards by the bytes of their string value, both ascending
    with nulls first. Adjacent nodes are hashed in pairs, and a trailing odd node alone, until one
    node remains. ``band_height`` sets the levels processed per shuffle and does not affect the
    result.

    Every row becomes a leaf, including duplicates, and rows with the same id are sorted by digest.
    Null is distinct from an empty value, and rows with a null shard form their own shard. Texts are
    hashed in full regardless of length. Other columns are ignored. Empty input produces two empty
    tables.
    """
    with scratch_scope() as retain:
        shard = col(shard_by).cast("string").alias("shard")
        # A unique tiebreaker lets the sort spread many identical rows across tasks.
        row_id = monotonically_increasing_id().alias("serial")
        hashed = store(docs.select(shard, doc_id(), leaf_digest(fields), row_id))
        ranked = with_global_row_number(hashed, hashed.columns, "rank").withColumn(
            "key", _length_prefixed("shard")
        )
        shard_aggs = F.min("rank").alias("first"), count("*").alias("n_leaves")
        shards, metrics = materialize_with_metrics(
            ranked.groupBy("key", "shard").agg(*shard_aggs),
            n_shards=count("*"),
            largest=zeroifnull(F.max("n_leaves")),
        )
        shards = with_global_row_number(shards, ["first"], "tree")

        leaves = skew_join(ranked, shards.drop("shard"), "key").selectExpr(
            "tree",
            "rank - first AS place",
            "n_leaves",
            "doc_id AS origin",
            "leaf AS digest",
        )
        shard_trees = MerkleForest.grow(leaves, metrics["largest"], band_height)
        n_leaves_expr = f"{metrics['n_shards']}L AS n_leaves"
        subroots = shard_trees.tops.selectExpr(
            "tree - 1 AS place", n_leaves_expr, "tree AS origin", "digest"
        )
        root_tree = MerkleForest.grow(
            subroots.withColumn("tree", lit(0)), metrics["n_shards"], band_height
        )

        root = (
            lit(root_tree.tops.agg(F.max("digest")).first()[0])
            .cast("string")
            .alias("root")
        )
        leaf_proofs = shard_trees.proofs(
            root_tree.proofs().selectExpr("origin AS tree", "proof")
        )
        entries = leaf_proofs.select("origin", "digest", "top", root, "proof")
        shard_summary = shards.join(
            shard_trees.tops.selectExpr("tree", "digest AS subroot"), "tree"
        )
        return Manifest(
            retain(store(shard_summary.select("shard", "n_leaves", "subroot", root))),
            retain(store(entries.toDF("doc_id", "leaf", "subroot", "root", "proof"))),
        )


def verify_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return each entry with the ``folded_root`` recomputed from ``docs`` and a ``verified`` flag.

    An entry is matched to a row with the same leaf digest, falling back to the row with the same
    ``doc_id`` and the smallest digest. If neither exists, ``folded_root`` is null and verification
    fails. Proofs are joined only with changed rows, so they are not shuffled when few rows changed.
    """
    join_key = _length_prefixed("doc_id").alias("key")
    actual = store(
        docs.select(doc_id(), leaf_digest(fields)).select(join_key, "leaf").distinct()
    )
    expected = manifest.entries.select(join_key, "leaf").distinct()
    fallbacks = actual.groupBy("key").agg(F.min("leaf").alias("found"))
    mismatched = skew_join(
        expected.join(actual, ["key", "leaf"], "anti"), fallbacks, "key", "left"
    )
    changes = store(mismatched.select("leaf", struct("found").alias("change")))
    current_leaf = when(col("change").isNull(), col("leaf")).otherwise(
        col("change.found")
    )
    return (
        skew_join(manifest.entries, changes, "leaf", "left")
        .withColumn("folded_root", compute_root_from_proof(current_leaf, "proof"))
        .withColumn("verified", col("folded_root").eqNullSafe(col("root")))
        .drop("change")
    )


def find_unlisted_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return the ``doc_id`` and ``leaf`` of added or modified rows missing from the manifest."""
    actual = docs.select(doc_id(), leaf_digest(fields))
    return skew_join(
        store(actual), manifest.entries.select("leaf").distinct(), "leaf", "anti"
    )
