"""Pairwise similarity of documents that share a ``collection_id``."""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    map_from_arrays,
    octet_length,
    sqrt,
    zeroifnull,
)

from lodesift.functions.minhash import N_HASHES, signature_similarity, minhash
from lodesift.functions.shingle_arrays import shared_shingles
from lodesift.functions.text import SHINGLE_LENGTH
from lodesift.functions.vectors import to_matrix
from lodesift.operators.documents import PAIR_COMPARISON_COST, with_jaccard
from lodesift.operators.words import term_counts
from lodesift.scale.groups import GroupedRows
from lodesift.scale.scratch import materialize

# A long text is weighted as several rows, which limits the text in each tile to a few megabytes.
_BYTES_PER_ROW = 16_384


def group_by_collection(documents: DataFrame) -> GroupedRows:
    """Group documents by non-null ``collection_id``, with ``doc`` as the member column."""
    with_collection = documents.dropna(subset="collection_id")
    members = with_collection.selectExpr("collection_id", "doc_id AS doc", "text")
    row_weight = 1 + zeroifnull(octet_length("text")) / _BYTES_PER_ROW
    return GroupedRows.of(
        members, ["collection_id"], "doc", PAIR_COMPARISON_COST, row_weight
    )


def score_collections(
    collections: GroupedRows,
    shingle_length: int = SHINGLE_LENGTH,
    hash_counts: Sequence[int] = (),
) -> DataFrame:
    """Compute ``n_shared``, ``n_either`` and ``jaccard`` for every document pair in a collection.

    For each of the ``hash_counts``, ``estimate_<count>`` is the MinHash estimate from that many
    ``signature`` values. Texts are shuffled rather than shingles, and each task scores a tile of
    them with one matrix product.
    """

    def score_tile(
        tile: pa.Table, idx_a: np.ndarray, idx_b: np.ndarray
    ) -> dict[str, np.ndarray]:
        shared_counts = shared_shingles(
            tile["text"].fill_null("").to_pylist(), shingle_length
        )
        size_a = shared_counts[idx_a, idx_a]
        size_b = shared_counts[idx_b, idx_b]
        scores = {"n_shared": shared_counts[idx_a, idx_b], "n_both": size_a + size_b}
        if hash_counts:
            signatures = to_matrix(tile["signature"].combine_chunks())
            hash_matches = signatures[idx_a] == signatures[idx_b]
            lacks_signature = size_a * size_b == 0
            for n in hash_counts:
                scores[f"estimate_{n}"] = np.ma.array(
                    hash_matches[:, :n].sum(1) / n, mask=lacks_signature
                )
        return scores

    schema = [
        "n_shared long",
        "n_both long",
        *[f"estimate_{n} double" for n in hash_counts],
    ]
    return with_jaccard(collections.score_pairs(score_tile, ", ".join(schema)))


def compare_collections(
    documents: DataFrame,
    signatures: DataFrame,
    n_hashes: int = N_HASHES,
    shingle_length: int = SHINGLE_LENGTH,
) -> DataFrame:
    """Return the exact ``jaccard`` and MinHash ``estimate`` of document pairs per ``collection_id``.

    The result has a row for every pair ``doc_a`` < ``doc_b``, so large collections are processed in
    tiles. To get only the similar pairs, use :mod:`lodesift.operators.near_duplicates`.
    """
    collections = group_by_collection(documents)
    doc_signatures = signatures.selectExpr("doc_id AS doc", "signature")
    with_signatures = replace(
        collections, rows=collections.rows.join(doc_signatures, "doc", "left")
    )
    pairs = score_collections(with_signatures, shingle_length, [n_hashes])
    estimate = col(f"estimate_{n_hashes}").alias("estimate")
    return pairs.select("collection_id", "doc_a", "doc_b", "jaccard", estimate)


def estimate_collections(
    documents: DataFrame, n_hashes: int = N_HASHES, shingle_length: int = SHINGLE_LENGTH
) -> DataFrame:
    """Compute only the ``estimate`` of :func:`compare_collections`, without shuffling any text."""
    signature = minhash("text", n_hashes, shingle_length)["signature"].alias(
        "signature"
    )
    members = documents.dropna(subset="collection_id")
    signatures = materialize(
        members.select("collection_id", col("doc_id").alias("doc"), signature)
    )
    pairs = GroupedRows.of(
        signatures, ["collection_id"], "doc", PAIR_COMPARISON_COST
    ).pairs()
    estimate = signature_similarity("signature_a", "signature_b").alias("estimate")
    return pairs.select("collection_id", "doc_a", "doc_b", estimate)


def minhash_accuracy(
    documents: DataFrame,
    hash_counts: Sequence[int] = (25, 50, 100),
    shingle_length: int = SHINGLE_LENGTH,
) -> DataFrame:
    """Compute the ``rmse`` of in-collection estimates per signature length and 0.1-wide Jaccard bin."""
    collections = group_by_collection(
        documents.filter(length("text") >= shingle_length)
    )
    signature = minhash("text", max(hash_counts), shingle_length)["signature"]
    with_signatures = replace(
        collections, rows=collections.rows.withColumn("signature", signature)
    )
    pairs = score_collections(with_signatures, shingle_length, hash_counts)
    estimate_cols = [f"estimate_{n}" for n in hash_counts]
    estimates = map_from_arrays(lit(list(hash_counts)), array(*estimate_cols))
    jaccard_bin = expr("CAST(least(10 * n_shared div n_either, 9) AS int)").alias(
        "band"
    )
    return (
        pairs.select(
            jaccard_bin, "jaccard", explode(estimates).alias("n_hashes", "estimate")
        )
        .groupBy("n_hashes", "band")
        .agg(
            count("*").alias("n_pairs"),
            avg("jaccard").alias("mean_jaccard"),
            sqrt(avg((col("estimate") - col("jaccard")) ** 2)).alias("rmse"),
        )
    )


def document_cosine(documents: DataFrame) -> DataFrame:
    """Compute the ``dot`` and ``cosine`` of term counts for in-collection pairs that share a word."""
    counts = term_counts(
        documents.dropna(subset="collection_id"), by=["doc_id", "collection_id"]
    )
    norm = sqrt(F.sum(col("n") * col("n")).over(Window.partitionBy("doc_id")))
    terms = materialize(
        counts.withColumn("norm", norm).withColumnRenamed("doc_id", "doc")
    )
    dot = F.sum(col("n_a") * col("n_b"))
    return (
        GroupedRows.of(terms, ["collection_id", "word"], "doc")
        .pairs()
        .groupBy("collection_id", "doc_a", "doc_b")
        .agg(
            dot.alias("dot"),
            (dot / F.max(col("norm_a") * col("norm_b"))).alias("cosine"),
        )
    )
