"""Shingling, MinHash signatures and pairwise similarity for documents (``doc_id``, ``text``)."""

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    pmod,
    sha2,
    sort_array,
    struct,
    try_divide,
    unhex,
    xxhash64,
)

from lodesift.functions.minhash import N_HASHES, signature_similarity, minhash
from lodesift.functions.shingle_arrays import overlap, shingle_sets
from lodesift.functions.text import SHINGLE_LENGTH, shingles
from lodesift.scale.joins import (
    symmetrize_pairs,
    join_pair_details,
    skew_join,
    get_tile_size,
)
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import materialize

# Lower bound on the cost of comparing two documents, relative to counting one pair of numbers.
PAIR_COMPARISON_COST = 64


def text_digest() -> Column:
    """Return the binary SHA-256 hash of ``text`` as ``digest``."""
    return unhex(sha2("text", 256)).alias("digest")


def char_shingles(
    documents: DataFrame, length: int = SHINGLE_LENGTH, skip_first: bool = False
) -> DataFrame:
    """Return the sparse characteristic matrix: one row per ``doc_id`` and distinct ``shingle``."""
    shingle = explode(shingles("text", length, skip_first))
    return documents.select("doc_id", shingle.alias("shingle"))


def shingle_vocabulary(doc_shingles: DataFrame) -> DataFrame:
    """Return the document frequency ``n_docs`` of each ``shingle`` from :func:`char_shingles`."""
    return doc_shingles.groupBy("shingle").agg(count("*").alias("n_docs"))


def compute_minhash_signatures(
    documents: DataFrame,
    n_hashes: int = N_HASHES,
    length: int = SHINGLE_LENGTH,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``digest``, ``n_shingles`` and ``signature`` for each document.

    Documents too short to have a shingle are dropped.
    """
    hashed = documents.filter(F.length("text") >= length).select(
        "doc_id",
        text_digest(),
        minhash("text", n_hashes, length, seed).alias("minhash"),
    )
    return hashed.select("doc_id", "digest", "minhash.*")


def with_jaccard(pairs: DataFrame) -> DataFrame:
    """Derive ``n_either`` and ``jaccard`` from ``n_shared`` and the summed set sizes ``n_both``."""
    with_union_size = pairs.withColumn(
        "n_either", col("n_both") - col("n_shared")
    ).drop("n_both")
    return with_union_size.withColumn("jaccard", try_divide("n_shared", "n_either"))


def _join_document_column(
    pairs: DataFrame, doc_attributes: DataFrame, column: str, how: str
) -> DataFrame:
    """Join a large column onto both ids of each pair, shuffling only the referenced documents."""
    pairs = materialize(pairs)
    ids = pairs.select(explode(array("id_a", "id_b")).alias("id")).distinct()
    referenced_docs = doc_attributes.selectExpr("doc_id AS id", column).join(
        ids, "id", "semi"
    )
    return join_pair_details(pairs, materialize(referenced_docs), "id", how)


def _in_tiles(pairs: DataFrame) -> DataFrame:
    """Assign each pair a ``_tile`` key so that each tile references few documents.

    Near-duplicates usually share the same minimum neighbour id (their hub). Deriving the key from
    the hub colocates many of their pairs in each tile.
    """
    pairs = materialize(pairs)
    id_cols = ["id_a", "id_b"]
    edges = symmetrize_pairs(pairs.select(*id_cols), "id", ("id", "other"))
    hubs = edges.groupBy("id").agg(least("id", F.min("other"))).toDF("id_a", "_hub")
    hub_pairs = materialize(skew_join(pairs, hubs, "id_a"))
    members = hub_pairs.select("_hub", explode(array(*id_cols))).distinct()
    n_buckets = ceil(
        count("*") / get_tile_size(pairs.sparkSession, PAIR_COMPARISON_COST)
    )
    bucketed = skew_join(
        hub_pairs, members.groupBy("_hub").agg(n_buckets.alias("_pieces")), "_hub"
    )
    bucket_ids = sort_array(
        array(*[pmod(xxhash64(name), "_pieces") for name in id_cols])
    )
    return materialize(
        bucketed.select(*pairs.columns, xxhash64("_hub", bucket_ids).alias("_tile"))
    )


def with_exact_jaccard(
    pairs: DataFrame, documents: DataFrame, length: int = SHINGLE_LENGTH
) -> DataFrame:
    """Add ``n_shared``, ``n_either`` and their ratio ``jaccard`` to pairs of ``id_a`` and ``id_b``.

    ``jaccard`` is null if neither document has a shingle. Raw text is a tenth of the size of its
    shingles, so each text is shuffled once per tile that references it and shingled once there.
    """

    def iter_overlaps(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int]]:
        for offset, tile_pairs, tile_docs in zip(
            batch["pairs"].offsets, batch["pairs"], batch["members"]
        ):
            ids, texts = (field.to_pylist() for field in tile_docs.values.flatten())
            decoded = [(text or b"").decode(errors="replace") for text in texts]
            sets_by_id = {}
            for doc_id, shingle_ids in zip(ids, shingle_sets(decoded, length)):
                sets_by_id.setdefault(doc_id, []).append(shingle_ids)
            id_pairs = zip(
                *(
                    tile_pairs.values.field(name).to_pylist()
                    for name in ("id_a", "id_b")
                )
            )
            for row_idx, (id_a, id_b) in enumerate(id_pairs, offset.as_py()):
                for a, b in product(sets_by_id.get(id_a, ()), sets_by_id.get(id_b, ())):
                    yield row_idx, overlap(a, b), len(a) + len(b)

    def score_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, *sizes = np.fromiter(iter_overlaps(batch), (np.int64, 3)).T
            scored = pa.RecordBatch.from_struct_array(
                batch["pairs"].values.take(row_indices)
            )
            for name, values in zip(("n_shared", "n_both"), sizes):
                scored = scored.append_column(name, pa.array(values))
            yield scored

    def collect_by_tile(df: DataFrame, name: str, *fields: str) -> DataFrame:
        struct_list = collect_list(struct(*fields)).alias(name)
        return repartition_by_keys(df, "_tile").groupBy("_tile").agg(struct_list)

    tiled = _in_tiles(pairs)
    tile_doc_ids = tiled.select(
        "_tile", explode(array("id_a", "id_b")).alias("doc_id")
    ).distinct()
    texts = documents.selectExpr("doc_id", "binary(text) AS text")
    members = collect_by_tile(
        skew_join(tile_doc_ids, texts, "doc_id"), "members", *texts.columns
    )
    tiles = collect_by_tile(tiled, "pairs", *pairs.columns).join(
        members.hint("merge"), "_tile"
    )
    schema = f"{pairs.schema.toNullable().toDDL()}, n_shared long, n_both long"
    return with_jaccard(tiles.mapInArrow(score_tiles, schema))


def with_estimated_jaccard(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Add the MinHash Jaccard ``estimate`` to pairs of ``id_a`` and ``id_b``.

    The estimate is null if either document has no signature.
    """
    joined = _join_document_column(pairs, signatures, "signature", "left")
    return joined.select(
        *pairs.columns,
        signature_similarity("signature_a", "signature_b").alias("estimate"),
    )
