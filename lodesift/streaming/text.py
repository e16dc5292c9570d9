"""Streaming jobs over crawl lines and documents."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, length
from pyspark.sql.streaming.state import GroupState

from lodesift.functions.shingle_arrays import shared_shingles
from lodesift.functions.text import SHINGLE_LENGTH
from lodesift.operators.contexts import PHRASE, context_word_count
from lodesift.operators.near_duplicates import similar_pairs_exact
from lodesift.operators.set_similarity import check_threshold
from lodesift.scale.joins import skew_join, get_tile_size
from lodesift.scale.scratch import materialize, materialize_with
from lodesift.streaming.lanes import STATEFUL_BUCKET, assign_salt_buckets
from lodesift.streaming.sink import Maintained, start, open_managed_table, upsert

_SCOPE_COLUMNS = ["collection_id"]
_PAIR_COLUMNS = [*_SCOPE_COLUMNS, "doc_a", "doc_b", "jaccard"]
# A document counts as one row toward the tile size, plus one row per this many characters.
_CHARS_PER_ROW = 2_048


def count_context_words(
    lines: DataFrame, folder: str, phrase: str = PHRASE, interval: str | None = None
) -> Maintained:
    """Maintain ``counts`` of each ``word`` after the phrase. Readers apply their own threshold."""
    counts = context_word_count(lines, phrase)
    return upsert(counts, folder, "counts", ["word"], interval, phrase=phrase)


def match_arriving_documents(
    documents: DataFrame,
    folder: str,
    threshold: float = 0.5,
    interval: str | None = None,
) -> Maintained:
    """Append each similar pair within a collection to ``pairs`` when its second document arrives.

    Collections are held in the state store, where only pairs with a new document are scored, so a
    batch reads no stored table. A collection that exceeds the tile size is moved to a table, which
    is searched in parallel by any batch that adds to it. Each ``doc_id`` must arrive only once.
    """
    check_threshold(threshold)
    large_collections, pairs = (
        open_managed_table(documents, folder, name)
        for name in ("large_collections", "pairs")
    )

    def process_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_df, counts = materialize_with(batch_df, texts=count("text"))
        new_pairs = batch_df.where("text IS NULL").select(*_PAIR_COLUMNS)
        if counts["texts"]:
            overflow_docs = batch_df.where("text IS NOT NULL").withColumnRenamed(
                "doc_a", "doc_id"
            )
            added_docs = large_collections.write(
                batch_id, overflow_docs.select(*docs.columns)
            )
            stored_docs = materialize(
                large_collections.through(batch_id, added_docs, matching=_SCOPE_COLUMNS)
            )
            new_ids = overflow_docs.where("is_new").select("doc_id")
            similar_pairs = similar_pairs_exact(
                stored_docs, threshold, scope=_SCOPE_COLUMNS, new_ids=new_ids
            )
            doc_collections = stored_docs.selectExpr("collection_id", "doc_id AS doc_a")
            new_pairs = new_pairs.union(
                skew_join(similar_pairs, doc_collections, "doc_a").select(
                    *_PAIR_COLUMNS
                )
            )
        pairs.write(batch_id, new_pairs)

    docs = documents.select("collection_id", "doc_id", "text").dropna()
    matches = _find_similar_pairs_stateful(
        docs.where(length("text") >= SHINGLE_LENGTH), threshold
    )
    return start(matches, folder, process_batch, pairs, interval, threshold=threshold)


def _find_similar_pairs_stateful(docs: DataFrame, threshold: float) -> DataFrame:
    """Emit each batch's new similar pairs within regular-sized collections.

    Documents of a collection that exceeds the tile size are passed through instead, as ``doc_a``
    with its ``text`` and an ``is_new`` flag for this batch. They are spread across multiple tasks
    when the volume is high.
    """
    (_, collection_type), (_, doc_type), _ = docs.dtypes
    tile_size = get_tile_size(docs.sparkSession)
    null_row = dict.fromkeys([*_PAIR_COLUMNS, "text", "is_new"])

    def find_new_pairs(ids: list, texts: list[str], n_existing: int) -> dict:
        overlaps = shared_shingles(texts, SHINGLE_LENGTH, first_row=n_existing)
        sizes = overlaps.diagonal()
        jaccard = np.tril(overlaps / (sizes + sizes[:, None] - overlaps), -1)
        match_indices = np.nonzero(jaccard >= threshold)
        pair_ids = np.array(ids, object)[np.array(match_indices)]
        return {
            "doc_a": pair_ids.min(0),
            "doc_b": pair_ids.max(0),
            "jaccard": jaccard[match_indices],
        }

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        collection_id, salt = key
        ids, texts, is_large = state.getOption or ([], [], False)
        n_existing = len(ids)
        base_row = null_row | {"collection_id": collection_id}
        for pdf in pdfs:
            ids = ids + pdf["doc_id"].tolist()
            texts = texts + pdf["text"].tolist()
            size = len(ids) + sum(map(len, texts)) / _CHARS_PER_ROW
            is_large = is_large or size > tile_size or any(pdf["is_hot"])
            if is_large:
                is_new = np.arange(len(ids)) >= n_existing
                yield pd.DataFrame(
                    base_row | {"doc_a": ids, "text": texts, "is_new": is_new}
                )
                ids, texts, n_existing = [], [], 0
        if salt == STATEFUL_BUCKET:
            state.update((ids, texts, is_large))
        if len(ids) > 1:
            yield pd.DataFrame(base_row | find_new_pairs(ids, texts, n_existing))

    salted_df = assign_salt_buckets(
        docs, "collection_id", "doc_id", 1 + length("text") / _CHARS_PER_ROW
    )
    return salted_df.groupBy("collection_id", "lane").applyInPandasWithState(
        update_state,
        f"collection_id {collection_type}, doc_a {doc_type}, doc_b {doc_type}, jaccard double, "
        "text string, is_new boolean",
        f"ids array<{doc_type}>, texts array<string>, is_large boolean",
        "update",
        "NoTimeout",
    )
