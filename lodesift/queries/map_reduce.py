"""Queries implemented as plain Python mappers and reducers. They also serve as usage examples."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from lodesift.operators.map_reduce import GroupedValues, map_reduce
from lodesift.sources.tables import load_repartitioned

_WORD_PATTERN = re.compile(r"\S+", re.ASCII)
# Sorts before every rating, so the reducer gets the rating count before reading any rating.
_COUNT_SENTINEL = -math.inf


def _map_word_counts(document: dict) -> Iterable[tuple[str, int]]:
    return Counter(_WORD_PATTERN.findall((document["text"] or "").lower())).items()


def _sum_counts(_word: str, counts: GroupedValues) -> int:
    return sum(count * frequency for count, frequency in counts.counted())


def collection_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each word in the collection documents, using a combiner for partial aggregation."""
    return map_reduce(
        load_repartitioned(spark, data_dir, "collection_docs").select("text"),
        _map_word_counts,
        _sum_counts,
        combiner=_sum_counts,
        key_schema="word string",
        value_schema="n long",
        result_schema="n long",
    )


def _map_postings(document: dict) -> Iterator[tuple[tuple[int, str], tuple[int, int]]]:
    if document["collection_id"] is not None:
        for word, count in _map_word_counts(document):
            yield (document["collection_id"], word), (document["doc_id"], count)


def _reduce_postings(
    _key: tuple[int, str], postings: GroupedValues
) -> tuple[str, int, int]:
    doc_ids, counts = zip(*postings)
    return ",".join(map(str, doc_ids)), len(doc_ids), sum(counts)


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting list, document frequency and total count per collection and word."""
    documents = load_repartitioned(spark, data_dir, "collection_docs")
    return map_reduce(
        documents.select("collection_id", "doc_id", "text"),
        _map_postings,
        _reduce_postings,
        key_schema="collection_id long, word string",
        value_schema="doc_id long, n long",
        result_schema="doc_ids string, n_docs long, n long",
    )


def _map_item_rating(row: dict) -> Iterator[tuple[str, float]]:
    if (
        row["item_id"] is not None
        and row["rating"] is not None
        and math.isfinite(row["rating"])
    ):
        yield row["item_id"], _COUNT_SENTINEL
        yield row["item_id"], row["rating"]


def _reduce_rating_stats(
    _item_id: str, values: GroupedValues
) -> tuple[int, float, float]:
    """Compute count, median and mode in one pass, in constant memory regardless of cardinality."""
    value_counts = values.counted()
    _, n = next(value_counts)
    median_indices, median, mode, offset = ((n - 1) // 2, n // 2), 0.0, (0, 0.0), 0
    for rating, frequency in value_counts:
        median += sum(
            rating / 2
            for index in median_indices
            if offset <= index < offset + frequency
        )
        mode, offset = max(mode, (frequency, rating)), offset + frequency
    return n, median, mode[1]


def rating_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, exact median and mode for each item."""
    return map_reduce(
        load_repartitioned(spark, data_dir, "ratings").select("item_id", "rating"),
        _map_item_rating,
        _reduce_rating_stats,
        key_schema="item_id string",
        value_schema="rating double",
        result_schema="n long, median_rating double, mode_rating double",
    )
