"""Document keys and intermediate table helpers shared by the corpus operators."""

import string
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    regexp_replace,
    struct,
    translate,
    trim,
    xxhash64,
)

from lodesift.scale.scratch import materialize, materialize_with

# Join key for attaching results back to documents. It depends only on row content, so it is
# deterministic across task retries, and rows with the same key have the same id and text.
DOC_KEY = ["doc", "variant"]
MAX_DOC_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def doc_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_bytes(text: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, aliased to ``text``. Nulls become empty bytes."""
    return coalesce(col(text).cast("binary"), lit(b"")).alias("text")


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def doc_key_columns() -> list[Column]:
    """Return the ``DOC_KEY`` columns: the document id (nulls sort last) and a hash of the text."""
    return [
        coalesce(doc_id(), lit(MAX_DOC_ID)).alias("doc"),
        xxhash64(text_bytes()).alias("variant"),
    ]


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the ``DOC_KEY`` columns and the ``text`` as bytes."""
    return docs.select(*doc_key_columns(), text_bytes())


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest the input columns in a ``row`` struct to avoid name conflicts."""
    return docs.select(*doc_key_columns(), struct("*").alias("row"))


def is_held_out(folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string is divisible by ``folds``. False if null."""
    return (crc32(doc_id().cast("string").cast("binary")) % folds).eqNullSafe(0)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def store(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a scratch table to the shared directory and have Spark clean up its shuffle files.

    A job then needs only enough disk for its largest step, rather than for all steps combined.
    """
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows, compression)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also compute the named aggregates in the same pass."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_with(rows, **metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`store`, but also return the row count."""
    table, metrics = materialize_with_metrics(rows, n=count("*"))
    return table, metrics["n"]
