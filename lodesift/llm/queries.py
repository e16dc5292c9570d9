"""Queries that run each corpus operator with default settings on the tables in a data directory.

The results are audit tables: one row per document, page or piece, with digests in place of texts.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
)

from lodesift.llm import (
    byte_dedup,
    decontamination,
    language_model,
    licenses,
    near_dedup,
    packing,
    passage_dedup,
    piece_codec,
    quality_classifier,
    quality_rules,
    tokenizing,
    url_filter,
)
from lodesift.llm.corpus import is_held_out, normalize_whitespace
from lodesift.llm.piece_model import SentencePieceModel
from lodesift.sources.tables import load_table, load_repartitioned

QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3
GOOD_LABEL = 1
LANGUAGE_MODEL_FOLDS = 10
SEQUENCE_LENGTH = 2048

# Each rule is (verdict, host, path prefix).
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "documents")


def _to_sorted_csv(values: Column) -> Column:
    return array_join(sort_array(array_distinct(values.cast("array<string>"))), ",")


def _tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def word_vocabulary(tokenizer_dir: str | None = None) -> tokenizing.Vocabulary:
    """Return the word-level BPE vocabulary in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    path = _tokenizer_path(tokenizer_dir, "word_bpe_49k.json")
    return tokenizing.Vocabulary(path, end_id=0, splits_at_white_space=True)


def load_sentencepiece_model(tokenizer_dir: str | None = None) -> SentencePieceModel:
    """Load the SentencePiece model from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return SentencePieceModel.load(
        _tokenizer_path(tokenizer_dir, "piece_bpe_32k.model")
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame
) -> quality_classifier.Classifier:
    """Fit a classifier on ``docs`` using the ``quality`` labels that are not held out."""
    train_labels = labels.filter(~is_held_out(QUALITY_FOLDS)).selectExpr(
        "doc_id", "quality AS label"
    )
    return quality_classifier.fit_classifier(docs, train_labels)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing every repeated 200-byte substring."""
    return byte_dedup.remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's words that match benchmark 10-grams, and the items they match."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _load_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(_to_sorted_csv(col("item_ids")), 256).alias("items_sha256"),
        (size("hit_words") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing 50-word passages seen in earlier documents."""
    return passage_dedup.find_repeated_passages(
        _load_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalize_whitespace("kept"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree fitted on 90% of documents."""
    docs = _load_documents(spark, data_dir)
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    tree, scores = language_model.fit_and_score(docs, is_training=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(tree.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, language profile distances and ``kept`` flag."""
    docs = _load_documents(spark, data_dir)
    return quality_rules.apply_quality_rules(
        docs, quality_rules.fit_language_profiles(docs)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    groups = near_dedup.find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, base phrase positions and highest match score."""
    base_notices = F.filter("notices", lambda notice: notice["is_base"])
    return licenses.scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        _to_sorted_csv(base_notices["label"]).alias("base_labels"),
        _to_sorted_csv(col("notices.label")).alias("labels"),
        coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on 80% of the labels."""
    docs = _load_documents(spark, data_dir)
    model = fit_quality_model(docs, load_table(spark, data_dir, "labels"))
    score = col("probabilities")[GOOD_LABEL]
    return quality_classifier.classify(docs, model).select(
        "doc_id",
        is_held_out(QUALITY_FOLDS).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ``URL_RULES`` to each page. Pages that match no rule are allowed."""
    rules = spark.createDataFrame(list(URL_RULES), url_filter.RULE_SCHEMA)
    return url_filter.filter_urls(load_table(spark, data_dir, "pages"), rules)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    docs = _load_documents(spark, data_dir)
    pieces = tokenizing.tokenize_into_pieces(docs, word_vocabulary(), SEQUENCE_LENGTH)
    checksummed = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(checksummed, SEQUENCE_LENGTH)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model = load_sentencepiece_model()
    encoded = piece_codec.encode_texts(_load_documents(spark, data_dir), model)
    return piece_codec.decode_ids(encoded, model).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )
