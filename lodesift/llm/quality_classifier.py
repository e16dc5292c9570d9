"""A fastText-style classifier using averaged embeddings of hashed features (Joulin et al. 2017).

A text is represented by the mean embedding of its words, word bigrams and within-word character
n-grams, with each feature type weighted equally. A softmax layer over that mean gives the class
probabilities. Shards of the examples are trained in parallel with stochastic gradient descent, and
their parameters are averaged after each round (McDonald et al. 2010). The model size depends only
on the config, so scoring is a single scan with no shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from lodesift.functions.numeric import uniform_hash
from lodesift.llm import arrays
from lodesift.llm.batches import (
    ColumnData,
    flat_map_groups,
    apply_text_udf,
    iter_text_chunk_slices,
    to_list_array,
)
from lodesift.llm.corpus import doc_id, materialize_with_count, text_bytes
from lodesift.llm.texts import Texts
from lodesift.scale.scratch import release

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_END_OF_TEXT, _DITTO = np.uint64(1), np.uint64(2)
_BIAS_LEARNING_RATE = 0.01
_N_BLOCKS = 64


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters."""

    n_classes: int = 2
    bucket_bits: int = 17
    dimensions: int = 8
    char_ngrams: tuple[int, ...] = (2, 3, 4)
    """Character n-gram lengths, ascending. The spaces around a word count as part of it."""
    max_examples: int = 24_000
    """Maximum number of labelled documents to train on, sampled by id hash and not truncated."""
    shard_size: int = 2_000
    rounds: int = 3
    steps_per_round: int = 6_000
    learning_rate: float = 1.0
    seed: int = 0


class Classifier(NamedTuple):
    """Model parameters: one embedding per hash bucket, plus the softmax weights and biases."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    training: TrainingConfig


class _Features(NamedTuple):
    """Occurrences of one feature type. ``share`` is each occurrence's weight in its text's mean."""

    buckets: np.ndarray
    bounds: np.ndarray
    share: np.ndarray


def _extract_features(texts: Texts, config: TrainingConfig) -> Iterator[_Features]:
    def to_features(hashes: np.ndarray, bounds: np.ndarray) -> _Features:
        buckets = ((hashes * arrays.GOLDEN_RATIO) >> (64 - config.bucket_bits)).view(
            np.int64
        )
        n_feature_types = 2 + len(config.char_ngrams)
        return _Features(
            buckets, bounds, 1 / n_feature_types / np.maximum(np.diff(bounds), 1)
        )

    words = texts.words()
    hashes = words.hashes()
    # Map every immediate word repeat to one sentinel: the signal is the same whatever the word.
    hashes[~arrays.is_run_start(hashes, arrays.segment_ids(words.bounds))] = _DITTO
    hashes_with_eos = np.insert(hashes, words.bounds[1:], _END_OF_TEXT)
    yield to_features(hashes_with_eos, arrays.sizes_to_offsets(words.counts() + 1))
    starts, bounds = arrays.window_starts(words.bounds, 2)
    yield to_features(arrays.window_hashes(hashes, 2)[starts], bounds)

    code_points, bounds = Texts(
        texts.data.translate(_WHITESPACE_TO_SPACE), texts.bounds
    ).code_points(margin=" ")
    in_word = code_points != ord(" ")
    hashes, prev_size = code_points.astype(np.uint64), 1
    for size in config.char_ngrams:
        hashes, prev_size = arrays.window_hashes(hashes, size, prev_size), size
        in_word_masks = [
            in_word[offset : offset + len(hashes)] for offset in range(size)
        ]
        starts = np.flatnonzero(
            np.all(in_word_masks[1:-1], 0) if size > 2 else np.any(in_word_masks, 0)
        )
        yield to_features(hashes[starts], np.searchsorted(starts, bounds))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(-1, keepdims=True))
    return exp_logits / exp_logits.sum(-1, keepdims=True)


def _iter_feature_bags(
    texts: Texts, config: TrainingConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Iterate over each text's distinct buckets and their weights in its mean embedding."""
    features_by_type, bits = [], config.bucket_bits
    for buckets, bounds, feature_weight in _extract_features(texts, config):
        keys, counts = np.unique(
            arrays.segment_ids(bounds) << bits | buckets, return_counts=True
        )
        features_by_type.append((keys, counts * feature_weight[keys >> bits]))
    keys, bucket_weights = map(np.concatenate, zip(*features_by_type))
    order = np.argsort(keys, kind="stable")
    group_starts = arrays.run_offsets(keys[order])[:-1]
    row, bucket = np.divmod(keys[order[group_starts]], 1 << bits)
    columns = bucket.astype(np.int32), np.add.reduceat(
        bucket_weights[order], group_starts
    ).astype(np.float32)
    return zip(*(np.split(column, arrays.run_offsets(row)[1:-1]) for column in columns))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return the ``text``, ``label`` and sampling hash (``lot``) of each sampled document."""
    sample_hash = xxhash64("doc_id", "label", lit(config.seed)).alias("lot")
    valid_labels, n_valid = materialize_with_count(
        labels.select(doc_id(), col("label").cast("int"))
        .filter(col("label").between(0, config.n_classes - 1))
        .distinct()
        .join(
            docs.select(doc_id()).groupBy("doc_id").count().filter("count = 1"),
            "doc_id",
            "semi",
        )
        .select("doc_id", "label", sample_hash)
    )
    # Downsample first, or every partition would send its own top-k rows to the final ranking task.
    downsampled = valid_labels.filter(
        uniform_hash("lot") * n_valid < 2 * config.max_examples
    )
    sampled = downsampled.orderBy("lot").limit(config.max_examples)
    return (
        docs.select(doc_id(), text_bytes())
        .join(broadcast(sampled), "doc_id")
        .drop("doc_id")
    )


def _run_sgd(
    model: Classifier, shard: pa.RecordBatch, round_number: int
) -> list[np.ndarray]:
    """Run one round of SGD on a shard and return the updated parameters.

    The learning rate decays linearly over all rounds.
    """
    config = model.training
    texts = shard["text"]
    labels = shard["label"].to_numpy()
    embeddings, weights, biases = (param.copy() for param in model[:3])
    bags = [
        bag
        for chunk in iter_text_chunk_slices(texts)
        for bag in _iter_feature_bags(Texts.of(texts[chunk]), config)
    ]
    hash_order = np.argsort(shard["lot"].to_numpy())
    rng = np.random.default_rng([config.seed, round_number])
    epochs = [
        rng.permutation(hash_order)
        for _ in range(0, config.steps_per_round, len(hash_order))
    ]
    order = np.concatenate(epochs)
    for step, example_idx in enumerate(order):
        learning_rate = config.learning_rate * (
            1 - (round_number + step / len(order)) / config.rounds
        )
        buckets, bucket_weights = bags[example_idx]
        vectors = embeddings.take(buckets, 0)
        mean = bucket_weights @ vectors
        error = _softmax(mean @ weights + biases)
        error[labels[example_idx]] -= 1
        error *= learning_rate
        embeddings[buckets] = vectors - np.outer(bucket_weights, weights @ error)
        weights -= np.outer(mean, error)
        biases -= error * _BIAS_LEARNING_RATE
    return [embeddings, weights, biases]


def _train_round(model: Classifier, shards: DataFrame, round_number: int) -> Classifier:
    """Train every shard from the same initial parameters and average the results block by block."""
    config = model.training
    broadcast_params = shards.sparkSession.sparkContext.broadcast(tuple(model[:3]))

    def train_shard(shard: pa.RecordBatch) -> ColumnData:
        params = _run_sgd(
            Classifier(*broadcast_params.value, config), shard, round_number
        )
        blocks = np.array_split(np.concatenate(params, axis=None), _N_BLOCKS)
        return {
            "block": np.arange(_N_BLOCKS),
            "shard": pa.repeat(shard["shard"][0], _N_BLOCKS),
            "n": np.full(_N_BLOCKS, len(shard)),
            "values": [block.tobytes() for block in blocks],
        }

    def average_block(shard_blocks: pa.RecordBatch) -> ColumnData:
        ordered = shard_blocks.sort_by("shard").to_pydict()
        values = [np.frombuffer(buffer, np.float32) for buffer in ordered["values"]]
        mean = np.average(values, axis=0, weights=ordered["n"]).astype(np.float32)
        return {"block": shard_blocks["block"][:1], "values": [mean.tobytes()]}

    schema = "block int, values binary"
    trained = flat_map_groups(
        shards, "shard", train_shard, f"{schema}, shard int, n long", 1
    )
    blocks = flat_map_groups(
        trained.repartition("block"), "block", average_block, schema, 1
    )
    mean = np.frombuffer(
        b"".join(values for _, values in sorted(blocks.collect())), np.float32
    )
    broadcast_params.destroy()
    params = np.split(mean, np.cumsum([param.size for param in model[:2]]))
    return Classifier(
        *(new.reshape(old.shape) for new, old in zip(params, model[:3])), config
    )


def fit_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Classifier:
    """Train a classifier to predict the zero-based ``label`` in ``labels`` from text alone.

    Labels are ignored if they are null or out of range, or if their ``doc_id`` does not match
    exactly one row of ``docs``. Duplicate labels count once; conflicting labels are all used. With
    no training examples, the model predicts a uniform distribution.
    """
    rng = np.random.default_rng(config.seed)
    shape = (config.dimensions, config.n_classes)
    model = Classifier(
        np.zeros((1 << config.bucket_bits, config.dimensions), np.float32),
        rng.standard_normal(shape, np.float32),
        np.zeros(config.n_classes, np.float32),
        config,
    )
    examples, n_examples = materialize_with_count(
        _build_training_examples(docs, labels, config)
    )
    if n_examples:
        n_shards = math.ceil(n_examples / config.shard_size)
        # Shuffle raw text rather than features, which are several times larger.
        with_shard_id = examples.withColumn(
            "shard", pmod("lot", lit(n_shards)).cast("int")
        )
        shards = with_shard_id.repartitionById(n_shards, "shard")
        for round_number in range(config.rounds):
            model = _train_round(model, shards, round_number)
    release(examples)
    return model


def _predict_probabilities(docs: DataFrame, model: Classifier) -> Column:
    """Return a column of class probabilities.

    Logits are precomputed per bucket, since averaging them is equivalent to multiplying the mean
    embedding by the weights.
    """
    config, biases = model.training, model.biases
    logits_by_class = np.ascontiguousarray((model.embeddings @ model.weights).T)
    broadcast_logits = docs.sparkSession.sparkContext.broadcast(logits_by_class)

    def classify_texts(texts: Texts) -> ColumnData:
        mean_logits = np.zeros((texts.n_texts, config.n_classes))
        for buckets, bounds, feature_weight in _extract_features(texts, config):
            non_empty = np.flatnonzero(np.diff(bounds))
            for label, logits in enumerate(broadcast_logits.value):
                sums = np.add.reduceat(logits[buckets], bounds[non_empty], dtype=float)
                mean_logits[non_empty, label] += sums * feature_weight[non_empty]
        flat_probs = _softmax(mean_logits + biases).ravel()
        return {
            "probabilities": to_list_array(
                flat_probs, np.arange(texts.n_texts + 1) * config.n_classes
            )
        }

    return apply_text_udf(classify_texts, "probabilities array<double>", "text")


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Return each row's ``doc_id`` and class ``probabilities``, computed from its full text.

    Null or empty text is scored on the end-of-text feature alone. Every input row produces an
    output row regardless of its id.
    """
    return docs.select("doc_id", _predict_probabilities(docs, model))


def filter_by_probability(
    docs: DataFrame, model: Classifier, label: int, threshold: float
) -> DataFrame:
    """Return the rows whose probability of ``label`` is at least ``threshold``, unchanged."""
    scored = docs.select(struct("*").alias("row"), _predict_probabilities(docs, model))
    return scored.filter(col("probabilities")[label] >= threshold).select("row.*")
