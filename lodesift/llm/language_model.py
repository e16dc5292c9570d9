"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby 1996).

A state is a context of up to ``max_depth`` words. A context becomes a state if its next-word
distribution diverges from that of its shorter suffix. Each state's distribution is discounted and
interpolated with its suffix's, down to the additively smoothed unigram counts at the root. A token
is scored in the longest state that is a suffix of its history.

A token's log probability is a sum along the path to that state: each state adds its back-off
weight, plus a gain if the token was observed in that state. Each term belongs to an n-gram: either
the state's words, or those words followed by the token. A text's score is therefore a sum of n-gram
weights. States and weights grow with the corpus, so they stay in tables and nothing is broadcast.
N-gram counting and weight lookups run one depth at a time, as requests from token blocks (slabs)
to hash buckets (see :mod:`slabs`).
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    lit,
    log,
    log10,
    log1p,
    pmod,
    try_divide,
    when,
    zeroifnull,
)

from lodesift.llm.batches import ColumnData
from lodesift.llm.corpus import store
from lodesift.llm.slabs import (
    RESPONSE_SCHEMA,
    TokenBlock,
    TokenBlockTable,
    build_responses,
    unpack_binary_column,
)
from lodesift.scale.joins import skew_join
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import release

_ROOT_CONTEXT = 0
_NGRAM_SCHEMA = (
    "depth int, gram long, n long, tail long, context long, total long, suffix long"
)

# Response dtypes per n-gram: its count when fitting, and these weight table columns when scoring.
_COUNT, _RANK = np.dtype("<i8"), np.dtype("<u4")
_WORD_RESPONSE_DTYPE = np.dtype([("n", _COUNT), ("weight", "<f4")])
_NGRAM_RESPONSE_DTYPE = np.dtype([("weight", "<f4")])


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters for fitting a suffix tree."""

    max_depth: int = 3
    min_count: int = 4
    """Successors of a context that occur less often than this back off to the shorter context.

    Every context that occurs at least this often, and at least twice, is tested for divergence. A
    rarer context has only successors below the threshold, so its distribution equals its suffix's.
    """
    min_divergence: float = 0.01
    """Minimum Kullback-Leibler divergence from its suffix, in nats, to make a context a state."""
    discount: float = 0.75
    pseudo_count: float = 0.1


class SuffixTree(NamedTuple):
    """A fitted model. Words, contexts and n-grams are represented as 64-bit hashes."""

    states: DataFrame
    """The ``depth`` and ``context`` of each state, including the root."""
    weights: list[DataFrame]
    """One table per depth with the count ``n`` and log10 ``weight`` of each retained ``gram``."""
    root_back_off: float
    """The log10 probability of an out-of-vocabulary word at the root."""
    n_tokens: int
    settings: SuffixTreeConfig


def _aggregate_counts(requests: DataFrame, min_count: int) -> DataFrame:
    """Respond with the total count of each n-gram that occurs at least ``min_count`` times.

    The count is negated for all blocks but one. Responses also include each such n-gram's rank
    within its bucket, which is later used to look up its weight.
    """

    def aggregate_bucket(bucket_requests: pa.Table) -> pa.Table:
        gram_ids, keys = pd.factorize(
            unpack_binary_column(bucket_requests["keys"], "<i8")
        )
        counts = np.bincount(
            gram_ids, unpack_binary_column(bucket_requests["counts"], "<u4")
        ).astype(_COUNT)
        frequent_ids = np.flatnonzero(counts >= min_count)
        ranks = np.empty(len(keys), _RANK)
        ranks[frequent_ids[keys[frequent_ids].argsort()]] = np.arange(len(frequent_ids))
        is_known = (counts >= min_count)[gram_ids]
        known_ids = gram_ids[is_known]
        sign = np.where(
            np.diff(np.maximum.accumulate(known_ids), prepend=-1) > 0, 1, -1
        )
        return build_responses(
            bucket_requests,
            is_known,
            values=sign * counts[known_ids],
            ranks=ranks[known_ids],
        )

    buckets = repartition_by_keys(requests, "bucket").groupBy("bucket")
    return buckets.applyInArrow(aggregate_bucket, f"{RESPONSE_SCHEMA}, ranks binary")


def _build_ngram_rows(slab: TokenBlock, max_depth: int) -> ColumnData:
    """Build ``_NGRAM_SCHEMA`` rows for the n-grams for which this block received a positive count.

    ``n`` is the count of the ``gram``. ``tail`` is the n-gram without its first token, and
    ``context`` is the n-gram without its last. ``total`` and ``suffix`` are the count and the tail
    of the context.
    """
    columns_by_depth, prev_level = [], None
    for depth in range(max_depth + 1):
        grams = slab.grams(depth)
        counts = slab.answers(depth, _COUNT)
        owned_ids = np.flatnonzero(counts > 0)
        context_cols = dict.fromkeys(
            ("tail", "context", "total", "suffix"),
            np.full(len(owned_ids), _ROOT_CONTEXT),
        )
        if prev_level:
            (prev_grams, prev_counts), tails = prev_level, np.empty(
                len(counts), np.int64
            )
            tails[grams.which] = grams.tails
            tail = tails[owned_ids]
            context = tails[owned_ids] - 1
            context_cols["tail"], context_cols["context"] = prev_grams.keys[
                prev_grams.which[np.array([tail, context])]
            ]
            context_cols["total"] = np.abs(prev_counts[prev_grams.which[context]])
            if depth > 1:
                suffix_grams = slab.grams(depth - 2)
                context_cols["suffix"] = suffix_grams.keys[
                    suffix_grams.which[prev_grams.tails[context]]
                ]
        gram_cols = {
            "depth": np.full(len(owned_ids), depth),
            "gram": grams.keys[owned_ids],
            "n": counts[owned_ids],
        }
        columns_by_depth.append(gram_cols | context_cols)
        prev_level = grams, counts
    return {
        name: np.concatenate([cols[name] for cols in columns_by_depth])
        for name in columns_by_depth[0]
    }


def _count_ngrams(
    blocks: TokenBlockTable, config: SuffixTreeConfig
) -> dict[int, DataFrame]:
    """Return count responses by depth, for all unigrams and longer n-grams with ``min_count``.

    An n-gram is never more frequent than its context or tail, so it is safe to request it only when
    both reached the threshold. Unigrams are counted last because no other depth depends on them.
    """
    responses = {}
    for depth in (*range(1, config.max_depth + 1), 0):
        min_count = max(1, config.min_count if depth else 1)
        responses[depth] = store(
            _aggregate_counts(blocks.ask(depth, responses), min_count),
            compression="zstd",
        )
    return responses


def _smooth_probabilities(
    counts: DataFrame, lower_order: DataFrame, config: SuffixTreeConfig
) -> DataFrame:
    """Compute probability ``p`` and log10 ``gain`` for one depth, interpolating ``lower_order``.

    ``evidence`` is each n-gram's contribution to the divergence of its context. It uses
    leave-one-out counts, since sampling noise would otherwise make every sparse distribution look
    divergent.
    """

    def apply_discount(count: Column) -> Column:
        return when(count >= config.min_count, count - config.discount).otherwise(0.0)

    n = col("n")
    total = col("total")
    back_off_p = col("back_off") * col("suffix_p")
    back_off = (1 - F.sum(apply_discount(n)) / F.max(total)).alias("back_off")
    tails = lower_order.where(n >= config.min_count).selectExpr(
        "gram AS tail", "p AS suffix_p"
    )
    leave_one_out_p = try_divide(apply_discount(n - 1), total - 1)
    with_back_off = skew_join(
        counts, counts.groupBy("context").agg(back_off), "context"
    )
    return skew_join(with_back_off, tails, "tail").select(
        *["gram", "n", "context", "suffix", "total", "back_off"],
        (apply_discount(n) / total + back_off_p).alias("p"),
        log10(1 + apply_discount(n) / total / back_off_p).alias("gain"),
        (n / total * log1p(leave_one_out_p / back_off_p)).alias("evidence"),
    )


def _select_states(
    levels: Sequence[DataFrame], config: SuffixTreeConfig
) -> list[DataFrame]:
    """For each depth from 1, select contexts that diverge or are the suffix of a longer state."""
    states = []
    for level in reversed(levels[1:]):
        contexts = level.groupBy("context").agg(
            *[first(name).alias(name) for name in ("suffix", "total", "back_off")],
            F.sum("evidence").alias("evidence"),
        )
        is_state = log("back_off") + col("evidence") >= config.min_divergence
        if states:
            required_suffixes = (
                states[0]
                .selectExpr("suffix AS context", "true AS is_needed")
                .distinct()
            )
            contexts = contexts.join(required_suffixes, "context", "left")
            is_state |= col("is_needed")
        level_states = contexts.where(is_state).select(
            "context", "suffix", "total", "back_off"
        )
        states.insert(0, store(level_states))
    return states


def _compute_ngram_weights(
    level: DataFrame, depth: int, states: Sequence[DataFrame]
) -> DataFrame:
    """Compute the weight of each n-gram at one depth.

    The weight is its gain if its context is a state, plus its log10 back-off weight if the n-gram
    is itself a state.
    """
    grams = level.select("gram", "n", "context", "gain")
    weight = col("gain")
    if depth:
        state_contexts = states[depth - 1].selectExpr("context", "true AS is_state")
        grams = skew_join(grams, state_contexts, "context", "left")
        weight = when(col("is_state"), weight).otherwise(0.0)
    if depth < len(states):
        grams = grams.join(
            states[depth].selectExpr("context AS gram", "back_off"), "gram", "left"
        )
        weight += zeroifnull(log10("back_off"))
    return grams.select("gram", "n", weight.cast("float").alias("weight"))


def _build_tree(
    blocks: TokenBlockTable, counts: Mapping[int, DataFrame], config: SuffixTreeConfig
) -> SuffixTree:
    gram_tables = blocks.gather(
        partial(_build_ngram_rows, max_depth=config.max_depth), _NGRAM_SCHEMA, counts
    )
    grams = DataFrame.union(*gram_tables)
    n = col("n")
    pseudo_count = config.pseudo_count
    unigrams = grams.where("depth = 0")
    normalizer = blocks.n_tokens + pseudo_count * (unigrams.count() + 1)
    levels = [
        unigrams.withColumns(
            {"p": (n + pseudo_count) / normalizer, "gain": log10(1 + n / pseudo_count)}
        )
    ]
    for depth in range(1, config.max_depth + 1):
        levels.append(
            store(
                _smooth_probabilities(
                    grams.where(col("depth") == depth), levels[-1], config
                )
            )
        )

    states_by_depth = _select_states(levels, config)
    weights = []
    for depth, level in enumerate(levels):
        weights.append(store(_compute_ngram_weights(level, depth, states_by_depth)))
        release(*gram_tables, level)
    states = unigrams.sparkSession.range(1).selectExpr(
        "0 AS depth", f"{_ROOT_CONTEXT}L AS context"
    )
    for depth, level_states in enumerate(states_by_depth, 1):
        states = states.union(level_states.select(lit(depth), "context"))
    return SuffixTree(
        states, weights, math.log10(pseudo_count / normalizer), blocks.n_tokens, config
    )


def _look_up_weights(
    requests: DataFrame, tree: SuffixTree, depth: int, n_buckets: int
) -> DataFrame:
    """Respond with the n-gram weights for one depth.

    ``requests`` holds either lookup requests or the count responses that the tree was fitted on.
    """
    dtype = _NGRAM_RESPONSE_DTYPE if depth else _WORD_RESPONSE_DTYPE

    def look_up_bucket(bucket_requests: pa.Table, bucket_weights: pa.Table) -> pa.Table:
        keys = bucket_weights["gram"].to_numpy()
        if "ranks" in bucket_requests.column_names:
            is_known = unpack_binary_column(bucket_requests["known"], bool)
            rows = keys.argsort()[unpack_binary_column(bucket_requests["ranks"], _RANK)]
        else:
            indices = pd.Index(keys).get_indexer(
                unpack_binary_column(bucket_requests["keys"], "<i8")
            )
            is_known = indices >= 0
            rows = indices[indices >= 0]
        values = np.rec.fromarrays(
            [bucket_weights[name].to_numpy() for name in dtype.names], dtype
        )
        return build_responses(bucket_requests, is_known, values=values.take(rows))

    bucket = pmod("gram", lit(n_buckets)).cast("int").alias("bucket")
    inputs = requests.drop("counts", "values"), tree.weights[depth].select(
        "gram", *dtype.names, bucket
    )
    grouped_requests, grouped_weights = (
        repartition_by_keys(df, "bucket").groupBy("bucket") for df in inputs
    )
    return store(
        grouped_requests.cogroup(grouped_weights).applyInArrow(
            look_up_bucket, RESPONSE_SCHEMA
        )
    )


def _scores(
    blocks: TokenBlockTable, weights: Mapping[int, DataFrame], tree: SuffixTree
) -> DataFrame:
    """Sum the looked-up ``weights`` per text, then release the block and weight response tables."""
    n_depths = len(weights)
    oov_log_p = tree.root_back_off
    pseudo_count = tree.settings.pseudo_count

    def sum_weights(slab: TokenBlock) -> ColumnData:
        def sum_by_text(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values, slab.bounds[:-1])

        unigrams = slab.answers(0, _WORD_RESPONSE_DTYPE)
        word_ids = slab.grams(0).which
        token_scores = (unigrams["weight"].astype(float) + oov_log_p)[word_ids]
        for depth in range(1, n_depths):
            grams = slab.grams(depth)
            token_scores[grams.places] += slab.answers(depth, _NGRAM_RESPONSE_DTYPE)[
                "weight"
            ][grams.which]
        return {
            "doc_id": slab.doc_ids,
            "n_tokens": np.diff(slab.bounds),
            "n_known": sum_by_text(np.sign(unigrams["n"])[word_ids]),
            "base_score": sum_by_text(
                (np.log10(1 + unigrams["n"] / pseudo_count) + oov_log_p)[word_ids]
            ),
            "score": sum_by_text(token_scores),
        }

    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    score_tables = blocks.gather(sum_weights, schema, weights)
    release(blocks.rows, *weights.values())
    return DataFrame.union(*score_tables)


def fit_suffix_tree(
    docs: DataFrame, config: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree on the full ``text`` of every row, reading the input once.

    Null text is treated as empty and contributes only an end token. Duplicate rows are counted each
    time they occur. A tree fitted on no rows has an empty vocabulary and treats every token as
    unknown, with probability 1.
    """
    blocks = TokenBlockTable.of(docs, is_counted=lit(True))
    counts = _count_ngrams(blocks, config)
    tree = _build_tree(blocks, counts, config)
    release(blocks.rows, *counts.values())
    return tree


def score_texts(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score``.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended.
    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the full
    text, and ``base_score`` is the same under the root (unigram) model alone. Null text is treated
    as empty and has only the end token. A very long text is scored in full, in a block sized to fit
    it. Every row appears in the output, regardless of its id.
    """
    blocks = TokenBlockTable.of(docs, lit(False), n_stored_grams=tree.n_tokens)
    weights = {}
    for depth in range(len(tree.weights)):
        weights[depth] = _look_up_weights(
            blocks.ask(depth, weights), tree, depth, blocks.n_buckets
        )
    return _scores(blocks, weights, tree)


def fit_and_score(
    docs: DataFrame, is_training: Column, config: SuffixTreeConfig = SuffixTreeConfig()
) -> tuple[SuffixTree, DataFrame]:
    """Fit a tree on the rows where ``is_training`` is true, and return it with all rows' scores.

    Equivalent to :func:`fit_suffix_tree` followed by :func:`score_texts`, but requests each n-gram
    only once.
    """
    blocks = TokenBlockTable.of(docs, is_counted=is_training)
    weights = {}
    counts = _count_ngrams(blocks, config)
    tree = _build_tree(blocks, counts, config)
    for depth, responses in counts.items():
        weights[depth] = _look_up_weights(responses, tree, depth, blocks.n_buckets)
        release(responses)
    return tree, _scores(blocks, weights, tree)
