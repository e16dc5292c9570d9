"""Tests for the probabilistic suffix tree against a dict-based reference and on held-out text."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from lodesift.llm import slabs
from lodesift.llm.language_model import (
    SuffixTreeConfig,
    fit_and_score,
    fit_suffix_tree,
    score_texts,
)
from tests.helpers import collect_as_dict, rows
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, sort_records

SETTINGS = SuffixTreeConfig()


def make_patterned_text(seed: int) -> str:
    """Mix noise tokens with phrases whose last word depends on the previous one to three words."""
    phrases = ["up down", "red mid apple", "blue mid sky", "x p q left", "y p q right"]
    choices = phrases * 3 + [f"n{i}" for i in range(30)]
    return " ".join(random.Random(seed).choices(choices, k=60))


TRAINING_DOCS = [(n, make_patterned_text(n)) for n in range(80)]
HELD_OUT_DOCS = [(n, make_patterned_text(n) + " novel") for n in range(100, 110)]


class ReferenceTreeModel:
    """Plain Python reference implementation of the probabilistic suffix tree."""

    def __init__(self, texts, config):
        self.settings = config
        self.after = defaultdict(Counter)
        for tokens in ([*text.split(), None] for text in texts):
            for pos, token in enumerate(tokens):
                for depth in range(min(pos, config.max_depth) + 1):
                    self.after[tuple(tokens[pos - depth : pos])][token] += 1
        min_count = max(config.min_count, 2)
        frequent_contexts = [
            context
            for context, counts in self.after.items()
            if counts.total() >= min_count
        ]
        informative_contexts = [
            c
            for c in frequent_contexts
            if c and self.divergence(c) >= config.min_divergence
        ]
        self.states = {()} | {
            context[n:] for context in informative_contexts for n in range(len(context))
        }

    def discounted(self, count):
        return count - self.settings.discount if count >= self.settings.min_count else 0

    def back_off(self, context):
        counts = self.after[context]
        return 1 - sum(map(self.discounted, counts.values())) / counts.total()

    def probability(self, context, token):
        counts = self.after[context]
        if not context:
            return (counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1))
        backoff_probability = self.back_off(context) * self.probability(
            context[1:], token
        )
        return self.discounted(counts[token]) / counts.total() + backoff_probability

    def divergence(self, context):
        counts, total = self.after[context], 0
        for token, n in counts.items():
            ratio = (
                self.discounted(n - 1)
                / (counts.total() - 1)
                / self.probability(context[1:], token)
            )
            total += n * math.log(ratio + self.back_off(context))
        return total / counts.total()

    def score(self, text):
        tokens, total = [*text.split(), None], 0
        for pos, token in enumerate(tokens):
            suffixes = (tuple(tokens[start:pos]) for start in range(pos + 1))
            longest_context = next(
                suffix for suffix in suffixes if suffix in self.states
            )
            total += math.log10(self.probability(longest_context, token))
        return total


@pytest.fixture(scope="module")
def tree(spark):
    return fit_suffix_tree(documents(spark, TRAINING_DOCS), SETTINGS)


def test_scores_match_reference_model(spark, tree):
    reference = ReferenceTreeModel([text for _, text in TRAINING_DOCS], SETTINGS)
    n_states = collect_as_dict(tree.states.groupBy("depth").count(), "depth", "count")
    assert n_states == Counter(map(len, reference.states))
    actual = collect_as_dict(
        score_texts(documents(spark, HELD_OUT_DOCS), tree), "doc_id", "score"
    )
    assert actual == pytest.approx(
        {doc_id: reference.score(text) for doc_id, text in HELD_OUT_DOCS}
    )


def test_rare_contexts_are_retained_regardless_of_corpus_size(spark):
    phrases = ["x p q left", "y p q right"]
    texts = phrases * 8 + ["filler " * 1000] * 200
    reference = ReferenceTreeModel(texts, SuffixTreeConfig())
    assert {("q",), ("p", "q"), ("x", "p", "q")} <= reference.states
    model = fit_suffix_tree(documents(spark, list(enumerate(texts))))
    scores_df = score_texts(documents(spark, list(enumerate(phrases))), model)
    expected = dict(enumerate(map(reference.score, phrases)))
    assert collect_as_dict(scores_df, "doc_id", "score") == pytest.approx(expected)


@pytest.mark.parametrize(
    "settings", [SETTINGS, SuffixTreeConfig(max_depth=2, min_count=1)]
)
def test_scores_are_independent_of_slab_and_bucket_size(spark, monkeypatch, settings):
    monkeypatch.setattr(slabs, "SLAB_TOKENS", 50)
    reference = ReferenceTreeModel([text for _, text in TRAINING_DOCS], settings)
    docs_df = documents(spark, TRAINING_DOCS + HELD_OUT_DOCS)
    model, scores_df = fit_and_score(docs_df, col("doc_id") < 100, settings)
    expected = {
        doc_id: reference.score(text) for doc_id, text in TRAINING_DOCS + HELD_OUT_DOCS
    }
    assert collect_as_dict(scores_df, "doc_id", "score") == pytest.approx(expected)
    assert rows(score_texts(docs_df, model)) == rows(scores_df)


def test_uninformative_contexts_are_pruned_and_probabilities_sum_to_one():
    reference = ReferenceTreeModel([text for _, text in TRAINING_DOCS], SETTINGS)
    assert {("up",), ("red", "mid"), ("x", "p", "q"), ("p", "q")} <= reference.states
    assert reference.after["down", "up"].total() > 20
    assert not [state for state in reference.states if state[1:] == ("up",)]
    for state in reference.states:
        total = sum(
            reference.probability(state, token)
            for token in [*reference.after[()], "unknown"]
        )
        assert total == pytest.approx(1)


def test_outperforms_unigram_baseline_on_held_out_but_not_reversed_text(spark, tree):
    reversed_docs = [
        (-doc_id, " ".join(reversed(text.split()))) for doc_id, text in HELD_OUT_DOCS
    ]
    scores_pdf = score_texts(
        documents(spark, HELD_OUT_DOCS + reversed_docs), tree
    ).toPandas()
    assert (
        (scores_pdf["score"] > scores_pdf["base_score"]) == (scores_pdf["doc_id"] > 0)
    ).all()
    held_out_totals = scores_pdf.query("doc_id > 0").sum()
    assert held_out_totals["score"] > 0.8 * held_out_totals["base_score"]


def test_base_scores_match_brute_force_on_edge_cases(spark):
    docs = make_edge_case_documents()
    training_docs = docs[:9] + docs[-1:]
    actual = rows(
        score_texts(
            documents(spark, docs), fit_suffix_tree(documents(spark, training_docs))
        )
    )
    expected = sort_records(brute_force.unigram_scores(docs, training_docs))
    assert [row[:4] for row in actual] == [pytest.approx(row) for row in expected]
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_empty_training_set_yields_empty_vocabulary(spark):
    empty_model = fit_suffix_tree(documents(spark, []))
    assert rows(score_texts(documents(spark, [(1, "a b")]), empty_model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert rows(score_texts(documents(spark, []), empty_model)) == []
