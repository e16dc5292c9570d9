"""Tests for the quality rules against brute force, and for the classifier on held-out documents."""

from dataclasses import replace

import numpy as np
import pytest

from lodesift.llm import arrays, quality_classifier
from lodesift.llm.quality_classifier import (
    TrainingConfig,
    classify,
    fit_classifier,
    filter_by_probability,
)
from lodesift.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    jensen_shannon_distance,
    fit_language_profiles,
)
from lodesift.llm.texts import Texts
from tests.helpers import collect_as_dict, rows, table
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    junk,
    make_edge_case_documents,
    sort_records,
    prose,
)

COUNT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
GERMAN_STOP_WORDS = "der die und den von zu das mit sich auf".split()
LANG_DOCS_SCHEMA = "doc_id long, text string, lang string"
FAST_TRAINING_CONFIG = TrainingConfig(shard_size=100, steps_per_round=2_000)


def labels(spark, records):
    return table(spark, "doc_id long, label int", records)


def make_mixed_quality_docs(start_id: int, count: int) -> list[tuple]:
    """Return prose documents, with junk text in every fifth one."""
    return [
        (n, (prose if n % 5 else junk)(n, 80 + n % 90))
        for n in range(start_id, start_id + count)
    ]


def collect_verdicts(docs_df):
    verdicts_df = apply_quality_rules(docs_df, fit_language_profiles(docs_df))
    return rows(
        verdicts_df, "doc_id", "kept", "nearest_lang", "class_distance", "word_distance"
    )


@pytest.fixture(scope="module")
def references(spark):
    corpus = [(prose(n, 300), "en") for n in range(20)] + [
        (junk(n, 300), "en") for n in (0, 2, 3)
    ]
    corpus += [(prose(n, 300, GERMAN_STOP_WORDS), None) for n in range(20)]
    return fit_language_profiles(table(spark, "text string, lang string", corpus))


def test_counts_match_brute_force_on_edge_cases(spark):
    eight_words = "a b c d e f g h"
    docs = make_edge_case_documents() + [
        (20, "x\n\nx\r\n \nx\n \n<x> & y\nx"),
        (21, f"{eight_words} i {eight_words} j"),
    ]
    docs += [
        (n, f"{eight_words} i {prose(0, n - 18)} {eight_words} i") for n in (59, 60)
    ]
    verdicts_df = apply_quality_rules(
        documents(spark, docs), fit_language_profiles(documents(spark, docs))
    )
    expected = sort_records(
        (doc_id, *brute_force.text_quality_stats(text)) for doc_id, text in docs
    )
    assert rows(verdicts_df, "doc_id", *COUNT_COLUMNS) == expected
    assert rows(verdicts_df.filter("base_failed AND kept")) == []


def test_jensen_shannon_distance_is_zero_for_equal_and_one_for_disjoint():
    counts = np.array([[2, 2, 0], [0, 0, 9], [4, 0, 0], [0, 0, 0]])
    distances = jensen_shannon_distance(counts, np.array([0.5, 0.5, 0]))
    assert distances == pytest.approx([0, 1, (1.5 - 0.75 * np.log2(3)) ** 0.5, 0])


def test_profiles_are_fit_on_clean_documents_per_language(references):
    top_words_by_lang = collect_as_dict(references, "lang", "words")
    assert {lang: words[0] for lang, words in top_words_by_lang.items()} == {
        "": b"der",
        "en": b"the",
    }
    assert b"|" not in top_words_by_lang["en"]


def test_drops_divergent_texts_and_keeps_prose_in_any_language(spark, references):
    docs = [(n, prose(100 + n, 20 + 3 * n)) for n in range(60)] + [
        (60, prose(7, 90, GERMAN_STOP_WORDS))
    ]
    docs += [(-1 - n, junk(n, 300)) for n in range(3)] + [(-4, prose(0, 900, ["zzz"]))]
    verdicts_df = apply_quality_rules(documents(spark, docs), references)
    expected = [(n, False, n >= 0) for n in range(-4, 61)]
    assert rows(verdicts_df, "doc_id", "base_failed", "kept") == expected
    assert rows(verdicts_df.filter("doc_id >= 59"), "doc_id", "nearest_lang") == [
        (59, "en"),
        (60, None),
    ]


def test_minority_language_gets_a_profile_in_a_skewed_corpus(spark):
    minority_df = table(
        spark,
        LANG_DOCS_SCHEMA,
        [(n, prose(n, 300, GERMAN_STOP_WORDS), "de") for n in range(4)],
    )
    majority_df = table(spark, LANG_DOCS_SCHEMA, [(9, prose(9, 3000), "en")] * 500)
    profiles_df = fit_language_profiles(minority_df.union(majority_df))
    assert rows(profiles_df, "lang") == [("de",), ("en",)]
    verdicts_df = apply_quality_rules(
        minority_df.union(minority_df.replace("de", "en", "lang")), profiles_df
    )
    assert rows(verdicts_df, "kept", "nearest_lang") == [(True, "de")] * 8


def test_language_without_profile_skips_only_the_word_distance_check(spark, references):
    # Synthetic test data: prose with a third language's stop words, and corrupted text.
    text = prose(0, 300, "ja on ei se että oli hän mutta kun niin".split())
    docs = [(1, text, "fi"), (2, text, "en"), (3, text, None), (4, junk(0, 300), "fi")]
    verdicts_df = apply_quality_rules(table(spark, LANG_DOCS_SCHEMA, docs), references)
    assert collect_as_dict(verdicts_df, "doc_id", "kept") == {
        1: True,
        2: False,
        3: False,
        4: False,
    }
    assert (
        rows(fit_language_profiles(table(spark, LANG_DOCS_SCHEMA, [(1, text, "fi")])))
        == []
    )


def test_long_junk_document_with_new_language_tag_does_not_affect_other_verdicts(spark):
    docs = [(n, prose(n, 300), "en") for n in range(60)]
    docs += [(-1, junk(1, 200), "en"), (-2, prose(0, 200, ["zzz"]), "en")]
    outliers = [(100, junk(5, 50_000), "xx"), (101, prose(1, 50_000, ["zzz"]), "yy")]
    before, after = (
        collect_verdicts(table(spark, LANG_DOCS_SCHEMA, records))
        for records in (docs, docs + outliers)
    )
    assert after[:-2] == before
    assert [doc_id for doc_id, kept, *_ in after if not kept] == [-2, -1, 100]


def test_verdicts_and_distances_match_brute_force_with_many_languages(spark):
    # Synthetic test data: each language has its own stop words, and some texts are mislabeled.
    stop_word_lists = [
        [word + "aeiou"[n % 5] * (1 + n // 5) for word in GERMAN_STOP_WORDS]
        for n in range(30)
    ]
    texts = [
        (prose(seed, 200 + 9 * n + seed, stop_words), f"t{n if seed else 29 - n}")
        for n, stop_words in enumerate(stop_word_lists)
        for seed in range(5)
    ]
    texts += [(junk(n, 90), f"t{n}") for n in range(30)] + [(prose(0, 25), None)]
    docs = [(n, *record) for n, record in enumerate(texts)]
    actual = collect_verdicts(table(spark, LANG_DOCS_SCHEMA, docs))
    assert actual == [
        pytest.approx(row, abs=1e-7) for row in brute_force.quality_verdicts(docs)
    ]
    assert (
        len({nearest_lang for _, kept, nearest_lang, *_ in actual if kept})
        > QualityRules.n_main_languages
    )


def test_nearest_language_tie_breaks_to_the_larger_language(spark):
    langs = ["a"] * 2 + ["c"] * 3 + ["b"] * 3
    actual = collect_verdicts(
        table(
            spark,
            LANG_DOCS_SCHEMA,
            [(n, prose(0, 600), lang) for n, lang in enumerate(langs)],
        )
    )
    assert {row[1:3] for row in actual} == {(True, "b")}


def test_text_below_minimum_lengths_skips_distance_checks(spark, references):
    docs_df = documents(spark, [(1, junk(0, 30))])
    lenient_rules = QualityRules(min_chars_for_classes=1000)
    assert rows(apply_quality_rules(docs_df, references), "kept") == [(False,)]
    assert rows(apply_quality_rules(docs_df, references, lenient_rules), "kept") == [
        (True,)
    ]


def test_only_count_rules_apply_without_profiles(spark):
    empty_df = documents(spark, [])
    empty_profiles_df = fit_language_profiles(empty_df)
    assert (
        rows(empty_profiles_df)
        == rows(apply_quality_rules(empty_df, empty_profiles_df))
        == []
    )
    verdicts_df = apply_quality_rules(
        documents(spark, [(1, junk(0, 90)), (2, "short")]), empty_profiles_df
    )
    assert collect_as_dict(verdicts_df, "doc_id", "kept") == {1: True, 2: False}


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(spark, [(n, int(n % 5 > 0)) for n in range(300)])
    return fit_classifier(
        documents(spark, make_mixed_quality_docs(0, 300)),
        labels_df,
        FAST_TRAINING_CONFIG,
    )


def test_classifier_is_correct_on_held_out_documents(spark, model):
    docs_df = documents(spark, make_mixed_quality_docs(1000, 200))
    filtered_df = filter_by_probability(docs_df, model, label=1, threshold=0.3)
    assert rows(filtered_df) == rows(docs_df.filter("doc_id % 5 > 0"))


def test_scores_use_full_text_and_are_independent_of_order_and_partitioning(
    spark, model
):
    docs = make_edge_case_documents() + [(30, f"{prose(1, 2_000)} {junk(0, 30_000)}")]
    actual = rows(classify(documents(spark, docs), model))
    assert [sum(probabilities) for _, probabilities in actual] == pytest.approx(
        [1] * len(docs)
    )
    assert actual == rows(classify(documents(spark, docs[::-1]).repartition(3), model))
    scores = dict(actual)
    assert scores[1] == scores[2] == scores[3] and scores[30][1] < 0.3


def test_model_is_unaffected_by_duplicate_or_invalid_labels_and_partitioning(
    spark, model
):
    label_records = [(n, int(n % 5 > 0)) for n in range(300)] * 2
    label_records += [(None, 0), (1, None), (2, 7), (999, 0), (500, 0)]
    docs_df = documents(
        spark, make_mixed_quality_docs(0, 300) + [(None, "x"), (500, "y"), (500, "z")]
    ).repartition(5)
    retrained_model = fit_classifier(
        docs_df, labels(spark, label_records), FAST_TRAINING_CONFIG
    )
    np.testing.assert_array_equal(retrained_model.embeddings, model.embeddings)


def test_empty_training_set_gives_uniform_probabilities(spark):
    untrained_model = fit_classifier(documents(spark, []), labels(spark, []))
    assert rows(classify(documents(spark, [(1, "a")]), untrained_model)) == [
        (1, (0.5, 0.5))
    ]
    assert rows(classify(documents(spark, []), untrained_model)) == []


def reference_bucket_weights(text: str, config: TrainingConfig) -> np.ndarray:
    """Compute each hash bucket's weight in a text's mean embedding by enumerating its features."""
    words = brute_force.spaced_words(text)
    word_hashes = [
        2 if word == previous_word else int(Texts.of([word]).words().hashes()[0])
        for previous_word, word in zip([None, *words], words)
    ]
    feature_groups = [
        brute_force.sliding_windows([*word_hashes, 1], 1),
        brute_force.sliding_windows(word_hashes, 2),
    ]
    for size in config.char_ngrams:
        ngrams_per_word = (
            brute_force.sliding_windows(map(ord, f" {word} "), size) for word in words
        )
        feature_groups.append([ngram for ngrams in ngrams_per_word for ngram in ngrams])
    bucket_weights = np.zeros(1 << config.bucket_bits)
    for features in feature_groups:
        for feature in features:
            hashes = np.array(feature, np.uint64)
            while len(hashes) > 1:
                hashes = arrays.window_hashes(hashes, 2)
            bucket = (
                int(hashes[0]) * int(arrays.GOLDEN_RATIO) % 2**64
                >> 64 - config.bucket_bits
            )
            bucket_weights[bucket] += 1 / len(feature_groups) / len(features)
    return bucket_weights


def reference_probabilities(bucket_weights, embeddings, weights, biases) -> np.ndarray:
    exp_logits = np.exp(bucket_weights @ embeddings @ weights + biases)
    return exp_logits / exp_logits.sum()


def test_scores_match_reference_softmax(spark, model):
    texts = [text for _, text in make_mixed_quality_docs(2000, 6)] + [
        "",
        "a",
        "a a\tA\n\né 日本語",
    ]
    actual = rows(classify(documents(spark, list(enumerate(texts))), model))
    expected = [
        reference_probabilities(
            reference_bucket_weights(text, FAST_TRAINING_CONFIG), *model[:3]
        )
        for text in texts
    ]
    np.testing.assert_allclose(
        [probabilities for _, probabilities in actual], expected, atol=1e-5
    )


def test_training_matches_numerical_gradient_descent(spark):
    config = TrainingConfig(bucket_bits=5, dimensions=3, rounds=1, steps_per_round=3)
    text = prose(0, 12)
    initial_model = fit_classifier(documents(spark, []), labels(spark, []), config)
    params = [param.astype(float) for param in initial_model[:3]]
    bucket_weights = reference_bucket_weights(text, config)

    def estimate_gradient(param, index):
        losses = []
        for epsilon in (1e-6, -1e-6):
            param[index] += epsilon
            losses.append(-np.log(reference_probabilities(bucket_weights, *params)[1]))
            param[index] -= epsilon
        return (losses[0] - losses[1]) / 2e-6

    for learning_rate in (1, 2 / 3, 1 / 3):
        gradients = [
            [estimate_gradient(param, index) for index in np.ndindex(param.shape)]
            for param in params
        ]
        for param, gradient, rate_scale in zip(params, gradients, (1, 1, 0.01)):
            param -= learning_rate * rate_scale * np.reshape(gradient, param.shape)
    trained_model = fit_classifier(
        documents(spark, [(1, text)]), labels(spark, [(1, 1)]), config
    )
    for actual, expected in zip(trained_model, params):
        np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_training_set_is_capped_at_max_examples(spark):
    config = replace(FAST_TRAINING_CONFIG, max_examples=120)
    docs_df = documents(spark, make_mixed_quality_docs(0, 600))
    labels_df = labels(spark, [(n, int(n % 5 > 0)) for n in range(600)])
    examples = rows(
        quality_classifier._build_training_examples(docs_df, labels_df, config)
    )
    assert examples == rows(
        quality_classifier._build_training_examples(
            docs_df.repartition(3), labels_df, config
        )
    )
    assert len(examples) == 120
    held_out_df = documents(spark, make_mixed_quality_docs(1000, 200))
    filtered_df = filter_by_probability(
        held_out_df, fit_classifier(docs_df, labels_df, config), label=1, threshold=0.3
    )
    assert (
        len(set(rows(filtered_df)) ^ set(rows(held_out_df.filter("doc_id % 5 > 0"))))
        <= 10
    )
