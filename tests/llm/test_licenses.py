"""Tests for license notice detection on synthetic texts."""

import math
import random
from collections import Counter, defaultdict

import pytest

from lodesift.llm.license_templates import BASE_PHRASES, TEMPLATES, LicenseTemplate
from lodesift.llm.licenses import scan_licenses
from tests.helpers import collect_as_dict, rows
from tests.llm import brute_force
from tests.llm.samples import documents, make_edge_case_documents, sort_records, prose


def labels(spark, texts, *args):
    docs_df = documents(spark, list(enumerate(texts)))
    notices_by_doc = collect_as_dict(scan_licenses(docs_df, *args), "doc_id", "notices")
    return [
        [notice.label for notice in notices_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_detects_base_phrases_at_any_position(spark):
    docs = make_edge_case_documents() + [
        (20, "Under the MIT license"),
        (
            21,
            "CC-BY-NC cc by cc_by_nc CC BY NCx under the\nMIT-License Apache License, Version 2",
        ),
        (22, "released under the"),
        (23, "mit license, under the new mit license, apache license version 20"),
        (None, "cc by nc " * 500),
    ]
    actual = [
        (
            doc_id,
            n_words,
            [(notice.start, notice.label) for notice in notices if notice.is_base],
        )
        for doc_id, n_words, notices in rows(scan_licenses(documents(spark, docs)))
    ]
    assert actual == sort_records(
        (
            doc_id,
            len(brute_force.plain_words(text)),
            brute_force.find_phrase_matches(text, BASE_PHRASES),
        )
        for doc_id, text in docs
    )


def test_detects_each_template_once_without_false_positives(spark):
    texts = [
        f"{prose(1, 30)} {template.text.upper()}\n{prose(2, 30)}"
        for template in TEMPLATES
    ]
    base_labels = [
        dict(brute_force.find_phrase_matches(text, BASE_PHRASES)).values()
        for text in texts
    ]
    assert labels(spark, texts) == [
        [template.label, *base] for template, base in zip(TEMPLATES, base_labels)
    ]


def test_tolerates_rewording_but_requires_key_phrases(spark):
    mit_text = TEMPLATES[0].text
    texts = [
        mit_text.replace("any person", "each and every person").replace(
            "associated ", ""
        ),
        mit_text.replace("free of charge", "for a fee"),
        "free of charge and without restriction",
        "It is licensed under the GNU General Public License, version 3. All rights reserved",
        "All rights reserved. All rights reserved.",
    ]
    reserved_label = "all-rights-reserved"
    assert labels(spark, texts) == [
        ["mit"],
        [],
        [],
        ["gpl-3", reserved_label],
        [reserved_label] * 2,
    ]


def test_reports_most_specific_license_across_notice_formats(spark):
    expected_labels = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": [
            "cc-by-nc-nd"
        ],
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License": [
            "cc-by-nc-sa"
        ],
        "Creative Commons Attribution-NoDerivatives 4.0 International": ["cc-by-nd"],
        "licensed under a Creative Commons Attribution 3.0 Unported License": ["cc-by"],
        "CC BY-NC-ND 4.0": ["cc-by-nc-nd", "cc-by-nc"],
        "CC BY-ND 4.0, but the images CC BY 3.0": ["cc-by-nd", "cc-by"],
        "see https://creativecommons.org/licenses/by-sa/2.5/": ["cc-by-sa"],
        "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl-3"],
        "# SPDX-License-Identifier: MIT": ["mit"],
        "I was put on cc by mistake": [],
    }
    assert labels(spark, list(expected_labels)) == list(expected_labels.values())


def test_index_lookup_matches_brute_force_scan(spark):
    rng, texts = random.Random(0), []
    tokenized_templates = [
        brute_force.plain_words(template.text) for template in TEMPLATES
    ]
    for template_words in tokenized_templates * 3 + tokenized_templates[:15] * 12:
        perturbed = (
            rng.choices([[word], [], ["the", word]], [12, 1, 1])[0]
            for word in template_words
        )
        texts.append(
            " ".join([prose(len(texts), rng.randrange(3)), *sum(perturbed, [])])
        )
    corpus = [
        *map(brute_force.plain_words, [*texts, *BASE_PHRASES]),
        *tokenized_templates,
    ]
    doc_frequencies = Counter(word for words in corpus for word in set(words))
    idf = {word: math.log1p(len(corpus) / n) for word, n in doc_frequencies.items()}
    expected = defaultdict(list)
    for doc_id, words in enumerate(corpus[: len(texts)]):
        for template, template_words in zip(TEMPLATES, tokenized_templates):
            if score := brute_force.template_score(
                words, template_words, template.key_phrases, idf
            ):
                expected[doc_id, template.label].append(pytest.approx(score))
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))))
    notices_df = scanned_df.selectExpr("doc_id", "inline(notices)").filter(
        "NOT is_base"
    )
    actual = collect_as_dict(notices_df, "doc_id", "label", "score")
    assert all(score in expected[key] for key, score in actual.items())
    for doc_id, label in expected.keys() - actual.keys():
        assert any(
            actual_id == doc_id and actual_label.startswith(f"{label}-")
            for actual_id, actual_label in actual
        )
    assert 50 < sum(score < 1 for score in actual.values()) < len(actual) < len(texts)


def test_supports_custom_templates(spark):
    custom_templates = [
        LicenseTemplate("house", "for use within the house only", ("house only",))
    ]
    assert labels(
        spark, ["For use in the house only", "cc by nc"], custom_templates, {}
    ) == [["house"], []]


def test_empty_input_produces_no_notices(spark):
    assert labels(spark, []) == []
