"""Tests for duplicate byte string and passage removal against brute-force references."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lodesift.llm.byte_dedup import remove_repeated_bytes
from lodesift.llm.passage_dedup import (
    find_duplicate_passage_nodes,
    find_repeated_passages,
    remove_repeated_passages,
)
from lodesift.llm.suffix_tree import SUFFIX_SCHEMA, Subtree, partition_by_prefix
from tests.helpers import collect_as_dict, rows, settings, table
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_edge_case_documents,
    sort_records,
    prose,
    with_colliding_columns,
)


def make_boilerplate_docs(n_docs: int, n_words: int) -> list[tuple]:
    """Build documents that embed all or most of a shared passage in otherwise unique text."""
    rng = random.Random(0)
    words = prose(0, n_words).split()
    passages = (" ".join(words[rng.choice([0, 0, 1, 5]) :]) for _ in range(n_docs))
    return [
        (-n, f"{prose(n + 1, 40)} {text} {prose(n + 99, 40)}")
        for n, text in enumerate(passages)
    ]


def make_repetitive_docs(n_docs: int, separator: str) -> list[tuple]:
    rng = random.Random(1)
    return [
        (n // 2, separator.join(rng.choices("ab", k=rng.randrange(60))))
        for n in range(n_docs)
    ]


def collect_byte_results(spark, docs, *args):
    results = remove_repeated_bytes(documents(spark, docs), *args).collect()
    assert all(row.n_removed == row.n_bytes - len(row.kept) for row in results)
    return sort_records(
        (row.doc_id, row.n_bytes, tuple(row.spans), bytes(row.kept)) for row in results
    )


def collect_passage_results(spark, docs, *args):
    results = find_repeated_passages(documents(spark, docs), *args).collect()
    retained_words = [tuple(brute_force.spaced_words(row.kept)) for row in results]
    assert [row.n_words - row.n_removed for row in results] == list(
        map(len, retained_words)
    )
    return sort_records(
        (*row[:2], tuple(row.spans), words)
        for row, words in zip(results, retained_words)
    )


@pytest.mark.parametrize(
    "docs, width, group_size",
    [
        (make_edge_case_documents(), 200, 2048),
        (make_boilerplate_docs(40, 36), 200, 3),
        (make_repetitive_docs(30, ""), 11, 2048),
    ],
    ids=["odd rows", "crowded anchors", "two letters"],
)
def test_byte_dedup_matches_brute_force(spark, docs, width, group_size):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        actual = collect_byte_results(spark, docs, width, group_size)
    assert actual == sort_records(brute_force.repeated_bytes(docs, width))


def test_byte_dedup_requires_200_byte_match_within_single_document(spark):
    a, b = (prose(seed, 60).replace("é", "e") for seed in (1, 2))
    docs = [
        (1, f"<{a[:200]}>"),
        (2, a[:200]),
        (3, b[:199]),
        (4, b[199:250]),
        (5, b[:250]),
    ]
    spans = [doc_spans for _, _, doc_spans, _ in collect_byte_results(spark, docs)]
    assert spans == [((1, 201),), ((0, 200),), (), (), ()]


@pytest.mark.parametrize(
    "docs, width, group_size",
    [
        (make_edge_case_documents(), 50, 10**6),
        (make_boilerplate_docs(40, 54), 50, 5),
        (make_repetitive_docs(30, " "), 9, 60),
        (
            [
                (n * 7 % 40, replace_random_words(prose(0, 1500), n, n % 12))
                for n in range(40)
            ],
            50,
            500,
        ),
    ],
    ids=["odd rows", "crowded nodes", "two words", "long near copies"],
)
def test_passage_dedup_matches_brute_force(spark, docs, width, group_size):
    actual = collect_passage_results(spark, docs, width, group_size)
    assert actual == sort_records(brute_force.repeated_passages(docs, width))


def test_subtree_branches_at_word_boundaries_with_correct_depths():
    suffixes = pa.array([b"a b c d ", b"a b c dd ", b"a bb ", b"a b c d e ", b"z "])
    doc_ids = np.array([3, 2, 1, 3, 0])
    tree = Subtree.of(
        suffixes, doc_ids, is_twice=np.array([False, False, True, False, False])
    )
    nodes = set(zip(tree.depth[1:], tree.depth[tree.parent[1:]], tree.earliest[1:]))
    assert nodes == {(1, 0, 1), (2, 1, 1), (3, 1, 2), (4, 3, 3)}
    assert tree.depth[tree.shared_with_earlier(doc_ids)].tolist() == [3, 1, 0, 3, 0]


@pytest.mark.parametrize(
    "group_size", [2, 1000], ids=["above the groups", "within a group"]
)
def test_maximal_repeat_maps_to_single_node_of_matching_depth(spark, group_size):
    words = prose(0, 200).split()
    passages = enumerate((" ".join(words[:size]) for size in (60, 200, 200, 49)), 1)
    docs = [(n, f"{prose(n, 9)} in{n} {passage} out{n}") for n, passage in passages]
    nodes_df = find_duplicate_passage_nodes(
        documents(spark, docs), group_size=group_size
    )
    assert rows(nodes_df, "doc", "start", "n_words", "source") == [
        (2, 10, 60, 1),
        (3, 10, 200, 2),
    ]


def test_periodic_text_yields_one_passage_per_window_not_per_word(spark):
    docs_df = documents(spark, [(n, "la di " * (100 - n % 3)) for n in range(30)])
    spans = (
        find_duplicate_passage_nodes(docs_df)
        .selectExpr("doc", "start + n_words AS end")
        .toPandas()
    )
    ends = spans.groupby("doc")["end"]
    assert ends.max().to_dict() == {n: 200 - 2 * (n % 3) for n in range(1, 30)}
    assert ends.count().max() <= 200 // 50


def test_prefixes_are_extended_only_for_oversized_groups(spark):
    texts = ["a a", "a b", "b x y", "b a", "b a c", "b x z", "c c", "c c", "c c"]
    suffixes = [
        (n, 0, 10 + n, False, f"{text} ".encode()) for n, text in enumerate(texts)
    ]
    grouped_df, (upper_nodes_df,) = partition_by_prefix(
        table(spark, SUFFIX_SCHEMA, suffixes), group_size=2
    )
    expected_prefixes = {0: b"a", 1: b"a", 3: b"b a", 4: b"b a", 5: b"b x z"}
    assert collect_as_dict(grouped_df, "piece", "prefix") == expected_prefixes
    assert rows(upper_nodes_df.where("piece >= 5"), "depth", "earliest") == [
        (2, 12),
        *[(2, 16)] * 3,
    ]


def test_passage_dedup_rewrites_only_rows_with_removed_words(spark):
    passage = prose(1, 50)
    short_passage = passage.partition(" ")[2]
    texts = [
        f" {passage}\n{passage} ",
        f"Né\n{passage}\n\tend\n",
        passage,
        f"x {short_passage}",
        None,
    ]
    records = [(n, text, 0) for n, text in enumerate(texts)]
    docs_df = with_colliding_columns(
        table(spark, "doc_id long, text string, n_chars int", records)
    )
    deduped_df = remove_repeated_passages(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [records[0], (1, "Né\nend\n", 7), *records[3:]]
    assert rows(deduped_df, "doc_id", "text", "n_chars") == expected
    assert set(rows(deduped_df, "row", "kept")) == {("own row", "own kept")}


def test_empty_input_has_no_duplicates(spark):
    assert collect_byte_results(spark, []) == collect_passage_results(spark, []) == []
