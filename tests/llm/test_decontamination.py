"""Tests for benchmark n-gram decontamination against brute force, using synthetic items."""

import pytest

from lodesift.llm import bit_filter
from lodesift.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import collect_as_dict, rows, table
from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    sort_records,
    prose,
    with_colliding_columns,
)

TWELVE_WORD_TEXT = "q r s t u v w x y z aa bb"
BENCHMARK_ITEMS = [
    (9, TWELVE_WORD_TEXT),
    (9, TWELVE_WORD_TEXT),
    (10, TWELVE_WORD_TEXT.upper().replace(" ", "_")),
    (2, "One!"),
    (3, "ab ab"),
    (4, "k l k m k"),
    (5, None),
    (6, "?!"),
    (None, "日本語 🙂"),
    (7, prose(1, 120)[200:400]),
]
NEAR_MISS_DOCS = [
    (20, "q r s t u v w x y"),
    (21, "z aa bb"),
    (22, "(R,s;T) u\nv w-x y z aa! q r s t u v w x y z"),
    (23, "q r s t u V2 w x y z aa bb"),
    (24, "k m k l k"),
    (25, "k l k l k m k m"),
]


def benchmark(spark, items):
    return with_colliding_columns(table(spark, "item_id long, text string", items))


@pytest.mark.parametrize(
    "max_bits", [1 << 28, 64], ids=["sparse filter", "full filter"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, max_bits):
    monkeypatch.setattr(bit_filter, "MAX_BITS", max_bits)
    docs = make_edge_case_documents() + NEAR_MISS_DOCS
    result_df = find_contamination(
        documents(spark, docs), benchmark(spark, BENCHMARK_ITEMS)
    )
    assert rows(result_df) == sort_records(
        brute_force.contamination(docs, BENCHMARK_ITEMS)
    )


def test_lower_containment_threshold_tolerates_word_substitution(spark):
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS[:1])
    config = OverlapConfig(containment=0.6)
    result_df = find_contamination(
        documents(spark, NEAR_MISS_DOCS), benchmark_df, config
    )
    hit_counts = collect_as_dict(result_df.selectExpr("doc_id", "size(hit_words)"))
    assert hit_counts == {20: 0, 21: 0, 22: 20, 23: 12, 24: 0, 25: 0}


def test_drop_contaminated_preserves_clean_rows(spark):
    docs_df = documents(
        spark, [*NEAR_MISS_DOCS, (22, "the same id"), (None, None), (None, None)]
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, BENCHMARK_ITEMS))
    assert rows(clean_df) == [
        row for row in rows(docs_df) if row[:2] not in NEAR_MISS_DOCS[2::3]
    ]


def test_empty_inputs_produce_no_hits(spark):
    assert (
        rows(
            find_contamination(documents(spark, []), benchmark(spark, BENCHMARK_ITEMS))
        )
        == []
    )
    result_df = find_contamination(documents(spark, [(1, "a b")]), benchmark(spark, []))
    assert rows(result_df) == [(1, 2, (), ())]


def test_rejects_invalid_containment():
    with pytest.raises(ValueError, match="containment"):
        OverlapConfig(containment=0)
