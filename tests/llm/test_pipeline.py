"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lodesift.llm.corpus import store
from lodesift.llm.queries import word_vocabulary
from lodesift.llm.tokenizing import ID_DTYPE
from lodesift.sources.tables import load_table
from tests.helpers import rows, table
from tests.llm.samples import (
    documents,
    replace_random_words,
    junk,
    make_edge_case_documents,
    sort_records,
    prose,
)

CLEAN_DOCS = [(n, prose(1000 + n, 200)) for n in range(100, 140)] + [
    (None, prose(999, 200))
]
JUNK_DOCS = [(n, junk(n, 200)) for n in range(200, 224)]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1]),
    (301, replace_random_words(CLEAN_DOCS[2][1], 0, 2)),
]
SHARED_PASSAGE_DOC = (302, f"{prose(302, 150)} {prose(1103, 60)}")
BENCHMARK_TEXT = prose(7, 30)
CONTAMINATED_DOC = (303, f"{prose(303, 150)} {BENCHMARK_TEXT}")


def write_tables(spark, output_dir, docs):
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS] + [
        (doc_id, 0) for doc_id, _ in JUNK_DOCS
    ]
    tables = {
        "documents": documents(spark, docs),
        "labels": table(spark, "doc_id long, quality int", labels),
        "benchmark": table(
            spark, "item_id long, text string", [(1, BENCHMARK_TEXT), (None, None)]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    data_dir = write_tables(
        spark,
        tmp_path,
        [
            *CLEAN_DOCS,
            *JUNK_DOCS,
            *DUPLICATE_DOCS,
            SHARED_PASSAGE_DOC,
            CONTAMINATED_DOC,
        ],
    )
    trimmed_doc = (302, f"{prose(302, 150)} ")
    expected = [
        [*DUPLICATE_DOCS, SHARED_PASSAGE_DOC, CONTAMINATED_DOC],
        [SHARED_PASSAGE_DOC, CONTAMINATED_DOC],
        [trimmed_doc, CONTAMINATED_DOC],
        [trimmed_doc],
    ]
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    docs_df = load_table(spark, data_dir, "documents")
    for (name, stage), remaining_docs in zip(filter_stages, expected, strict=True):
        docs_df = store(stage(spark, docs_df, data_dir))
        assert rows(docs_df) == rows(
            documents(spark, CLEAN_DOCS + remaining_docs)
        ), name

    tokenizer = Tokenizer.from_file(word_vocabulary().path)
    pieces = rows(pack_stage(spark, docs_df, data_dir), "doc_id", "ids")
    assert [
        (doc_id, np.frombuffer(ids, ID_DTYPE).tolist()) for doc_id, ids in pieces
    ] == sort_records(
        (doc_id, [*tokenizer.encode(text).ids, 0])
        for doc_id, text in [*CLEAN_DOCS, trimmed_doc]
    )


@pytest.mark.parametrize(
    "docs", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, docs):
    packed_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, docs))
    assert {doc_id for (doc_id,) in rows(packed_df, "doc_id")} == {
        n for n, _ in docs
    } - {5}
