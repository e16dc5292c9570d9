"""Tests for the audit queries on the sample corpus against reference implementations."""

import hashlib
import math
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lodesift.llm import queries, queries_sql
from lodesift.llm.corpus import store
from lodesift.llm.license_templates import BASE_PHRASES
from lodesift.sources.tables import load_table
from tests.comparison import assert_matches_sql
from tests.helpers import rows
from tests.llm import brute_force


def read_records(data_dir, table_name, *columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return sorted(zip(*arrow_table.to_pydict().values()))


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.fixture(scope="module")
def docs(data_dir):
    return read_records(data_dir, "documents", "doc_id", "text")


def test_repeated_bytes(spark, data_dir, docs):
    assert rows(queries.repeated_bytes(spark, data_dir)) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes),
        )
        for doc_id, n_bytes, spans, retained_bytes in brute_force.repeated_bytes(
            docs, 200
        )
    ]


def test_benchmark_contamination(spark, data_dir, docs):
    items = read_records(data_dir, "benchmark", "item_id", "text")
    result_df = store(queries.benchmark_contamination(spark, data_dir))
    assert_matches_sql(result_df, queries_sql.BENCHMARK_CONTAMINATION, data_dir)
    assert rows(result_df) == [
        (
            doc_id,
            size,
            len(matches),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids)))),
            bool(matches),
        )
        for doc_id, size, matches, item_ids in brute_force.contamination(docs, items)
    ]


def test_repeated_passages(spark, data_dir, docs):
    result_df = store(queries.repeated_passages(spark, data_dir))
    assert_matches_sql(result_df, queries_sql.REPEATED_PASSAGES, data_dir)
    assert rows(result_df) == [
        (
            doc_id,
            n_words,
            n_words - len(retained_words),
            sha256(" ".join(retained_words)),
        )
        for doc_id, n_words, _, retained_words in brute_force.repeated_passages(
            docs, 50
        )
    ]


def test_language_model_scores(spark, data_dir, docs):
    actual = rows(queries.language_model_scores(spark, data_dir))
    baseline = brute_force.unigram_scores(
        docs, [doc for doc in docs if assign_fold(doc[0], 10)]
    )
    n_train_words = sum(
        n_words for doc_id, n_words, _, _ in baseline if assign_fold(doc_id, 10)
    )
    assert [row[:6] for row in actual] == [
        (
            doc_id,
            not assign_fold(doc_id, 10),
            n_words,
            known,
            n_train_words,
            pytest.approx(score, rel=1e-12),
        )
        for doc_id, n_words, known, score in baseline
    ]
    assert (
        sum(
            score - baseline_score
            for _, held_out, *_, baseline_score, score in actual
            if held_out
        )
        > 0
    )


def test_quality_verdicts(spark, data_dir, docs):
    actual = rows(queries.quality_verdicts(spark, data_dir))
    assert [row[:7] for row in actual] == [
        (doc_id, *brute_force.text_quality_stats(text)) for doc_id, text in docs
    ]
    label_by_id = dict(read_records(data_dir, "labels", "doc_id", "quality"))
    verdicts = [
        (label_by_id[row[0]], row[7])
        for row in actual
        if row[0] in label_by_id and not row[6]
    ]
    assert verdicts.count((1, False)) <= 0.01 * verdicts.count((1, True))
    assert verdicts.count((0, True)) <= 0.2 * verdicts.count((0, False))


def test_near_duplicates(spark, data_dir, docs):
    expected = [
        (*row, row[0] == row[2]) for row in brute_force.near_duplicate_groups(docs)
    ]
    result_df = queries.near_duplicates(spark, data_dir)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATES, data_dir)
    assert rows(result_df) == expected


def test_license_labels(spark, data_dir, docs):
    actual = rows(queries.license_labels(spark, data_dir))
    for row, (doc_id, text) in zip(actual, docs, strict=True):
        matches = brute_force.find_phrase_matches(text, BASE_PHRASES)
        first_position, last_position = (
            (matches[0][0], matches[-1][0]) if matches else (None, None)
        )
        base_labels = sorted({label for _, label in matches})
        n_words = len(brute_force.plain_words(text))
        assert row[:6] == (
            doc_id,
            n_words,
            len(matches),
            first_position,
            last_position,
            ",".join(base_labels),
        )
        assert set(base_labels) <= set(row[6].split(",")) and (0 < row[7] <= 1) == bool(
            row[6]
        )
        assert ("gpl-3" in row[6]) == (
            "general public license, version 3" in text.lower()
        )


def test_quality_scores_are_accurate_without_label_leakage(spark, data_dir, tmp_path):
    labels_df = load_table(spark, data_dir, "labels")
    flipped_quality = expr(
        "IF(crc32(binary(string(doc_id))) % 5 = 0, 1 - quality, quality)"
    )
    labels_df.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    load_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = rows(queries.quality_scores(spark, data_dir))
    assert actual == rows(queries.quality_scores(spark, str(tmp_path)))
    assert all(
        row[1::2] == (not assign_fold(row[0], 5), row[2] >= 0.3) for row in actual
    )
    label_by_id = dict(read_records(data_dir, "labels", "doc_id", "quality"))
    is_correct = [
        label_by_id[doc_id] == prediction
        for doc_id, held_out, _, prediction in actual
        if held_out and doc_id in label_by_id
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 0


def test_url_verdicts(spark, data_dir):
    result_df = queries.url_verdicts(spark, data_dir).drop("evaded_rule")
    assert_matches_sql(result_df, queries_sql.URL_VERDICTS, data_dir)
    assert rows(result_df) == [
        (page_id, *brute_force.url_verdict(url, queries.URL_RULES))
        for page_id, url in read_records(data_dir, "pages", "page_id", "url")
    ]


def test_packed_pieces_fill_their_sequences_without_gaps(spark, data_dir, docs):
    pieces_pdf = (
        queries.packed_pieces(spark, data_dir)
        .orderBy("sequence_id", "offset")
        .toPandas()
    )
    assert set(pieces_pdf["doc_id"]) == {doc_id for doc_id, _ in docs}
    end_offsets = pieces_pdf.groupby("sequence_id")["length"].cumsum()
    assert (
        pieces_pdf["offset"] + pieces_pdf["length"] == end_offsets
    ).all() and end_offsets.max() == 2048
    assert pieces_pdf["sequence_id"].nunique() <= 1.005 * math.ceil(
        pieces_pdf["length"].sum() / 2048
    )
    tokenizer = Tokenizer.from_file(queries.word_vocabulary().path)
    expected = []
    for doc_id, text in docs:
        ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = enumerate(np.split(ids, range(2048, len(ids), 2048)))
        expected += [
            (doc_id, n, 2048 * n, len(chunk), zlib.crc32(chunk)) for n, chunk in chunks
        ]
    actual_pdf = pieces_pdf[["doc_id", "piece", "start", "length", "ids_crc32"]]
    assert sorted(actual_pdf.itertuples(index=False, name=None)) == expected


def test_piece_round_trip(spark, data_dir, docs):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    processor = SentencePieceProcessor(model_file=model_path)
    assert rows(queries.piece_round_trip(spark, data_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in ((doc_id, processor.encode(text)) for doc_id, text in docs)
    ]
