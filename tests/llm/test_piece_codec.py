"""Tests for encoding and decoding against the sentencepiece library, on real and synthetic models."""

import os
import pickle
import random
import struct
from unittest.mock import patch

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from lodesift.llm.piece_codec import decode_ids, encode_texts
from lodesift.llm.piece_model import BYTE, NORMAL, UNKNOWN, SentencePieceModel
from lodesift.llm.prefix_table import PrefixTable
from tests.helpers import rows, table
from tests.llm.samples import documents, make_edge_case_documents, sort_records


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path)


def build_model_proto(scores: dict[str, float], model_type: int = 2) -> bytes:
    """Serialize a synthetic model that uses byte fallback and preserves whitespace."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    pieces = [
        ("<unk>", 0, UNKNOWN),
        *[(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256)],
    ]
    pieces += [(text, score, NORMAL) for text, score in scores.items()]
    serialized_pieces = b"".join(
        encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for text, score, piece_type in pieces
    )
    trainer_spec = bytes([0x18, model_type, 0x98, 0x02, 1])
    normalizer_spec = bytes([0x18, 0, 0x20, 0])
    return (
        serialized_pieces
        + encode_field(2, trainer_spec)
        + encode_field(3, normalizer_spec)
    )


def round_trip(spark, docs, path):
    model = SentencePieceModel.load(path)
    return rows(decode_ids(encode_texts(documents(spark, docs), model), model))


def reference_round_trip(docs, processor):
    encoded = [(doc_id, processor.encode(text or "")) for doc_id, text in docs]
    return sort_records(
        (doc_id, tuple(ids), processor.decode(ids)) for doc_id, ids in encoded
    )


def test_prefix_table_returns_last_token_of_every_prefix():
    prefix_table = PrefixTable({"ab": -2, "bc": -1, "abcd": 0, "cd": -3})
    assert prefix_table.last_tokens("abcd") == ["", "a", "ab", "bc", "d"]
    assert prefix_table.split("abcdab") == ["a", "bc", "d", "ab"]


@given(
    st.dictionaries(
        st.text("ab", min_size=2, max_size=5), st.integers(-3, 0), max_size=25
    ),
    st.lists(st.text("ab", max_size=40), min_size=10, max_size=10),
)
def test_split_matches_bpe_merging_for_arbitrary_scores_including_ties(merges, texts):
    scores = {"a": 0, "b": 0} | merges
    processor = SentencePieceProcessor(model_proto=build_model_proto(scores))
    prefix_table = PrefixTable(scores)
    assert list(map(prefix_table.split, texts)) == processor.encode(
        texts, out_type=str, num_threads=1
    )


def test_round_trip_matches_sentencepiece_on_edge_cases(spark, path, library):
    texts = [
        " ",
        "  a  b ",
        "\n",
        "▁",
        "a▁ ▁b",
        "<s>a</s><unk><0x41>",
        "�\U0010ffff",
        ");\r\n",
    ]
    texts += [char * size + "x" for char in " =.a" for size in (*range(1, 70), 200_000)]
    docs = make_edge_case_documents() + list(enumerate(texts, 100))
    assert round_trip(spark, docs, path) == reference_round_trip(docs, library)


def test_round_trip_matches_sentencepiece_on_shuffled_vocabulary(spark, path, library):
    pieces = [piece.text for piece in SentencePieceModel.load(path).pieces]
    pieces += [piece.strip() for piece in pieces]
    random.Random(0).shuffle(pieces)
    docs = [
        (start, "".join(pieces[start : start + 40]))
        for start in range(0, len(pieces), 40)
    ]
    assert round_trip(spark, docs, path) == reference_round_trip(docs, library)


def test_each_invalid_byte_encodes_as_one_replacement_character(spark, path, library):
    # Synthetic test data: deliberately invalid UTF-8.
    raw_texts = [b"a\xe2\x82b", b"\xff\x80", b"\xed\xa0\x80 \xc3"]
    docs_df = table(spark, "doc_id long, text binary", enumerate(raw_texts))
    actual = rows(encode_texts(docs_df, SentencePieceModel.load(path)))
    assert actual == [
        (doc_id, tuple(library.encode(text))) for doc_id, text in enumerate(raw_texts)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, path, library):
    rng = random.Random(0)
    byte_ids = [3 + byte for byte in b" A\xe2\x82\xac\xc3\xa9\x96\x81\xff"]
    valid_ids = [0, 1, 2, *byte_ids, *library.piece_to_id(["▁", "▁▁", "▁the", "er"])]
    id_lists = [rng.choices(valid_ids, k=rng.randrange(7)) for _ in range(5_000)]
    invalid_ids_by_doc = {-1: None, -2: [None, -1, 32_000, 2**40]}
    ids_df = table(
        spark,
        "doc_id long, ids array<long>",
        [*enumerate(id_lists), *invalid_ids_by_doc.items()],
    )
    expected = [
        (-2, library.decode([0] * 4)),
        (-1, ""),
        *enumerate(map(library.decode, id_lists)),
    ]
    assert (
        rows(decode_ids(ids_df, SentencePieceModel.load(path)), "doc_id", "text")
        == expected
    )


def test_model_with_no_dummy_prefix_and_missing_characters_matches_sentencepiece(
    spark, tmp_path
):
    model_path = tmp_path / "small.model"
    model_path.write_bytes(
        build_model_proto({"▁": 0, "a": 0, "aé": -1, "a▁": -2, "a▁a": -2})
    )
    docs = list(enumerate([" a", "a a a aéé", "é a", "b"]))
    processor = SentencePieceProcessor(model_file=str(model_path))
    assert round_trip(spark, docs, str(model_path)) == reference_round_trip(
        docs, processor
    )


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "unigram.model").write_bytes(build_model_proto({"a": 0}, model_type=1))
    with pytest.raises(ValueError, match="not a byte-pair model"):
        SentencePieceModel.load(str(tmp_path / "unigram.model"))


def test_empty_input_and_null_text_produce_no_ids(spark, path):
    assert round_trip(spark, [], path) == []
    assert round_trip(spark, [(1, None)], path) == [(1, (), "")]


def test_broadcast_model_does_not_require_lodesift_on_executors(spark, path):
    sc = spark.sparkContext
    with patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast_spy:
        round_trip(spark, [(1, "a")], path)
    payloads = [pickle.dumps(call.args[0]) for call in broadcast_spy.call_args_list]
    assert [b"lodesift" in payload for payload in payloads] == [False, False]
