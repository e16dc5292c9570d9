"""Encode text to SentencePiece ids and decode it back, matching that library's output exactly.

Texts are split into segments at boundaries that no piece can span. Each task tokenizes its distinct
segments once with a :class:`PrefixTable` and assembles every text's ids from the results. The model
is broadcast and is no larger than its file. No shuffle is needed.
"""

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodesift.llm import arrays
from lodesift.llm.batches import (
    iter_chunk_slices,
    from_list_array,
    iter_text_chunk_slices,
    to_list_array,
)
from lodesift.llm.corpus import doc_id, text_bytes
from lodesift.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARKER,
    UNKNOWN,
    Piece,
    SentencePieceModel,
)
from lodesift.llm.prefix_table import PrefixTable
from lodesift.llm.texts import Texts

_ID_DTYPE = np.dtype("<i4")
_CHUNK_BYTES = 1 << 20
# Maximum number of short segments whose ids are cached per task (about 60 MB).
_SEGMENT_CACHE_SIZE = 1 << 18
_SHORT_SEGMENT_LENGTH = 64

_REPLACEMENT_CHAR = "�"
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), _REPLACEMENT_CHAR)
# Control pieces emit no text but terminate a byte sequence, so map them to a byte invalid in UTF-8.
_SEPARATOR_BYTE = b"\xff"
_SEPARATOR_STRIPPING_REPLACEMENTS = _INVALID_BYTE_REPLACEMENTS | {0xDCFF: ""}


def _decode_utf8(raw: bytes, replacements: dict[int, str]) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(replacements)


def _parse_byte_piece(piece: Piece) -> int:
    """Return the byte value of a piece such as ``<0x0A>``."""
    return int(piece.text[1:-1], 16)


class _Encoder:
    def __init__(self, model: SentencePieceModel):
        packed_ids = [
            piece_id.to_bytes(_ID_DTYPE.itemsize, "little")
            for piece_id in range(len(model.pieces))
        ]
        entries = list(zip(model.pieces, packed_ids))
        self._ids = {
            piece.text: packed_id
            for piece, packed_id in entries
            if piece.kind == NORMAL
        }
        self._byte_ids = {
            _parse_byte_piece(piece): packed_id
            for piece, packed_id in entries
            if piece.kind == BYTE
        }
        self._table = PrefixTable(
            {p.text: p.score for p in model.pieces if p.kind == NORMAL}
        )
        self._opening = " " if model.adds_leading_space else ""
        self._recall = lru_cache(_SEGMENT_CACHE_SIZE)(self._encode_segment)
        # Never split between two bytes that are adjacent in some piece, or within a character.
        vocab = Texts.of(list(self._ids))
        inner_idx = np.delete(np.arange(len(vocab.data)), vocab.bounds[:-1])
        self._is_cut = np.ones((256, 256), bool)
        self._is_cut[vocab.octets()[inner_idx - 1], vocab.octets()[inner_idx]] = False
        self._is_cut[:, 0x80:0xC0] = False

    def _normalized(self, raw: bytes) -> str:
        return (
            self._opening
            + _decode_utf8(raw, _INVALID_BYTE_REPLACEMENTS).replace(SPACE_MARKER, " ")
            if raw
            else ""
        )

    def _encode_segment(self, segment: bytes) -> bytes:
        tokens = self._table.split(segment.decode())
        return b"".join(
            [self._ids.get(token) or self._as_bytes(token) for token in tokens]
        )

    def _as_bytes(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())

    def encode(self, column: pa.Array) -> pa.Array:
        texts = Texts.of([self._normalized(raw) for raw in column.to_pylist()])
        octets = texts.octets()
        is_boundary = np.ones(len(texts.data) + 1, bool)
        is_boundary[1:-1] = self._is_cut.take(
            octets[:-1].astype(np.uint16) << 8 | octets[1:]
        )
        is_boundary[texts.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, segment_bounds).to_arrow().dictionary_encode()
        encoded = [
            (
                self._recall(segment)
                if len(segment) <= _SHORT_SEGMENT_LENGTH
                else self._encode_segment(segment)
            )
            for segment in segments.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = Texts.of(pa.array(encoded, pa.large_binary()).take(segments.indices))
        bounds = (
            ids.bounds[np.searchsorted(segment_bounds, texts.bounds)]
            // _ID_DTYPE.itemsize
        )
        return to_list_array(np.frombuffer(ids.data, _ID_DTYPE), bounds)


class _Decoder:
    def __init__(self, model: SentencePieceModel):
        def get_surface(piece: Piece) -> bytes:
            if piece.kind == BYTE:
                return bytes([_parse_byte_piece(piece)]).replace(
                    _SEPARATOR_BYTE, _REPLACEMENT_CHAR.encode()
                )
            special_surfaces = {
                CONTROL: _SEPARATOR_BYTE,
                UNKNOWN: model.unknown_surface.encode(),
            }
            return special_surfaces.get(piece.kind, piece.text.encode())

        kinds = np.array([piece.kind for piece in model.pieces])
        self._surfaces = pa.array(map(get_surface, model.pieces), pa.large_binary())
        self._unknown = int(np.argmax(kinds == UNKNOWN))
        self._is_visible = kinds != CONTROL
        has_leading_space = [
            model.adds_leading_space and piece.text[0] == " " for piece in model.pieces
        ]
        self._has_added_space = (kinds == NORMAL) & has_leading_space

    def decode(self, column: pa.Array) -> pa.Array:
        raw_ids, bounds = from_list_array(column)
        ids = raw_ids.fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        surfaces = Texts.of(self._surfaces.take(ids))
        visible_idx = np.append(np.flatnonzero(self._is_visible[ids]), len(ids))
        first_visible_ids = np.append(ids, self._unknown)[
            visible_idx[np.searchsorted(visible_idx, bounds[:-1])]
        ]
        spans = zip(
            pairwise(surfaces.bounds[bounds]),
            self._has_added_space[first_visible_ids].tolist(),
        )
        return pa.array(
            [
                _decode_utf8(surfaces.data[a:b], _SEPARATOR_STRIPPING_REPLACEMENTS)[
                    skip:
                ]
                for (a, b), skip in spans
            ],
            pa.string(),
        )


def _broadcast_model(
    spark: SparkSession, model: SentencePieceModel
) -> Callable[[], SentencePieceModel]:
    """Broadcast the model and return a function that rebuilds it on an executor.

    Pieces are sent as plain tuples because broadcasts pickle classes by reference, and this package
    may not be installed on the executors.
    """
    broadcast_pieces = spark.sparkContext.broadcast(
        [tuple(piece) for piece in model.pieces]
    )
    options = model._replace(pieces=[])
    return lambda: options._replace(
        pieces=[Piece(*piece) for piece in broadcast_pieces.value]
    )


def encode_texts(docs: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return each row's ``doc_id`` and the token ``ids`` of its full text, without BOS or EOS.

    Null or empty text yields no ids. Out-of-vocabulary characters fall back to byte ids, and each
    invalid UTF-8 byte is treated as U+FFFD. A very long text, even one without spaces, is encoded
    by a single task in linear time, using tens of times its size in memory. Every input row
    produces an output row regardless of its id, and other columns are ignored.
    """
    get_model = _broadcast_model(docs.sparkSession, model)

    def encode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(get_model())
        for batch in batches:
            for rows in (
                batch[chunk]
                for chunk in iter_text_chunk_slices(batch["text"], _CHUNK_BYTES)
            ):
                yield rows.select(["doc_id"]).append_column(
                    "ids", encoder.encode(rows["text"])
                )

    texts = docs.select(doc_id(), text_bytes())
    return texts.mapInArrow(encode_pieces, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model: SentencePieceModel) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``.

    This is the inverse of :func:`encode_texts`, except that U+2581 decodes to a space. Null or
    empty lists decode to an empty string. BOS and EOS ids emit no text, null or out-of-range ids
    decode as the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    get_model = _broadcast_model(encoded.sparkSession, model)

    def decode_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _Decoder(get_model())
        for batch in batches:
            sizes = batch["ids"].value_lengths().fill_null(0).to_numpy()
            for rows in (batch[chunk] for chunk in iter_chunk_slices(sizes)):
                yield rows.append_column("text", decoder.decode(rows["ids"]))

    id_lists = encoded.select(doc_id(), col("ids").try_cast("array<int>").alias("ids"))
    return id_lists.mapInArrow(
        decode_pieces, "doc_id long, ids array<int>, text string"
    )
