"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

SPACE_MARKER = "▁"

# Piece type enum values used in the model file.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

# Protobuf field numbers, one line per message: model, piece, trainer spec, normalizer spec.
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL_TYPE = 2

# Protobuf wire types: varint, and the size in bytes of each fixed-width type.
_INTEGER, _FIXED_SIZES = 0, {1: 8, 5: 4}


class Piece(NamedTuple):
    """A vocabulary entry. Space markers in ``text`` are replaced with plain spaces."""

    text: str
    score: float
    kind: int


class SentencePieceModel(NamedTuple):
    """A BPE model with byte fallback. A piece's id is its index in ``pieces``."""

    pieces: list[Piece]
    adds_leading_space: bool
    unknown_surface: str

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a model file, which only needs to exist on the driver.

        Raises ``ValueError`` if the model needs more than BPE merges, e.g. Unicode normalization.
        """
        fields = list(_fields(Path(path).read_bytes()))
        pieces = [
            _piece(dict(_fields(value)))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        fields_by_number = dict(fields)
        trainer, normalizer, denormalizer = (
            dict(_fields(fields_by_number.get(spec, b"")))
            for spec in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        checks = {
            "is not a byte-pair model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "puts spaces at the end of words": trainer.get(_SPACE_AS_SUFFIX),
            "maps characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "removes spaces": normalizer.get(_SQUEEZE_SPACES, True),
            "does not mark spaces": not normalizer.get(_MARK_SPACES, True),
            "has user-defined or unused pieces": any(
                piece.kind not in (NORMAL, UNKNOWN, CONTROL, BYTE) for piece in pieces
            ),
        }
        if errors := [reason for reason, failed in checks.items() if failed]:
            raise ValueError(f"{path} is not supported: it {' and '.join(errors)}")
        unknown_surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode()
        return cls(pieces, bool(normalizer.get(_LEADING_SPACE, True)), unknown_surface)


def _piece(fields: dict[int, int | bytes]) -> Piece:
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode().replace(SPACE_MARKER, " "),
        score,
        fields.get(_KIND, NORMAL),
    )


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    """Decode the varint at ``offset`` and return its value and the next offset."""
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type in _FIXED_SIZES:
            value = _FIXED_SIZES[wire_type]
        else:
            value, offset = _read_varint(message, offset)
        if wire_type != _INTEGER:
            value, offset = message[offset : offset + value], offset + value
        yield field_number, value
