"""Text batches backed by a single byte buffer, for vectorized word splitting and hashing."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lodesift.llm.arrays import GOLDEN_RATIO, sizes_to_offsets, mix64, concat_ranges

# The two word definitions, each as a regular expression and as an equivalent byte lookup table.
NON_SPACE_PATTERN = r"[^\x20\x09-\x0D]+"
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Texts(NamedTuple):
    """Concatenated UTF-8 texts and their byte offsets."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, values: pa.Array | Sequence[str]) -> Texts:
        """Build a batch from an Arrow array or a list. Nulls become empty texts."""
        column = (
            values if isinstance(values, pa.Array) else pa.array(values, pa.string())
        )
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = column.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    def octets(self, table: bytes | None = None) -> np.ndarray:
        """Return the bytes as an array, optionally translated through a 256-entry lookup table."""
        return np.frombuffer(
            self.data.translate(table) if table else self.data, np.uint8
        )

    def eight_bytes(self, byte_order: str = "<") -> np.ndarray:
        """Return the 64-bit integer starting at each byte position, zero-padded past the end."""
        return np.ndarray(
            len(self.data) + 1, f"{byte_order}u8", self.data + bytes(8), strides=(1,)
        )

    def lower(self) -> Texts:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return Texts(self.data.lower(), self.bounds)

    def to_arrow(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), self.n_texts, buffers)

    def code_points(self, margin: str = "") -> tuple[np.ndarray, np.ndarray]:
        """Return the code points and offsets of the texts, padded on both sides with ``margin``."""
        raw = self.to_arrow().to_pylist()
        decoded = [margin + text.decode(errors="replace") + margin for text in raw]
        points = np.frombuffer("".join(decoded).encode("utf-32-le"), np.uint32)
        return points, sizes_to_offsets([len(text) for text in decoded])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> Texts:
        """Return a new batch with one text per byte range."""
        sizes = ends - starts
        return Texts(
            self.octets()[concat_ranges(starts, sizes)].tobytes(),
            sizes_to_offsets(sizes),
        )

    def hash_slices(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a 64-bit fingerprint of each byte range, hashed in eight-byte chunks."""
        chunks, sizes = self.eight_bytes(), ends - starts
        hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes += sizes.astype(np.uint64) * GOLDEN_RATIO
        long_slices = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_slices] - 1) // 8
        chunk_ids = concat_ranges(np.ones_like(long_slices), n_tail_chunks)
        slice_ids = np.repeat(long_slices, n_tail_chunks)
        positions = starts[slice_ids] + 8 * chunk_ids
        tail_chunks = (
            chunks[positions]
            & _LOW_BYTE_MASKS[np.minimum(ends[slice_ids] - positions, 8)]
        )
        tail_chunks += chunk_ids.astype(np.uint64) * GOLDEN_RATIO
        hashes[long_slices] += np.add.reduceat(
            mix64(tail_chunks), sizes_to_offsets(n_tail_chunks)[:-1]
        )
        return mix64(hashes)

    def words(self, byte_table: bytes = NON_SPACE) -> WordSpans:
        """Split the texts into words, the maximal runs of bytes accepted by ``byte_table``."""
        in_word = self.octets(byte_table).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(self, starts, ends, np.searchsorted(starts, self.bounds))


class WordSpans(NamedTuple):
    """The byte ranges of the words in ``texts``, and the offsets of each text's words."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit fingerprint of each word."""
        return self.texts.hash_slices(self.starts, self.ends)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Codes start at 0 and match only for identical bytes."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        words = (
            Texts(self.texts.data, offsets)
            .to_arrow()
            .take(np.arange(0, len(offsets) - 1, 2))
        )
        return words.dictionary_encode().indices.to_numpy()

    def spelled(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        """Return the selected words as an Arrow binary array."""
        return self.texts.slices(
            self.starts[selection], self.ends[selection]
        ).to_arrow()
