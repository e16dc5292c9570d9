"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from lodesift.llm import arrays
from lodesift.llm.batches import ColumnData, flat_map_texts
from lodesift.llm.corpus import doc_id, text_bytes
from lodesift.llm.texts import Texts

ID_DTYPE = np.dtype("<u4")

# Each worker's word cache takes 16 bytes per slot and 4 per token id, about 128 MB at most.
_CACHE_SLOT_DTYPE = np.dtype(
    [("word", np.uint64), ("start", np.int32), ("size", np.int32)]
)
_SLOT_BITS = 22
_REMEMBERED_IDS = 1 << 24
_WORDS_PER_CALL = 256
_PROBE_TEXT = " The  quick\tfox's\r\n42 café, naïve.\x0b\x0cEnd "


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` library file and its settings. The file is only needed on the driver."""

    path: str
    end_id: int
    """The end-of-document token id, appended to every document."""
    splits_at_white_space: bool = False
    """Whether encoding a text equals encoding its words one by one. Enables the word cache."""


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _encode_texts(texts: Texts, tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of ``texts`` and the offsets of each text's ids."""
    encode = partial(tokenizer.encode, add_special_tokens=False)
    ids = [
        np.array(encode(text).ids, ID_DTYPE) for text in _decode_utf8(texts.to_arrow())
    ]
    return np.concatenate(ids), arrays.sizes_to_offsets(
        [len(text_ids) for text_ids in ids]
    )


class _WordEncoder:
    """Like :func:`_encode_texts`, but caches each word's token ids by its fingerprint."""

    def __init__(self) -> None:
        self._forget()

    def _forget(self) -> None:
        self._slots, self._n_words = np.zeros(1, _CACHE_SLOT_DTYPE), 0
        self._ids, self._n_ids = np.empty(0, ID_DTYPE), 0

    def _slots_of(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)

    def _remember(self, entries: np.ndarray) -> None:
        """Insert cache entries, overwriting on collision. The table grows up to its size limit."""
        self._n_words += len(entries)
        n_slots = 1 << min(_SLOT_BITS, (4 * self._n_words).bit_length())
        if n_slots > len(self._slots):
            entries = np.concatenate([self._slots[self._slots["word"] != 0], entries])
            self._slots = np.zeros(n_slots, _CACHE_SLOT_DTYPE)
        self._slots[self._slots_of(entries["word"])] = entries

    def _append_ids(self, words: list[str], tokenizer: Tokenizer) -> np.ndarray:
        """Append the words' token ids to the cache and return the token count of each word."""
        encoding = tokenizer.encode(" ".join(words), add_special_tokens=False)
        start, self._n_ids = self._n_ids, self._n_ids + len(encoding)
        if self._n_ids > len(self._ids):
            self._ids = np.pad(self._ids, (0, len(encoding) + self._n_ids // 4))
        self._ids[start : self._n_ids] = encoding.ids
        token_starts = np.fromiter(map(itemgetter(0), encoding.offsets), np.int64)
        return np.diff(
            token_starts.searchsorted(
                arrays.sizes_to_offsets([len(w) + 1 for w in words])
            )
        )

    def __call__(
        self, texts: Texts, tokenizer: Tokenizer
    ) -> tuple[np.ndarray, np.ndarray]:
        if self._n_ids > _REMEMBERED_IDS:
            self._forget()
        words = texts.words()
        hashes = words.hashes()
        entries = self._slots.take(self._slots_of(hashes))
        if len(misses := np.flatnonzero(entries["word"] != hashes)):
            new_hashes, first, inverse = np.unique(
                hashes[misses], return_index=True, return_inverse=True
            )
            start = self._n_ids
            new_words = _decode_utf8(words.spelled(misses[first]))
            batches = np.array_split(
                np.array(new_words, object), 1 + len(new_hashes) // _WORDS_PER_CALL
            )
            sizes = np.concatenate(
                [self._append_ids(batch.tolist(), tokenizer) for batch in batches]
            )
            new_entries = np.rec.fromarrays(
                [new_hashes, start + arrays.sizes_to_offsets(sizes)[:-1], sizes],
                _CACHE_SLOT_DTYPE,
            )
            entries[misses] = new_entries[inverse]
            self._remember(new_entries)
        ids = self._ids[arrays.concat_ranges(entries["start"], entries["size"])]
        return ids, arrays.sizes_to_offsets(entries["size"])[words.bounds]


def _load_validated_tokenizer(vocabulary: Vocabulary) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if vocabulary.splits_at_white_space:
        encodings = (
            encode(Texts.of([_PROBE_TEXT]), tokenizer)
            for encode in (_encode_texts, _WordEncoder())
        )
        if not np.array_equal(*(ids for ids, _ in encodings)):
            raise ValueError(f"{vocabulary.path} does not split at white space")
    return tokenizer


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Return ``start``, ``length`` and ``ids`` for each zero-based ``piece`` of each ``doc_id``.

    The end id is appended to each document's token ids. Only documents longer than ``capacity`` are
    split, into full pieces and a remainder. ``ids`` is binary, four little-endian bytes per id. A
    null or empty text yields one piece with only the end id. Every row is treated as a separate
    document, regardless of its id.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = sc.broadcast(_load_validated_tokenizer(vocabulary))
    # Python workers reuse broadcast values across tasks, which keeps the word cache warm.
    # The cache is only an optimization: a new worker starts empty and produces the same ids.
    worker_cache = sc.broadcast({})

    def encode(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        if not vocabulary.splits_at_white_space:
            return _encode_texts(texts, tokenizer.value)
        return worker_cache.value.setdefault("encoder", _WordEncoder())(
            texts, tokenizer.value
        )

    def tokenize(texts: Texts, rows: pa.RecordBatch) -> Iterator[ColumnData]:
        ids, offsets = encode(texts)
        ids = np.insert(ids, offsets[1:], vocabulary.end_id)
        sizes = np.diff(offsets) + 1
        piece_offsets = arrays.sizes_to_offsets(-(-sizes // capacity))
        row = arrays.segment_ids(piece_offsets)
        piece = np.arange(len(row)) - piece_offsets[row]
        length = np.minimum(sizes[row] - piece * capacity, capacity)
        yield {
            "doc_id": rows["doc_id"].take(row),
            "piece": piece,
            "start": piece * capacity,
            "length": length,
            "ids": Texts(
                ids.tobytes(), arrays.sizes_to_offsets(length * ID_DTYPE.itemsize)
            ).to_arrow(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return flat_map_texts(docs.select(doc_id(), text_bytes()), tokenize, schema)
