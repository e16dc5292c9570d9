"""Distributed n-gram lookups over a corpus stored as token blocks, one n-gram order at a time.

An n-gram's depth is its context length, n - 1. N-gram data is hash-partitioned into buckets by
fingerprint. Each block sends every bucket one request with its distinct n-grams, and the bucket
responds in the same order, so responses need no keys. From depth 2 on, a block only requests
n-grams whose prefix and suffix (n-1)-grams were both found. No corpus-wide table or filter is ever
held in one place, and even the most frequent n-gram is requested only once per block.

The ``slab`` column holds the block id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    lit,
    monotonically_increasing_id,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodesift.llm import arrays
from lodesift.llm.batches import (
    ColumnData,
    map_partitions,
    iter_text_chunk_slices,
    to_record_batch,
    to_list_array,
)
from lodesift.llm.corpus import doc_id, store, materialize_with_metrics, text_bytes
from lodesift.llm.texts import Texts
from lodesift.scale.partitions import repartition_by_keys, get_num_partitions

SLAB_TOKENS = 1 << 19
RESPONSE_SCHEMA = "slab long, bucket int, n_keys int, known binary, values binary"

_END_TOKEN = np.uint64(0)
_CODE_DTYPE = np.dtype("<u4")
_BUCKETS_PER_TASK = 4
_BLOCKS_PER_BUCKET = 2


class NgramBatch(NamedTuple):
    """The n-grams that a block looks up at one depth."""

    keys: np.ndarray
    """The fingerprint of each distinct n-gram."""
    places: np.ndarray
    """The token position at which each n-gram occurrence ends."""
    which: np.ndarray
    """For each occurrence, the index of its n-gram in ``keys``."""
    tails: np.ndarray
    """For each occurrence, the index of the same position in the previous depth's ``places``."""


class TokenBlock:
    """A block of whole documents, each tokenized into ASCII-lowercased words plus an end token."""

    def __init__(
        self, row: pa.RecordBatch | pa.Table, responses: pa.Table | None, n_buckets: int
    ):
        self.number = row["slab"][0].as_py()
        self.doc_ids = row["doc_ids"][0].values
        self.bounds = arrays.sizes_to_offsets(row["sizes"][0].values.to_numpy())
        self._is_counted = row["is_counted"][0].values.to_numpy(zero_copy_only=False)
        self._replies = responses
        self._n_buckets = n_buckets
        byte_planes = np.frombuffer(row["codes"][0].as_buffer(), np.uint8).reshape(
            _CODE_DTYPE.itemsize, -1
        )
        codes = np.stack(byte_planes, axis=1).view(_CODE_DTYPE).ravel()
        word_hashes = np.frombuffer(row["words"][0].as_buffer(), "<i8")
        positions = np.arange(len(codes))
        self._grams = [NgramBatch(word_hashes, positions, codes, positions)]
        self._known = {}

    def grams(self, depth: int) -> NgramBatch:
        """Return the n-grams that this block looks up at ``depth``."""
        if depth >= len(self._grams):
            unigrams = self._grams[0]
            previous = self.grams(depth - 1)
            if depth == 1:
                suffix_indices = np.delete(previous.places, self.bounds[:-1])
            else:
                is_known = np.zeros(len(previous.keys), bool)
                is_known[self.known(depth - 1)] = True
                known_at = is_known[previous.which]
                suffix_indices = 1 + np.flatnonzero(
                    known_at[:-1] & known_at[1:] & (np.diff(previous.places) == 1)
                )
            positions = previous.places[suffix_indices]
            contexts = previous.keys[previous.which[suffix_indices - 1]]
            keys = (
                arrays.mix64(contexts).view(np.int64)
                + unigrams.keys[unigrams.which[positions]]
            )
            key_indices, keys = pd.factorize(keys)
            self._grams.append(NgramBatch(keys, positions, key_indices, suffix_indices))
        return self._grams[depth]

    def parcels(self, depth: int) -> ColumnData:
        """Build one request per ``bucket``, with its n-gram ``keys`` and their block ``counts``."""
        ngrams = self.grams(depth)
        is_counted = np.repeat(self._is_counted, np.diff(self.bounds))
        order = self._by_bucket(ngrams.keys)
        counts = np.bincount(
            ngrams.which[is_counted[ngrams.places]], minlength=len(order)
        )
        keys = ngrams.keys[order]
        counts = counts.astype(_CODE_DTYPE)[order]
        offsets = arrays.run_offsets(keys % self._n_buckets)
        return {
            "slab": np.full(len(offsets) - 1, self.number),
            "bucket": keys[offsets[:-1]] % self._n_buckets,
            "n_keys": np.diff(offsets),
            "keys": _to_binary_array(keys, offsets),
            "counts": _to_binary_array(counts, offsets),
        }

    def known(self, depth: int) -> np.ndarray:
        """Return the indices of the n-grams at ``depth`` that were found, in response order."""
        if depth not in self._known:
            order = self._by_bucket(self.grams(depth).keys)
            self._known[depth] = order[
                unpack_binary_column(self._replied(depth, "known"), bool)
            ]
        return self._known[depth]

    def answers(self, depth: int, kind: DTypeLike) -> np.ndarray:
        """Return the looked-up value of each n-gram at ``depth``, or zero if it was not found."""
        values = np.zeros(len(self.grams(depth).keys), kind)
        values[self.known(depth)] = unpack_binary_column(
            self._replied(depth, "values"), kind
        )
        return values

    def _replied(self, depth: int, column: str) -> pa.ChunkedArray:
        rows = np.flatnonzero(self._replies["depth"].to_numpy() == depth)
        return self._replies[column].take(
            rows[self._replies["bucket"].to_numpy()[rows].argsort()]
        )

    def _by_bucket(self, keys: np.ndarray) -> np.ndarray:
        bucket_dtype = np.min_scalar_type(self._n_buckets)
        return np.argsort((keys % self._n_buckets).astype(bucket_dtype), kind="stable")


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each segment of ``values`` as one binary value."""
    return Texts(values.tobytes(), offsets * values.itemsize).to_arrow()


def unpack_binary_column(column: pa.ChunkedArray, kind: DTypeLike) -> np.ndarray:
    """Deserialize a binary request or response column into one flat array, in row order."""
    return np.frombuffer(
        b"".join(Texts.of(chunk).data for chunk in column.chunks), kind
    )


def build_responses(
    requests: pa.Table, is_known: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build ``RESPONSE_SCHEMA`` rows for requests. Each extra column has a value per known key."""
    offsets = arrays.sizes_to_offsets(requests["n_keys"].to_numpy())
    known_offsets = np.flatnonzero(is_known).searchsorted(offsets)
    header = {name: requests[name] for name in ("slab", "bucket", "n_keys")}
    packed = {
        name: _to_binary_array(values, known_offsets)
        for name, values in columns.items()
    }
    return pa.table(header | {"known": _to_binary_array(is_known, offsets)} | packed)


def _pack_block(
    chunks: list[tuple[pa.RecordBatch, np.ndarray, np.ndarray]],
) -> ColumnData:
    """Pack chunks into one block row. Codes are byte-shuffled so that the high bytes compress."""
    docs, sizes, tokens = zip(*chunks)
    sizes, (codes, word_hashes) = np.concatenate(sizes), pd.factorize(
        np.concatenate(tokens)
    )
    docs = pa.concat_batches(docs)
    list_offsets = np.array([0, len(sizes)])
    return {
        "doc_ids": to_list_array(docs["doc_id"], list_offsets),
        "is_counted": to_list_array(docs["is_counted"], list_offsets),
        "sizes": to_list_array(sizes, list_offsets),
        "n_tokens": [len(codes)],
        "n_counted": [sizes[docs["is_counted"].to_numpy(zero_copy_only=False)].sum()],
        "words": [word_hashes.astype("<u8").tobytes()],
        "codes": [
            codes.astype(_CODE_DTYPE).view(np.uint8).reshape(len(codes), -1).T.tobytes()
        ],
    }


class TokenBlockTable(NamedTuple):
    """A materialized table with one token block per row."""

    rows: DataFrame
    n_tokens: int
    n_buckets: int
    middle: int
    """The approximate median block id."""

    @classmethod
    def of(
        cls, docs: DataFrame, is_counted: Column, n_stored_grams: int = 0
    ) -> TokenBlockTable:
        """Split ``docs`` into token blocks, with enough buckets for ``n_stored_grams`` as well.

        N-grams are looked up for every row, but only rows where ``is_counted`` is true contribute
        to the n-gram counts and to ``n_tokens``.
        """

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
            chunks, size = [], 0
            for rows in (
                batch[span]
                for batch in batches
                for span in iter_text_chunk_slices(batch["text"])
            ):
                words = Texts.of(rows["text"]).lower().words()
                tokens = np.insert(words.hashes(), words.bounds[1:], _END_TOKEN)
                chunks.append((rows.drop_columns("text"), words.counts() + 1, tokens))
                if (size := size + len(tokens)) >= SLAB_TOKENS:
                    yield _pack_block(chunks)
                    chunks, size = [], 0
            if chunks:
                yield _pack_block(chunks)

        schema = (
            "doc_ids array<long>, is_counted array<boolean>, sizes array<long>, n_tokens long, "
            "n_counted long, words binary, codes binary"
        )
        texts = docs.select(
            doc_id(), is_counted.eqNullSafe(True).alias("is_counted"), text_bytes()
        )
        blocks = map_partitions(texts, build_blocks, schema)
        rows, metrics = materialize_with_metrics(
            blocks.withColumn("slab", monotonically_increasing_id()),
            **{name: zeroifnull(F.sum(name)) for name in ("n_tokens", "n_counted")},
            middle=zeroifnull(ceil(avg("slab"))),
        )
        n_blocks = max(metrics["n_tokens"], n_stored_grams) // SLAB_TOKENS
        min_buckets = _BUCKETS_PER_TASK * get_num_partitions(docs.sparkSession)
        n_buckets = max(min_buckets, n_blocks // _BLOCKS_PER_BUCKET)
        return cls(rows, metrics["n_counted"], n_buckets, metrics["middle"])

    def apply(
        self,
        func: Callable[[TokenBlock], ColumnData],
        schema: str,
        responses: Mapping[int, DataFrame],
    ) -> DataFrame:
        """Apply ``func`` to each block, cogrouped with its ``responses`` (keyed by depth)."""
        n_buckets = self.n_buckets
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_to_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[ColumnData]:
            rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
            return (func(TokenBlock(row, None, n_buckets)) for row in rows)

        def apply_to_cogroup(row: pa.Table, block_responses: pa.Table) -> pa.Table:
            return pa.table(
                to_record_batch(
                    func(TokenBlock(row, block_responses, n_buckets)), arrow_schema
                )
            )

        if not responses:
            return map_partitions(self.rows, apply_to_partition, schema)
        response_columns = StructType.fromDDL(RESPONSE_SCHEMA).names
        response_dfs = [
            df.select(*response_columns, lit(depth).alias("depth"))
            for depth, df in responses.items()
        ]
        partitioned = (
            repartition_by_keys(df, "slab")
            for df in (self.rows, reduce(DataFrame.union, response_dfs))
        )
        grouped_blocks, grouped_responses = (df.groupBy("slab") for df in partitioned)
        return grouped_blocks.cogroup(grouped_responses).applyInArrow(
            apply_to_cogroup, schema
        )

    def gather(
        self,
        func: Callable[[TokenBlock], ColumnData],
        schema: str,
        responses: Mapping[int, DataFrame],
    ) -> list[DataFrame]:
        """Materialize :meth:`apply` in halves, so only one half's shuffle is on disk at a time."""
        results = []
        for in_half in (col("slab") < self.middle, col("slab") >= self.middle):
            half_responses = {
                depth: df.where(in_half) for depth, df in responses.items()
            }
            blocks = self._replace(rows=self.rows.where(in_half))
            results.append(store(blocks.apply(func, schema, half_responses)))
        return results

    def ask(self, depth: int, responses: Mapping[int, DataFrame]) -> DataFrame:
        """Build every block's requests at ``depth``, given the ``responses`` at lower depths."""
        prior_responses = {
            lower_depth: responses[lower_depth] for lower_depth in range(1, depth)
        }
        schema = "slab long, bucket int, n_keys int, keys binary, counts binary"
        return self.apply(lambda block: block.parcels(depth), schema, prior_responses)
