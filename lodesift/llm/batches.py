"""Running NumPy code on a table's texts, a bounded chunk at a time."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodesift.llm.arrays import sizes_to_offsets, run_offsets
from lodesift.llm.corpus import text_bytes
from lodesift.llm.texts import Texts

ColumnData = Mapping[str, np.ndarray | pa.Array | list]

# Working arrays are some tens of times larger than the text, and should stay near the CPU's cache.
CHUNK_BYTES = 1 << 18
_ROW_OVERHEAD_BYTES = 64


def iter_chunk_slices(
    sizes: np.ndarray, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Consecutive rows whose ``sizes`` add up to about ``chunk_size``."""
    cuts = run_offsets(sizes_to_offsets(sizes + _ROW_OVERHEAD_BYTES)[:-1] // chunk_size)
    return (slice(start, end) for start, end in pairwise(cuts))


def iter_text_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Consecutive rows that hold about ``chunk_bytes`` of text. No text is ever cut."""
    return iter_chunk_slices(
        pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes
    )


def to_record_batch(columns: ColumnData, schema: pa.Schema) -> pa.RecordBatch:
    """The named columns in the types of ``schema``. Unsigned fingerprints keep their bits."""

    def convert(field: pa.Field) -> pa.Array:
        values = columns[field.name]
        if isinstance(values, np.ndarray) and values.dtype == np.uint64:
            values = values.view(np.int64)
        if isinstance(values, pa.Array):
            return values.cast(field.type)
        return pa.array(values, field.type)

    return pa.record_batch([convert(field) for field in schema], schema=schema)


def take_columns(batch: pa.RecordBatch, names: Iterable[str], rows: np.ndarray) -> dict:
    """The named columns at the given row numbers."""
    return {name: batch[name].take(rows) for name in names}


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as an Arrow array of lists."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def from_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The values and bounds of an Arrow array of lists. A null is an empty list."""
    return lists.flatten(), sizes_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _release_memory() -> None:
    """Hand freed memory back, or a reused Python worker keeps what its hungriest task needed."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_text_udf(
    function: Callable[..., ColumnData], schema: str, text: str, *others: str
) -> Column:
    """The columns of ``schema``, for a ``select``, as ``function(texts, *others)`` computes them.

    They come out of a generator, so that a filter on one of them does not run the function again.
    """
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def apply(*columns: pa.Array) -> pa.Array:
        parts = []
        for chunk in iter_text_chunk_slices(columns[0]):
            texts, *rest = (column[chunk] for column in columns)
            parts.append(
                to_record_batch(function(Texts.of(texts), *rest), arrow_schema)
            )
        _release_memory()
        return pa.concat_batches(parts).to_struct_array()

    apply.__name__ = function.__name__
    return inline(array(arrow_udf(apply, fields)(text_bytes(text), *others)))


def flat_map_texts(
    rows: DataFrame,
    function: Callable[[Texts, pa.RecordBatch], Iterable[ColumnData]],
    schema: str,
) -> DataFrame:
    """All rows that ``function(texts, chunk)`` yields for the chunks of a table with a ``text``."""

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
        for batch in batches:
            for part in iter_text_chunk_slices(batch["text"]):
                yield from function(Texts.of(batch["text"][part]), batch[part])

    return map_partitions(rows, results, schema, function.__name__)


def flat_map_groups(
    rows: DataFrame,
    key: str,
    function: Callable[[pa.RecordBatch], ColumnData],
    schema: str,
    chunk_rows: int,
) -> DataFrame:
    """Apply ``function`` to chunks of whole groups of ``rows``, which are partitioned by ``key``.

    Small groups share a call. A chunk exceeds ``chunk_rows`` by less than one group, whose size
    the caller must have bounded.
    """

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnData]:
        return map(function, _iter_group_batches(batches, key, chunk_rows))

    return map_partitions(
        rows.sortWithinPartitions(key), results, schema, function.__name__
    )


def map_partitions(
    rows: DataFrame,
    results: Callable[[Iterator[pa.RecordBatch]], Iterator[ColumnData]],
    schema: str,
    name: str | None = None,
) -> DataFrame:
    """All rows that ``results`` yields for the batches of each partition. Plans show ``name``."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, arrow_schema) for columns in results(batches)
        )
        _release_memory()

    apply.__name__ = name or results.__name__
    return rows.mapInArrow(apply, fields)


def _iter_group_batches(
    batches: Iterator[pa.RecordBatch], key: str, chunk_rows: int
) -> Iterator[pa.RecordBatch]:
    held, n_held, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        while len(keys) and n_held + len(keys) > chunk_rows:
            closing_key = (
                keys[chunk_rows - n_held - 1] if n_held < chunk_rows else last_key
            )
            cut = np.searchsorted(keys, closing_key, "right")
            if cut == len(keys):
                break
            yield pa.concat_batches([*held, batch[:cut]])
            held = []
            n_held = 0
            batch = batch[cut:]
            keys = keys[cut:]
        if len(keys):
            held = [*held, batch]
            n_held = n_held + len(keys)
            last_key = keys[-1]
    if held:
        yield pa.concat_batches(held)
