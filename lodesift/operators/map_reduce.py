"""Run a user-defined Python mapper and reducer over a DataFrame.

Prefer built-in aggregates where possible. Use this for logic that must iterate over a key's values.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice, repeat
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import materialize

_ROWS_PER_BATCH = 10_000


class GroupedValues:
    """A single-pass stream of one key's values, in ascending order."""

    def __init__(self, value_counts: Iterator[tuple[Any, int]]):
        self._counted = value_counts

    def __iter__(self) -> Iterator[Any]:
        return chain.from_iterable(
            repeat(value, count) for value, count in self._counted
        )

    def counted(self) -> Iterator[tuple[Any, int]]:
        """Return each distinct value with its count, which is much faster for a hot key."""
        return self._counted


Mapper = Callable[[dict[str, Any]], Iterable[tuple[Any, Any]]]
Reducer = Callable[[Any, GroupedValues], Any]


def map_reduce(
    records: DataFrame,
    mapper: Mapper,
    reducer: Reducer,
    *,
    key_schema: str,
    value_schema: str,
    result_schema: str,
    combiner: Reducer | None = None,
) -> DataFrame:
    """Return the key columns and the reducer's result for every key that the mapper emits.

    ``mapper(record)`` takes a row as a dict and yields any number of ``(key, value)`` pairs.
    ``reducer(key, values)`` returns one result. Schemas are DDL such as ``"a long, b string"``;
    single-field keys, values and results are passed as scalars, and multi-field ones as tuples.

    Duplicate pairs are pre-aggregated into counts before the shuffle by key, and each key's
    :class:`GroupedValues` are streamed from a sort that can spill, so no key has to fit in memory.
    If the reduction supports partial aggregation, ``combiner(key, values)`` first reduces each map
    task's values to one per key.

    The result is materialized eagerly, so an error in a user function fails this call.
    """
    key_type, value_type, result_type = map(
        StructType.fromDDL, (key_schema, value_schema, result_schema)
    )
    key_cols = [f"key_{i}" for i in range(len(key_type))]
    pair_cols = key_cols + [f"value_{i}" for i in range(len(value_type))]

    def map_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Any, Any]]:
        return (
            pair
            for batch in batches
            for row in batch.to_pylist()
            for pair in mapper(row)
        )

    pairs = _map_partitions(records, map_records, key_type, value_type).toDF(*pair_cols)
    if combiner:
        locally_sorted = pairs.sortWithinPartitions(*pair_cols).withColumn(
            "count", lit(1)
        )
        pairs = _map_partitions(
            locally_sorted,
            _make_per_key_func(combiner, len(key_cols)),
            key_type,
            value_type,
        ).toDF(*pair_cols)
    shuffled = repartition_by_keys(
        pairs.groupBy(*pair_cols).count(), *key_cols
    ).sortWithinPartitions(*pair_cols)
    reduced = _map_partitions(
        shuffled, _make_per_key_func(reducer, len(key_cols)), key_type, result_type
    )
    return materialize(reduced.toDF(*key_type.names, *result_type.names))


_PartitionFunc = Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[Any, Any]]]


def _make_per_key_func(reducer: Reducer, n_key_cols: int) -> _PartitionFunc:
    """Build a partition function that applies ``reducer`` per key to sorted key/value/count rows."""

    def pack_columns(columns: list[list]) -> Iterable:
        return columns[0] if len(columns) == 1 else zip(*columns)

    def iter_rows(batch: pa.RecordBatch) -> Iterator[tuple[Any, Any, int]]:
        columns = [column.to_pylist() for column in batch.columns]
        return zip(
            pack_columns(columns[:n_key_cols]),
            pack_columns(columns[n_key_cols:-1]),
            columns[-1],
        )

    def reduce_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[Any, Any]]:
        # Compare keys by repr: Spark groups NaN keys together, but NaN != NaN in Python.
        for _, group in groupby(
            chain.from_iterable(map(iter_rows, batches)), lambda row: repr(row[0])
        ):
            first_row = next(group)
            value_counts = (
                (value, count) for _, value, count in chain([first_row], group)
            )
            yield first_row[0], reducer(first_row[0], GroupedValues(value_counts))

    return reduce_partition


def _map_partitions(
    df: DataFrame, func: _PartitionFunc, key_type: StructType, value_type: StructType
) -> DataFrame:
    """Apply ``func`` to each partition and flatten its ``(key, value)`` pairs into columns."""
    schema = StructType()
    for i, field in enumerate([*key_type, *value_type]):
        schema.add(f"field_{i}", field.dataType)
    arrow_schema = to_arrow_schema(schema)
    field_counts = len(key_type), len(value_type)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pairs = func(batches)
        while chunk := list(islice(pairs, _ROWS_PER_BATCH)):
            columns = []
            for elements, n_fields in zip(
                zip(*chunk, strict=True), field_counts, strict=True
            ):
                columns += [elements] if n_fields == 1 else zip(*elements, strict=True)
            yield pa.record_batch(list(map(list, columns)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)
