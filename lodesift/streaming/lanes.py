"""Hot key salting to mitigate skew in stateful streaming operators.

A stateful operator sends all of a batch's rows for a key to one task. A job that only keeps state
for keys within the tile size passes the other keys' rows through, which any task can do. Each input
task therefore measures key sizes in its own rows. A key that is oversized even within that task is
routed to the task's salt bucket (``lane``), except for one row that flags it as hot in its state.

A key is only salted if the stateful operator would also find it oversized, so a replayed batch has
the same effect regardless of how its input is split.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id, when

from lodesift.scale.joins import get_tile_size

STATEFUL_BUCKET = -1

_STRETCH_BYTES = 64 << 20


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's record batches into Arrow tables of bounded size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _STRETCH_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def assign_salt_buckets(
    rows: DataFrame, key: str, member_col: str, weight: Column | None = None
) -> DataFrame:
    """Add an ``is_hot`` flag and a salt column, ``lane``, to group by together with ``key``.

    A key is hot if its distinct ``member_col`` values, each counted as ``weight`` rows, exceed the
    tile size. All other rows go to ``STATEFUL_BUCKET``, as does one row per hot key in each chunk
    of a task's input. Keys must not be null, and each input split must replay in the same order, as
    it does for file and log sources.
    """
    tile_size = get_tile_size(rows.sparkSession)

    def flag_hot_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _iter_chunks(batches):
            by_member = chunk.group_by([key, member_col], use_threads=False)
            by_key = by_member.aggregate([("_bulk", "max")]).group_by(
                key, use_threads=False
            )
            hot_keys = by_key.aggregate([("_bulk_max", "sum")]).filter(
                pc.field("_bulk_max_sum") > tile_size
            )
            hot_index = (
                pc.index_in(chunk[key], hot_keys[key].combine_chunks())
                .fill_null(-1)
                .to_numpy()
            )
            is_salted = hot_index >= 0
            is_salted[np.unique(hot_index, return_index=True)[1]] = False
            flagged = chunk.drop_columns("_bulk").append_column(
                "is_hot", pa.array(hot_index >= 0)
            )
            yield from flagged.append_column(
                "_is_diverted", pa.array(is_salted)
            ).to_batches()

    weighted_df = rows.withColumn("_bulk", lit(1) if weight is None else weight)
    schema = f"{rows.schema.toNullable().toDDL()}, is_hot boolean, _is_diverted boolean"
    salt = when(col("_is_diverted"), spark_partition_id()).otherwise(STATEFUL_BUCKET)
    return (
        weighted_df.mapInArrow(flag_hot_keys, schema)
        .withColumn("lane", salt)
        .drop("_is_diverted")
    )
