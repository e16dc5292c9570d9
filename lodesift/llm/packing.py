"""Sequence packing: combine document pieces into training sequences with minimal padding.

Only the histogram of piece lengths, with at most ``capacity`` entries, is collected to the driver.
The packing plan built from it covers the whole corpus, and each piece is assigned a slot by rank.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lodesift.llm.corpus import store
from lodesift.llm.packing_plan import plan_patterns
from lodesift.scale.ranking import with_global_row_number

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "n_pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def _slots(counts: dict[int, int], patterns: Counter) -> Iterator[tuple[int, ...]]:
    """Assign piece ranks to each run of equal lengths in each pattern, as ``_SLOT_COLUMNS``."""
    next_rank, rank = {}, 1
    for length in sorted(counts):
        next_rank[length], rank = rank, rank + counts[length]
    first_sequence = 0
    for pattern, n_sequences in patterns.items():
        offset = 0
        for length, run in groupby(pattern):
            per_sequence = len(list(run))
            yield length, next_rank[
                length
            ], per_sequence * n_sequences, per_sequence, first_sequence, offset
            next_rank[length] += per_sequence * n_sequences
            offset += per_sequence * length
        first_sequence += n_sequences


def pack_pieces(
    pieces: DataFrame, capacity: int, id_columns: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row of ``pieces`` a ``sequence_id`` and ``offset`` based on its ``length``.

    Sequences are numbered from 0, and their pieces are contiguous from offset 0. Pieces of equal
    length are ordered by a hash of ``id_columns``, so the result does not depend on partitioning.
    Duplicate rows and rows with null ids each get their own slot. All input columns are preserved,
    except that existing ``sequence_id`` and ``offset`` columns are replaced. Raises ``ValueError``
    if a length is not between 1 and ``capacity``.
    """
    length = col("length").cast("long")
    keyed_pieces = store(
        pieces.drop("sequence_id", "offset").select(
            monotonically_increasing_id().alias("serial"),
            when(length.between(1, capacity), length).alias("length"),
            xxhash64(*id_columns).alias("lot"),
            struct("*").alias("row"),
        )
    )
    counts = dict(keyed_pieces.groupBy("length").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces do not have a length from 1 to {capacity}"
        )
    slots = [
        dict(zip(_SLOT_COLUMNS, slot))
        for slot in _slots(counts, plan_patterns(counts, capacity))
    ]
    plan = pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SLOT_COLUMNS)
    )
    ranked = with_global_row_number(
        keyed_pieces.drop("row"), ["length", "lot", "serial"], "rank"
    )
    # Safe to broadcast: each planning step exhausts a length or a pattern, so the plan's size is
    # bounded by the capacity.
    assignments = (
        ranked.join(broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .withColumn("nth", col("rank") - col("first_rank"))
        .filter("nth >= 0 AND nth < n_pieces")
        .selectExpr(
            "serial",
            "first_sequence + nth DIV per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )
    return keyed_pieces.join(assignments, "serial").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = packed_pieces.groupBy("sequence_id").agg(parts)
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )
