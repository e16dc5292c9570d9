"""Sequential pattern mining: find ordered item sequences shared by many users.

Every history that supports a sequence contains its least frequent item, called the root. Each
history therefore emits, for each of its items, a list of its more frequent items. The lists are
partitioned by root and sequences are counted within each partition. Only counts are emitted, which
avoids shuffling a row per user and sequence.

The users of a hot root are hashed into blocks. Each block has only partial support counts, so hot
roots need one pass per sequence length, extending the frequent sequences of the previous pass.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    ceil,
    col,
    collect_list,
    dense_rank,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from lodesift.functions.itemsets import frequency_ordered_id
from lodesift.functions.vectors import from_matrix
from lodesift.operators.activity import BASKET_THRESHOLDS, Activity, filter_by_activity
from lodesift.operators.itemsets import MAX_SIZE, MIN_SUPPORT, frequent_items
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import explode_salts, skew_join, get_tile_size
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.ranking import with_global_row_number
from lodesift.scale.scratch import is_empty, materialize, materialize_with_count

_TILES_PER_BLOCK = 16
_EXTENSIONS_AT_ONCE = 1 << 19


def build_user_histories(
    ratings: DataFrame, activity: Activity = BASKET_THRESHOLDS
) -> DataFrame:
    """Return the earliest ``ts`` per active user and ``item_id``, with users as ``basket_id``."""
    events = ratings.select("user_id", "item_id", "ts").dropna()
    first_events = materialize(
        events.groupBy("user_id", "item_id").agg(F.min("ts").alias("ts"))
    )
    return materialize(
        filter_by_activity(first_events, activity).withColumnRenamed(
            "user_id", "basket_id"
        )
    )


class _ProjectedDatabase(NamedTuple):
    """The occurrences of ``sequences`` in user histories, with their candidate extensions.

    For each occurrence, ``which`` indexes ``sequences`` and ``steps`` holds its time ranks in the
    history. Its candidate extensions are the ``start:end`` slice of ``items`` and ``item_steps``.
    """

    sequences: np.ndarray
    which: np.ndarray
    steps: np.ndarray
    is_known: np.ndarray
    start: np.ndarray
    end: np.ndarray
    items: np.ndarray
    item_steps: np.ndarray


def _build_root_projections(batch: pa.RecordBatch) -> _ProjectedDatabase:
    """Build one occurrence per root and history, merging the split lists of long histories."""
    roots, root_idx = np.unique(batch["item_no"].to_numpy(), return_inverse=True)
    is_known = batch["basket_id"].is_null().to_numpy(zero_copy_only=False)
    basket_idx = batch["basket_id"].dictionary_encode().indices.fill_null(0).to_numpy()
    history_idx = np.where(is_known, len(batch) + np.arange(len(batch)), basket_idx)
    _, first_idx, occurrence_idx = np.unique(
        root_idx << 32 | history_idx, return_index=True, return_inverse=True
    )
    parent_idx = np.repeat(
        occurrence_idx, batch["later_item_no"].value_lengths().to_numpy()
    )
    items, steps = (
        batch[name].flatten().to_numpy() for name in ("later_item_no", "later_step")
    )
    order = np.lexsort((items, parent_idx))
    sizes = np.bincount(parent_idx)
    occurrence_fields = (
        root_idx[first_idx],
        batch["step"].to_numpy()[first_idx, None],
        is_known[first_idx],
    )
    end = np.cumsum(sizes)
    return _ProjectedDatabase(
        roots[:, None], *occurrence_fields, end - sizes, end, items[order], steps[order]
    )


def _extend_sequences(
    projected: _ProjectedDatabase, min_support: float, max_size: int
) -> Iterator[tuple]:
    """Yield extended sequences and counts, recursing on those known or meeting ``min_support``."""
    size = projected.steps.shape[1] + 1
    n_candidates = projected.end - projected.start
    chunk_ids = (
        np.cumsum(np.bincount(projected.which, n_candidates))[projected.which]
        // _EXTENSIONS_AT_ONCE
    )
    for chunk_id in np.unique(chunk_ids[n_candidates > 0]):
        chunk_rows = np.flatnonzero(chunk_ids == chunk_id)
        row_idx = np.repeat(chunk_rows, n_candidates[chunk_rows])
        item_idx = (
            projected.start[row_idx]
            + np.arange(len(row_idx))
            - np.searchsorted(row_idx, row_idx)
        )
        has_distinct_step = (
            projected.steps[row_idx] != projected.item_steps[item_idx, None]
        ).all(axis=1)
        row_idx = row_idx[has_distinct_step]
        item_idx = item_idx[has_distinct_step]
        item = projected.items[item_idx]
        step = projected.item_steps[item_idx]
        steps = np.column_stack([projected.steps[row_idx], step])
        insertion_key = projected.which[row_idx] * size + (steps < step[:, None]).sum(
            axis=1
        )
        _, first_idx, sequence_idx, counts = np.unique_all(
            insertion_key << 32 | np.unique_inverse(item).inverse_indices
        )
        n_known = np.bincount(
            sequence_idx[projected.is_known[row_idx]], minlength=len(counts)
        )
        unsorted_items = np.column_stack(
            [projected.sequences[projected.which[row_idx[first_idx]]], item[first_idx]]
        )
        sequences = np.take_along_axis(
            unsorted_items, steps[first_idx].argsort(axis=1), axis=1
        )
        yield sequences, counts - n_known
        is_frequent = ((counts >= min_support) | (n_known > 0))[sequence_idx]
        if size != max_size and is_frequent.any():
            row_idx = row_idx[is_frequent]
            occurrence_fields = (
                sequence_idx[is_frequent],
                np.sort(steps[is_frequent], axis=1),
                projected.is_known[row_idx],
            )
            candidate_bounds = np.arange(1, len(row_idx) + 1), np.searchsorted(
                row_idx, row_idx, side="right"
            )
            extended = _ProjectedDatabase(
                sequences,
                *occurrence_fields,
                *candidate_bounds,
                item[is_frequent],
                step[is_frequent],
            )
            yield from _extend_sequences(extended, min_support, max_size)


def _align_batches_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no (root, block) group spans two batches."""
    pending = []
    for batch in batches:
        root = batch["item_no"].to_numpy()
        block = batch["block"].to_numpy()
        if last_group_start := int(
            np.argmax((root == root[-1]) & (block == block[-1]))
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _count_sequences(
    item_lists: DataFrame, max_size: int, min_support: int | None = None
) -> DataFrame:
    """Return the sequences ``item_nos`` with count ``n`` >= ``min_support`` for one-block roots.

    Without ``min_support``, return per-block partial counts of the sequences of exactly
    ``max_size`` that extend known frequent sequences. A known sequence is encoded as a list with a
    null ``basket_id``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_blocks(batches):
            for sequences, counts in _extend_sequences(
                _build_root_projections(batch), min_support or np.inf, max_size
            ):
                mask = counts >= (min_support or 1)
                if mask.any() and (min_support or sequences.shape[1] == max_size):
                    yield pa.record_batch(
                        {"item_nos": from_matrix(sequences[mask]), "n": counts[mask]}
                    )

    partitioned_df = repartition_by_keys(
        item_lists, "item_no", "block"
    ).sortWithinPartitions("item_no", "block")
    return partitioned_df.mapInArrow(count_partition, "item_nos array<long>, n long")


def _build_history_lists(
    histories: GroupedRows, longest_histories: DataFrame | None
) -> DataFrame:
    """List the more frequent items for each item of a history, with timestamps ranked as ``step``.

    There are too few ``longest_histories`` to make a pair frequent on their own, so they emit only
    the pairs that also occur in one of the other histories.
    """
    step = dense_rank().over(Window.partitionBy("basket_id").orderBy("ts"))
    ranked = histories.with_rows(
        repartition_by_keys(histories.rows, "basket_id").withColumn("step", step)
    )
    root_cols = ["item_no", "blocks", "basket_id", "step"]
    item_lists = ranked.with_later(["item_no", "step"]).select(
        *root_cols, "later_item_no", "later_step"
    )
    if longest_histories is not None:
        steps = with_global_row_number(
            longest_histories.select("ts").distinct(), ["ts"], "step"
        )
        ranked_longest = materialize(
            skew_join(
                longest_histories, steps.selectExpr("ts", "int(step) AS step"), "ts"
            )
        )
        shared_items = skew_join(
            histories.rows,
            ranked_longest.select("item_no").distinct(),
            "item_no",
            "semi",
        )
        candidate_pairs = (
            histories.with_rows(shared_items)
            .pairs()
            .select("item_no_a", "item_no_b")
            .distinct()
        )
        roots = skew_join(
            candidate_pairs.toDF("item_no", "other_no"),
            ranked_longest.select(*root_cols),
            "item_no",
        )
        other_items = ranked_longest.selectExpr(
            "basket_id", "item_no AS other_no", "step AS other_step"
        )
        matched_pairs = skew_join(roots, other_items, ["basket_id", "other_no"])
        item_lists = item_lists.union(
            matched_pairs.select(*root_cols, array("other_no"), array("other_step"))
        )
    block = pmod(xxhash64("basket_id"), "blocks")
    return (
        item_lists.filter("size(later_item_no) > 0")
        .withColumn("block", block)
        .drop("blocks")
    )


def _encode_known_sequences(
    known_sequences: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Encode each sequence as an item list, replicated to every block of its root."""
    with_root_df = skew_join(
        known_sequences.withColumn("item_no", array_min("item_nos")), catalog, "item_no"
    )
    return with_root_df.withColumn("block", explode_salts(col("blocks"))).selectExpr(
        "item_no",
        "block",
        "int(array_position(item_nos, item_no)) AS step",
        "array_remove(item_nos, item_no) AS later_item_no",
        "array_remove(sequence(1, size(item_nos)), int(array_position(item_nos, item_no)))"
        " AS later_step",
    )


def _mine_sequences(
    histories: GroupedRows, catalog: DataFrame, min_support: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of the sequences ``item_nos`` with support ``n`` >= ``min_support``."""
    regular_histories, longest_histories, _ = histories.set_aside(min_support - 1)
    min_hot_item_no = catalog.filter("blocks > 1").agg(F.min("item_no")).first()[0]
    is_hot = (
        lit(False) if min_hot_item_no is None else col("item_no") >= min_hot_item_no
    )
    yield _count_sequences(
        _build_history_lists(regular_histories, longest_histories).filter(~is_hot),
        max_size,
        min_support,
    )
    if min_hot_item_no is None:
        return
    longest_histories = (
        None if longest_histories is None else longest_histories.filter(is_hot)
    )
    hot_lists = materialize(
        _build_history_lists(
            regular_histories.with_rows(regular_histories.rows.filter(is_hot)),
            longest_histories,
        )
    )
    size, input_lists = 2, hot_lists
    while True:
        totals = (
            _count_sequences(input_lists, size)
            .groupBy("item_nos")
            .agg(F.sum("n").alias("n"))
        )
        known_sequences = materialize_with_count(totals.filter(col("n") >= min_support))
        yield known_sequences
        if size == max_size or is_empty(known_sequences):
            return
        input_lists = hot_lists.unionByName(
            _encode_known_sequences(known_sequences, catalog), allowMissingColumns=True
        )
        size += 1


def _decode_sequences(counts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Map item numbers back to ids, returning each sequence's length, items and support."""
    exploded_df = counts.select("*", posexplode("item_nos").alias("place", "item_no"))
    items = sort_array(collect_list(struct("place", "item_id")))["item_id"].alias(
        "items"
    )
    decoded_df = (
        skew_join(exploded_df, catalog, "item_no").groupBy(*counts.columns).agg(items)
    )
    return decoded_df.select(F.size("items"), "items", "n")


def frequent_sequences(
    histories: DataFrame, min_support: int = MIN_SUPPORT, max_size: int = MAX_SIZE
) -> DataFrame:
    """Find the sequences of 2 to ``max_size`` ``items`` in at least ``min_support`` histories.

    A history supports a sequence if it contains all its items at strictly increasing timestamps,
    with gaps allowed. ``confidence`` is the ``support`` divided by that of the sequence's prefix
    (all but the last item).
    """
    if min_support < 1:
        raise ValueError("min_support must be at least 1")
    histories = materialize(histories)
    n_blocks = ceil(
        col("support") / (_TILES_PER_BLOCK * get_tile_size(histories.sparkSession))
    )
    catalog_cols = {"item_no": frequency_ordered_id("support"), "blocks": n_blocks}
    catalog = materialize(
        frequent_items(histories, min_support).withColumns(catalog_cols)
    )
    sequences = catalog.selectExpr("1 AS k", "array(item_id) AS items", "support")
    if max_size is None or max_size > 1:
        events = skew_join(histories, catalog, "item_id").select(
            "basket_id", "ts", *catalog_cols
        )
        grouped_histories = GroupedRows.of(
            materialize(events), ["basket_id"], "item_no"
        )
        counts = reduce(
            DataFrame.union,
            _mine_sequences(grouped_histories, catalog, min_support, max_size),
        )
        sequences = materialize(sequences.union(_decode_sequences(counts, catalog)))
    with_prefix_df = sequences.filter("k > 1").withColumn(
        "start", F.slice("items", 1, col("k") - 1)
    )
    prefixes = sequences.selectExpr("items AS start", "support AS start_support")
    return skew_join(with_prefix_df, prefixes, "start").selectExpr(
        "k", "items", "support", "support / start_support AS confidence"
    )
