"""Find highly similar item pairs across a whole catalogue without shuffling a row per pair.

Nearly all pairs that share a user have low similarity, and the exact model spends most of its time
shuffling them for aggregation. Here, each user's other ratings are sent as compact lists to the
less frequent item of each pair. That item's pairs are aggregated in one task, and only those that
meet the similarity threshold are emitted.

For popular items, users are sampled by their contribution to the item's norm (Daliri et al. 2024).
This avoids hot keys and stops the number of pairs from growing once the sample size is reached.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from lodesift.functions.numeric import uniform_hash
from lodesift.operators.neighbors import MIN_COMMON_USERS
from lodesift.operators.ratings import RatingMatrix
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import join_pair_details, skew_join
from lodesift.scale.partitions import repartition_by_keys

SAMPLE_SIZE = 4096

# Ratings are divided by their item's norm and shuffled as integer multiples of this step.
_QUANTIZATION_STEP = 2.0**-30
_PAIRS_SCHEMA = "item_a long, item_b long, n_common long, sim double"


def _items(matrix: RatingMatrix, sample_size: int) -> DataFrame:
    """Return the items with a nonzero norm, adding a sort key ``item`` that puts rarer ones first.

    Sampled items are ordered by a hash of their id, so every run samples the same side of a pair.
    """
    id_hash = shiftrightunsigned(xxhash64("item_id"), 1)
    sort_key = when(col("n_ratings") > sample_size, id_hash).otherwise(
        col("item_no") + -(2**63)
    )
    return matrix.items.where("norm > 0").withColumn("item", sort_key)


def sample_rating_lists(
    matrix: RatingMatrix, sample_size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Build the ``later_item`` and ``later_part`` arrays for each ``item`` and sampled user.

    The arrays hold the user's items that sort after ``item`` and their quantized, normalized
    ratings. ``weight`` is the item's own normalized rating divided by the sampling probability.
    If the user with the most items exceeds the tile size, no lists are built for that user. Their
    normalized ratings are attached to the other lists as ``lift`` instead.
    """
    users = GroupedRows.of(
        matrix.cells.select("user_id", "item_no", "centred"), ["user_id"], "item"
    )
    users, top_user_ratings, _ = users.set_aside(MIN_COMMON_USERS - 1)
    items = _items(matrix, sample_size).select("item_no", "item", "norm", "n_ratings")
    normalized = try_divide("centred", "norm")
    list_cols = ["item", "part"]
    if top_user_ratings is not None:
        lift = coalesce(normalized, lit(np.nan)).alias("lift")
        items = items.join(top_user_ratings, "item_no", "left").select(
            *items.columns, lift
        )
        list_cols.append("lift")
    sample_prob = least(
        lit(1.0), sample_size * greatest(normalized * normalized, 1 / col("n_ratings"))
    )
    cells = skew_join(users.rows, items, "item_no").withColumns(
        {
            "part": rint(normalized / _QUANTIZATION_STEP).cast("int"),
            "weight": when(
                uniform_hash("user_id", seed=seed) < sample_prob,
                normalized / sample_prob,
            ),
        }
    )
    rating_lists = users.with_rows(
        cells.select("user_id", "weight", *list_cols)
    ).with_later(list_cols)
    return rating_lists.where("weight IS NOT NULL AND size(later_item) > 0").drop(
        "user_id", "part"
    )


def _aggregate_similarities(batch: pa.RecordBatch, min_sim: float) -> pa.RecordBatch:
    """Return the pairs that meet ``min_sim``. The batch must hold all lists for its items."""
    row_idx = np.repeat(
        np.arange(len(batch)), batch["later_item"].value_lengths().to_numpy()
    )
    left_codes, left_items = pd.factorize(batch["item"].to_numpy())
    right_codes, right_items = pd.factorize(batch["later_item"].flatten().to_numpy())
    pair_codes, pair_keys = pd.factorize(left_codes[row_idx] << 32 | right_codes)
    # Round to integers so the result does not depend on summation order.
    terms = np.rint(
        batch["weight"].to_numpy()[row_idx] * batch["later_part"].flatten().to_numpy()
    )
    sim = np.bincount(pair_codes, terms) * _QUANTIZATION_STEP
    n_common = np.bincount(pair_codes)
    if "lift" in batch.column_names:
        lift = np.empty(len(pair_keys))
        lift[pair_codes] = (
            batch["lift"].to_numpy()[row_idx] * batch["later_lift"].flatten().to_numpy()
        )
        sim = sim + np.nan_to_num(lift)
        n_common = n_common + np.isfinite(lift)
    is_similar = (n_common >= MIN_COMMON_USERS) & (
        sim + n_common * _QUANTIZATION_STEP >= min_sim
    )
    pair_cols = {
        "item_a": left_items[pair_keys[is_similar] >> 32],
        "item_b": right_items[pair_keys[is_similar] & 0xFFFFFFFF],
    }
    return pa.record_batch(
        pair_cols | {"n_common": n_common[is_similar], "sim": sim[is_similar]}
    )


def find_similar_pairs(
    matrix: RatingMatrix,
    min_sim: float = 0.3,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Find nearly all pairs ``item_a`` < ``item_b`` whose ``sim`` is at least ``min_sim``.

    ``sim`` is exact if either item has at most ``sample_size`` users, and otherwise has a variance
    of at most 1 / ``sample_size``. ``n_common`` counts the shared users it was computed from.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            items = batch["item"].to_numpy()
            if last_group_start := np.searchsorted(items, items[-1]):
                yield _aggregate_similarities(
                    pa.concat_batches([*pending, batch[:last_group_start]]), min_sim
                )
                pending = []
            pending.append(batch[last_group_start:])
        if pending:
            yield _aggregate_similarities(pa.concat_batches(pending), min_sim)

    rating_lists = repartition_by_keys(
        sample_rating_lists(matrix, sample_size, seed), "item"
    ).sortWithinPartitions("item")
    id_lookup = _items(matrix, sample_size).select("item", "item_id")
    pairs = join_pair_details(
        rating_lists.mapInArrow(aggregate_partition, _PAIRS_SCHEMA), id_lookup, "item"
    )
    min_id, max_id = (func("item_id_a", "item_id_b") for func in (least, greatest))
    return pairs.select(
        min_id.alias("item_a"), max_id.alias("item_b"), "n_common", "sim"
    )
