"""Streaming jobs over baskets that arrive either complete or one item at a time."""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    create_map,
    desc,
    explode,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState

from lodesift import filesystem
from lodesift.operators.containment import count_candidate_support
from lodesift.operators.itemsets import MIN_SUPPORT
from lodesift.operators.neighbors import count_item_cooccurrences
from lodesift.scale.groups import (
    MAX_BITMASK_GROUPS,
    GroupedRows,
    add_shared_group_counts,
)
from lodesift.scale.joins import skew_join, get_tile_size, tiled_join
from lodesift.scale.scratch import (
    is_empty,
    materialize,
    materialize_with_count,
    materialize_with,
)
from lodesift.sources.baskets import parse_basket_items
from lodesift.sources.batch_table import BatchTable
from lodesift.streaming.lanes import STATEFUL_BUCKET, assign_salt_buckets
from lodesift.streaming.sink import Maintained, start, open_managed_table

USER_SHARDS = 2048

_ITEM_PAIR_COLUMNS = ["item_a", "item_b"]
# Support counts are recomputed once this fraction of all items has arrived since the last recount.
_RECOUNT_FRACTION = 0.125


def track_candidate_support(
    lines: DataFrame, folder: str, candidates: DataFrame, interval: str | None = None
) -> Maintained:
    """Maintain ``supports``: the count of baskets containing all ``items`` per ``candidate_id``."""
    supports = open_managed_table(lines, folder, "supports", ["candidate_id"])

    def process_batch(batch_id: int, items: DataFrame) -> None:
        batch_supports = count_candidate_support(candidates, items).where("support > 0")
        supports.add(batch_id, batch_supports.select("candidate_id", "support"))

    return start(parse_basket_items(lines), folder, process_batch, supports, interval)


def track_frequent_pairs(
    ratings: DataFrame,
    folder: str,
    min_support: int = MIN_SUPPORT,
    interval: str | None = None,
    n_shards: int = USER_SHARDS,
) -> Maintained:
    """Maintain the :class:`FrequentPairs` table in ``folder`` as items are added to user baskets.

    Baskets are held in the state store across ``n_shards`` shards. A batch rewrites its users'
    shards, so use more shards for small batches or very many users, and fewer for large batches.
    """
    pairs = FrequentPairs(ratings.sparkSession, folder, min_support)
    new_items = _track_new_basket_items(
        ratings.select("user_id", "item_id").dropna(), n_shards
    )
    settings = {"min_support": min_support, "n_shards": n_shards}
    return start(new_items, folder, pairs.apply, pairs, interval, **settings)


def _track_new_basket_items(interactions: DataFrame, n_shards: int) -> DataFrame:
    """Emit a (``user_id``, ``item_id``) row for each item that is new to a regular-sized basket.

    A basket that exceeds the tile size is evicted from state and all its items are emitted with
    ``is_long`` set. Its later items pass through without deduplication, spread across multiple
    tasks when the volume is high.
    """
    (_, user_type), (_, item_type) = interactions.dtypes
    tile_size = get_tile_size(interactions.sparkSession)

    def add_items(baskets: dict, pdf: pd.DataFrame) -> Iterator[tuple]:
        columns = (pdf[name].tolist() for name in ("user_id", "item_id", "is_hot"))
        for user_id, item_id, is_hot in zip(*columns):
            basket = baskets.setdefault(user_id, set())
            if basket is None:
                yield user_id, item_id, True
            elif is_hot or (len(basket) >= tile_size and item_id not in basket):
                yield from ((user_id, item, True) for item in basket | {item_id})
                baskets[user_id] = None
            elif item_id not in basket:
                basket.add(item_id)
                yield user_id, item_id, False

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if key[1] != STATEFUL_BUCKET:
            yield from (
                pdf[["user_id", "item_id"]].assign(is_long=True) for pdf in pdfs
            )
            return
        users, item_lists = state.getOption or ((), ())
        baskets = {
            user: None if items is None else set(items)
            for user, items in zip(users, item_lists)
        }
        for pdf in pdfs:
            if new_rows := list(add_items(baskets, pdf)):
                yield pd.DataFrame(new_rows, columns=["user_id", "item_id", "is_long"])
        state.update(
            (list(baskets), [items and list(items) for items in baskets.values()])
        )

    output_schema = f"user_id {user_type}, item_id {item_type}, is_long boolean"
    state_schema = f"users array<{user_type}>, baskets array<array<{item_type}>>"
    shard = pmod(xxhash64("user_id"), lit(n_shards))
    salted_df = assign_salt_buckets(interactions, "user_id", "item_id").withColumn(
        "shard", shard
    )
    by_shard = salted_df.groupBy("shard", "lane")
    return by_shard.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", "NoTimeout"
    )


class FrequentPairs:
    """A table of item pairs (``item_a`` < ``item_b``) whose ``support`` meets the minimum.

    Like a batch table, it stores deltas and merges them on read. Most pairs stay infrequent, so
    regular-sized baskets are stored as items rather than pairs. A batch recomputes and stores the
    support counts whenever the uncounted items reach a fixed fraction of the total, for a constant
    amortized cost per item. Between recounts, reads count the pairs among updated baskets' items.

    Long baskets, which exceed the tile size, are stored separately and handled in one of two ways:

    * The first ones, fewer than the minimum support, are deferred. They cannot make a pair frequent
      on their own, so a batch only appends their items, and reads add their support to the pairs
      found in other baskets.
    * For any others, each batch generates the new pairs with a tiled join. Only a batch that adds
      to such a basket reads these baskets' items.
    """

    def __init__(
        self, spark: SparkSession, folder: str, min_support: int = MIN_SUPPORT
    ):
        def open_table(
            name: str, keys: Sequence[str] = (), additive: bool = False
        ) -> BatchTable:
            return BatchTable(
                spark, filesystem.join(folder, name), keys, additive, tidies=True
            )

        self._min_support = min_support
        self._items = open_table("ordinary_baskets")
        self._frequent = open_table("frequent_pairs", _ITEM_PAIR_COLUMNS)
        self._progress = open_table("progress", ["measure"])
        self._aside = open_table("users_set_aside")
        self._aside_items = open_table("baskets_set_aside", ["user_id", "item_id"])
        self._long_items = open_table("long_baskets")
        self._long_counts = open_table(
            "long_pair_gains", _ITEM_PAIR_COLUMNS, additive=True
        )

    def last_batch(self) -> int | None:
        """Return the ID of the latest committed batch, or None if there is none."""
        return self._progress.last_batch()

    def read(self) -> DataFrame:
        """Return the frequent pairs as of the latest committed batch."""
        progress = dict(self._progress.read().collect())
        batch_id = progress["batch"]
        stored_pairs = self._frequent.read()
        items = self._items.read().where(col("batch") <= batch_id)
        updates = []
        if progress["n_uncounted"]:
            uncounted = items.where(col("batch") > progress["counted_batch"])
            affected = _filter_by_keys(
                items, _filter_by_keys(items, uncounted, "user_id"), "item_id"
            )
            updates.append(self._count(affected))
        if self._aside_items.last_batch() is not None:
            updates.append(self._count_in_long_baskets(batch_id, items.drop("batch")))
        if not updates:
            return stored_pairs
        # Support never decreases and no input counts a user twice, so the maximum is exact.
        counts = reduce(DataFrame.union, updates, stored_pairs)
        return counts.groupBy(*_ITEM_PAIR_COLUMNS).agg(
            F.max("support").alias("support")
        )

    def apply(self, batch_id: int, df: DataFrame) -> None:
        """Store a batch of new basket items and recompute the support counts if they are due."""
        is_long = col("is_long")
        df, counts = materialize_with(
            df, long=count_if(is_long), ordinary=count_if(~is_long)
        )
        regular_items = df.where(~is_long).drop("is_long")
        self._items.write(
            batch_id, regular_items.withColumn("batch", lit(batch_id).cast("long"))
        )
        if counts["long"]:
            self._grow_long_baskets(
                batch_id, df.where(is_long).drop("is_long").distinct()
            )
        previous_progress = (
            [] if self.last_batch() is None else self._progress.read().collect()
        )
        progress = Counter(dict(previous_progress))
        progress.update(n_items=counts["ordinary"], n_uncounted=counts["ordinary"])
        progress["batch"] = batch_id
        if progress["n_uncounted"] >= _RECOUNT_FRACTION * progress["n_items"]:
            self._frequent.write(batch_id, self._count(self._items.read()))
            progress["counted_batch"], progress["n_uncounted"] = batch_id, 0
        metrics = create_map(*map(lit, chain(*progress.items()))).cast(
            "map<string, long>"
        )
        one_row = df.sparkSession.range(0, 1, numPartitions=1)
        self._progress.write(
            batch_id, one_row.select(explode(metrics).alias("measure", "value"))
        )

    def _count(self, items: DataFrame) -> DataFrame:
        baskets = items.selectExpr("user_id AS basket_id", "item_id")
        pairs = count_item_cooccurrences(baskets, self._min_support).where(
            "item_id < other_id"
        )
        return pairs.select("item_id", "other_id", "n_common").toDF(
            *_ITEM_PAIR_COLUMNS, "support"
        )

    def _count_in_long_baskets(self, batch_id: int, items: DataFrame) -> DataFrame:
        """Find frequent pairs among the long baskets' items, given regular baskets' ``items``."""
        deferred_items = self._aside_items.through(batch_id, items)
        long_items = deferred_items.union(self._long_items.through(batch_id, items))
        regular_items = _filter_by_keys(
            _filter_by_keys(items, long_items, "item_id"), long_items, "user_id", "anti"
        )
        regular_items = materialize(regular_items.toDF("user_id", "item"))
        counts = GroupedRows.of(regular_items, ["user_id"], "item").pair_counts(1)
        counts = counts.union(self._long_counts.through(batch_id, counts))
        totals = counts.groupBy(*_ITEM_PAIR_COLUMNS).agg(F.sum("n").alias("n"))
        n_deferred = self._aside.through(batch_id, items.select("user_id")).count()
        candidates = totals.where(col("n") >= self._min_support - n_deferred)
        deferred_df = deferred_items.toDF("user_id", "item")
        return self._frequent_of(
            add_shared_group_counts(candidates, deferred_df, ["user_id"], "item")
        )

    def _frequent_of(self, counts: DataFrame) -> DataFrame:
        return counts.where(col("n") >= self._min_support).withColumnRenamed(
            "n", "support"
        )

    def _grow_long_baskets(self, batch_id: int, incoming: DataFrame) -> None:
        deferred_users = broadcast(self._set_aside(batch_id, incoming))
        self._aside_items.write(
            batch_id, incoming.join(deferred_users, "user_id", "semi")
        )
        remaining = materialize_with_count(
            incoming.join(deferred_users, "user_id", "anti")
        )
        if not is_empty(remaining):
            existing = materialize(
                self._long_items.before(batch_id, remaining, matching=["user_id"])
            )
            new_items = self._long_items.write(
                batch_id, remaining.join(existing, remaining.columns, "anti")
            )
            deltas = (
                _generate_new_pairs(new_items, existing)
                .groupBy(*_ITEM_PAIR_COLUMNS)
                .agg(F.sum("n").alias("n"))
            )
            self._long_counts.write(batch_id, deltas)

    def _set_aside(self, batch_id: int, incoming: DataFrame) -> DataFrame:
        """Assign the free slots to the largest new long baskets and return all deferred users."""
        deferred_users = self._aside.before(batch_id, incoming.select("user_id"))
        free_slots = (
            min(self._min_support - 1, MAX_BITMASK_GROUPS) - deferred_users.count()
        )
        sizes = (
            incoming.groupBy("user_id")
            .count()
            .join(broadcast(deferred_users), "user_id", "anti")
        )
        largest = sizes.orderBy(desc("count"), "user_id").limit(free_slots)
        return deferred_users.union(
            self._aside.write(batch_id, largest.select("user_id"))
        )


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "semi"
) -> DataFrame:
    return skew_join(df, keys_df.select(key).distinct(), key, how)


def _generate_new_pairs(new_items: DataFrame, existing_items: DataFrame) -> DataFrame:
    """Return one row per user and item pair that includes at least one of the ``new_items``."""
    all_items = new_items.selectExpr(
        "user_id", "item_id AS other", "true AS is_fresh"
    ).union(existing_items.selectExpr("user_id", "item_id", "false"))
    pairs = tiled_join(new_items, all_items, ["user_id"]).where(
        "NOT is_fresh OR item_id < other"
    )
    return pairs.selectExpr(
        "least(item_id, other) AS item_a",
        "greatest(item_id, other) AS item_b",
        "1 AS n",
    )
