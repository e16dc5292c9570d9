"""Level-wise frequent itemset mining.

Baskets are distinct rows of ``basket_id`` and ``item_id``. Itemsets have a size ``k``, sorted
``items`` and a ``support``. The ``scope`` columns split the baskets into groups that are mined
independently in the same job.

Each frequent itemset has a numeric id, and each level has bitmaps of the baskets that contain its
itemsets. Two itemsets are siblings if they extend the same parent, and every itemset of the next
level is the union of exactly one sibling pair. A single intersection of the siblings' bitmaps
therefore yields both the supports and the bitmaps of the next level, without enumerating each
basket's item combinations. Rare itemsets get low ids and a union's parent is the sibling with the
lower id, so the most frequent items have very few candidate extensions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    col,
    count,
    explode,
    get,
    lit,
    rint,
    sequence,
    sort_array,
)

from lodesift.functions.itemsets import frequency_ordered_id
from lodesift.functions.numeric import uniform_hash
from lodesift.operators.basket_bitmaps import BasketBitmaps, assign_basket_block
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import join_pair_details, skew_join, get_tile_size
from lodesift.scale.scratch import (
    is_empty,
    materialize,
    materialize_with_count,
    scratch_scope,
)

MIN_SUPPORT = 10
MAX_SIZE = 4

_TILES_PER_BLOCK = 4

Materializer = Callable[[str, Callable[[], DataFrame]], DataFrame]
"""Takes a table name and a builder function, and returns the materialized table."""


def _materialize_to_scratch(_name: str, build: Callable[[], DataFrame]) -> DataFrame:
    return materialize_with_count(build())


@dataclass
class ItemsetLevel:
    """The frequent itemsets of size ``k``, each with an id ``set_no`` and a ``parent_no``."""

    k: int
    sets: DataFrame
    min_support: int
    scope: Sequence[str]
    store: Materializer
    find_bitmaps: Callable[[], BasketBitmaps]

    @cached_property
    def bitmaps(self) -> BasketBitmaps:
        """Bitmaps of the baskets that contain each itemset, computed lazily."""
        return self.find_bitmaps()

    def holdings(self, needless: DataFrame | None = None) -> GroupedRows:
        """Return one row per basket and itemset it contains, grouped by basket and parent itemset.

        Baskets listed in ``needless``, keyed by ``basket_id`` and scope, may be omitted.
        """
        items = self.bitmaps.items
        if self.k == 1:
            return items
        parent_ids = self.sets.select("set_no", "parent_no", *self.scope)
        basket_itemsets = skew_join(
            self.bitmaps.holders(needless), parent_ids, "set_no"
        )
        return items.narrowed(materialize(basket_itemsets))

    def itemsets(self) -> DataFrame:
        """Return the itemsets without their internal ids."""
        return self.sets.select(*self.scope, lit(self.k).alias("k"), "items", "support")


def frequent_items(
    baskets: DataFrame, min_support: int = MIN_SUPPORT, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each ``item_id`` found in at least ``min_support`` baskets, with its ``support``."""
    counts = baskets.groupBy(*scope, "item_id").agg(count("*").alias("support"))
    return counts.filter(col("support") >= min_support)


def build_first_level(
    baskets: DataFrame,
    min_support: int = MIN_SUPPORT,
    scope: Sequence[str] = (),
    store: Materializer = _materialize_to_scratch,
) -> ItemsetLevel:
    """Build the level of frequent 1-itemsets. ``baskets`` is scanned again for the next level."""
    if min_support < 1:
        raise ValueError("min_support must be at least 1")

    def build_itemsets() -> DataFrame:
        return frequent_items(baskets, min_support, scope).select(
            *scope,
            frequency_ordered_id("support").alias("set_no"),
            lit(-1).cast("long").alias("parent_no"),
            array("item_id").alias("items"),
            "support",
        )

    def build_bitmaps() -> BasketBitmaps:
        item_lookup = itemsets.withColumn("item_id", get("items", 0))
        group_keys = ["basket_id", "parent_no", *scope]
        block = assign_basket_block(
            col("support"), _TILES_PER_BLOCK * get_tile_size(itemsets.sparkSession)
        )
        basket_items = skew_join(baskets, item_lookup, ["item_id", *scope]).select(
            *group_keys, "set_no", block
        )
        items = GroupedRows.of(
            store("bitmaps-1", lambda: basket_items), group_keys, "set_no"
        )
        return BasketBitmaps.of_items(items, min_support)

    itemsets = store("size-1", build_itemsets)
    return ItemsetLevel(1, itemsets, min_support, scope, store, build_bitmaps)


def merge_sibling_itemsets(pairs: DataFrame, level: ItemsetLevel) -> DataFrame:
    """Add the scope columns and the union of the ``items`` of ``set_no_a`` and ``set_no_b``."""
    joined = join_pair_details(
        pairs, level.sets.select("set_no", "items", *level.scope), "set_no"
    )
    return joined.select(
        *pairs.columns,
        *[col(f"{name}_a").alias(name) for name in level.scope],
        sort_array(array_union("items_a", "items_b")).alias("items"),
    )


def build_next_level(
    level: ItemsetLevel,
    candidate_counts: DataFrame | None = None,
    is_last: bool = False,
) -> ItemsetLevel:
    """Build the level of frequent itemsets that are one item larger than those of ``level``.

    Pass ``candidate_counts`` to reuse precomputed supports of the merged sibling pairs. If
    ``is_last`` is set, the new level's bitmaps are only written if they are accessed later.
    """
    k, min_support = level.k + 1, level.min_support

    @cache
    def get_intersections() -> DataFrame:
        return level.store(f"bitmaps-{k}", lambda: level.bitmaps.intersect(min_support))

    def count_candidates() -> DataFrame:
        intersections = None if is_last else get_intersections()
        return merge_sibling_itemsets(
            level.bitmaps.supports(min_support, intersections), level
        )

    def build_itemsets() -> DataFrame:
        candidates = (
            count_candidates() if candidate_counts is None else candidate_counts
        )
        return candidates.filter(col("n") >= min_support).select(
            *level.scope,
            frequency_ordered_id("n").alias("set_no"),
            col("set_no_a").alias("parent_no"),
            col("set_no_b").alias("sibling_no"),
            "items",
            col("n").alias("support"),
        )

    def build_bitmaps() -> BasketBitmaps:
        return level.bitmaps.of_unions(itemsets, get_intersections())

    itemsets = level.store(f"size-{k}", build_itemsets)
    return ItemsetLevel(
        k, itemsets, min_support, level.scope, level.store, build_bitmaps
    )


def iter_levels(
    level: ItemsetLevel, max_size: int | None = MAX_SIZE, all_bitmaps: bool = False
) -> Iterator[ItemsetLevel]:
    """Yield ``level`` and each subsequent level, up to ``max_size`` or the first empty level.

    Set ``all_bitmaps`` to save a pass when the last level's bitmaps will be needed.
    """
    yield level
    while (max_size is None or level.k < max_size) and not is_empty(level.sets):
        level = build_next_level(
            level, is_last=level.k + 1 == max_size and not all_bitmaps
        )
        yield level


def union_levels(levels: Iterable[ItemsetLevel]) -> DataFrame:
    """Union the itemsets of all levels."""
    return reduce(DataFrame.union, [level.itemsets() for level in levels])


def frequent_itemsets(
    baskets: DataFrame,
    min_support: int = MIN_SUPPORT,
    max_size: int | None = MAX_SIZE,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Return all itemsets that meet ``min_support``, up to ``max_size`` (None for no limit)."""
    with scratch_scope() as retain:
        levels = list(
            iter_levels(
                build_first_level(materialize(baskets), min_support, scope), max_size
            )
        )
        for level in levels:
            retain(level.sets)
    return union_levels(levels)


def itemset_level_counts(
    itemsets: DataFrame, max_size: int = MAX_SIZE, scopes: DataFrame | None = None
) -> DataFrame:
    """Return the itemset count ``n`` per size ``k`` and row of ``scopes``, including zeros."""
    if scopes is None:
        scopes = itemsets.sparkSession.range(1).drop("id")
    keys = [*scopes.columns, "k"]
    sizes = scopes.withColumn("k", explode(sequence(lit(1), lit(max_size))))
    indicators = sizes.withColumn("n", lit(0)).union(itemsets.select(*keys, lit(1)))
    return indicators.groupBy(*keys).agg(F.sum("n").alias("n"))


def closed_itemsets(itemsets: DataFrame) -> DataFrame:
    """Filter the frequent itemsets of all sizes to those with no superset of equal support.

    ``is_maximal`` marks those with no frequent superset. Support is anti-monotone, so it is enough
    to check supersets with one more item.
    """
    supersets = (
        itemsets.select("items", "support", explode("items").alias("extra"))
        .groupBy(array_remove("items", col("extra")).alias("items"))
        .agg(F.max("support").alias("best_superset"))
    )
    superset_support = col("best_superset")
    closed = itemsets.join(supersets, "items", "left").filter(
        ~superset_support.eqNullSafe(col("support"))
    )
    return closed.select(
        "k", "items", "support", superset_support.isNull().alias("is_maximal")
    )


def diff_itemsets(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return itemsets whose ``old_support`` and ``new_support`` differ. Null means not frequent."""
    before = old.select("k", "items", col("support").alias("old_support"))
    after = new.select("k", "items", col("support").alias("new_support"))
    return before.join(after, ["k", "items"], "full").filter(
        "NOT old_support <=> new_support"
    )


def sampled_itemsets(
    baskets: DataFrame,
    min_support_ratio: float = 1 / 500,
    min_support: int = MIN_SUPPORT,
    max_size: int = MAX_SIZE,
    sample_rate: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the itemsets in ``min_support_ratio`` of the baskets, with a support ``estimate``.

    The threshold scales with the input, which keeps mining fast. To mine a sample, choose a
    ``sample_rate`` at which an itemset at the threshold still appears a hundred or more times. The
    threshold is then lowered by four standard deviations to make false negatives very unlikely
    (Toivonen 1996).
    """
    if not 0 < sample_rate <= 1:
        raise ValueError("the rate must be above 0 and at most 1")
    baskets = materialize(baskets)
    threshold = max(
        min_support, min_support_ratio * baskets.select("basket_id").distinct().count()
    )
    expected = sample_rate * threshold
    sample_threshold = max(
        1, math.ceil(expected - 4 * math.sqrt(expected * (1 - sample_rate)) - 1e-9)
    )
    sample = baskets.filter(uniform_hash("basket_id", seed=seed) < sample_rate)
    estimate = rint(col("support") / sample_rate).cast("long").alias("estimate")
    return frequent_itemsets(sample, sample_threshold, max_size).select(
        "k", "items", estimate
    )
