"""Vertical bitmaps of the baskets that contain each frequent itemset (after Zaki 2000).

Intersecting the bitmaps of two itemsets gives the baskets that contain their union, and the bit
count is its support. A bitmap over all baskets would be very sparse, but every basket containing
an itemset also contains its rarest item, the root. Each item therefore assigns bit positions only
to its own baskets, and all itemsets with that root share those positions: an itemset whose root
is in 64 baskets takes one 64-bit word.

The baskets of a high-support root are hash-partitioned into blocks. One task intersects one block
of one sibling group, so it sees the full support when the root has a single block, as nearly all
do. It then prunes infrequent unions before they are shuffled or written.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    dense_rank,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import join_pair_details, skew_join
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import materialize

_SIBLING_KEY = ["set_no_a", "set_no_b"]
_BITMAP_WORD_KEY = ["root_no", "block", "word"]
_SINGLE_BLOCK_ID = -1


def assign_basket_block(support: Column, block_size: int) -> Column:
    """Return the ``block`` of a ``basket_id`` among the ``support`` baskets containing an item."""
    hash_bucket = pmod(xxhash64("basket_id"), ceil(support / block_size))
    return (
        when(support > block_size, hash_bucket)
        .otherwise(_SINGLE_BLOCK_ID)
        .cast("int")
        .alias("block")
    )


def _assign_bit_positions(basket_items: DataFrame) -> DataFrame:
    """Add each basket's ``word`` index and ``bits`` mask in the bitmap of the item ``set_no``."""
    position = (
        dense_rank().over(Window.partitionBy("set_no", "block").orderBy("basket_id"))
        - 1
    )
    indexed = repartition_by_keys(basket_items, "set_no", "block").withColumn(
        "seat", position
    )
    return indexed.selectExpr(
        "*", "shiftright(seat, 6) AS word", "shiftleft(1L, seat & 63) AS bits"
    )


@dataclass(frozen=True)
class _OversizedBaskets:
    """The largest baskets, stored in a separate bitmap word and too few to make an itemset frequent.

    They generate no candidate unions and are only checked for unions found in other baskets.
    """

    count: int
    basket_ids: DataFrame
    """A single row with the array of basket IDs, in bit order."""
    words: DataFrame
    """The ``bits`` of each ``set_no`` found in these baskets, with its sibling group keys."""

    @classmethod
    def of(cls, basket_items: DataFrame, count: int) -> _OversizedBaskets:
        ids = (
            basket_items.select("basket_id")
            .distinct()
            .agg(sort_array(collect_list("basket_id")))
        )
        ids = materialize(ids.toDF("ids"))
        indexed = basket_items.withColumn(
            "seat", array_position(ids.scalar(), col("basket_id"))
        )
        bits = expr("bit_or(shiftleft(1L, int(seat) - 1))").alias("bits")
        words = indexed.groupBy(*basket_items.drop("basket_id", "block").columns).agg(
            bits
        )
        return cls(count, ids, materialize(words))

    def _shared(self, unions: DataFrame) -> DataFrame:
        joined = join_pair_details(
            unions, self.words.select("set_no", "bits"), "set_no", "left"
        )
        return joined.select(
            *unions.columns, expr("zeroifnull(bits_a & bits_b)").alias("bits")
        )

    def added_to(self, counts: DataFrame) -> DataFrame:
        return self._shared(counts).selectExpr(
            *_SIBLING_KEY, "n + bit_count(bits) AS n"
        )

    def unions(self) -> DataFrame:
        group_keys = self.words.drop("set_no", "bits").columns
        return (
            GroupedRows.of(self.words, group_keys, "set_no")
            .pairs()
            .filter("bits_a & bits_b != 0")
        )

    def of_unions(self, unions: DataFrame) -> _OversizedBaskets:
        words = self._shared(unions).filter("bits != 0").select(*self.words.columns)
        return replace(self, words=materialize(words))

    def holders(self) -> DataFrame:
        with_ids = self.words.withColumn("ids", self.basket_ids.scalar())
        positions = with_ids.select(
            "set_no", "bits", posexplode("ids").alias("seat", "basket_id")
        )
        return positions.filter("bit_get(bits, seat) = 1").select("basket_id", "set_no")


@dataclass(frozen=True)
class BasketBitmaps:
    """Basket bitmaps for one itemset level. A union is keyed by its two siblings, lower ID first."""

    items: GroupedRows
    """Each ``basket_id`` with the ``set_no`` of each of its frequent items, and its ``block``."""
    seated: GroupedRows
    """Same as ``items``, excluding the oversized baskets in ``aside``."""
    aside: _OversizedBaskets | None
    families: GroupedRows | None = None
    """The ``bits`` of each itemset per root, block and word. None for single items."""

    @classmethod
    def of_items(cls, items: GroupedRows, min_support: int) -> BasketBitmaps:
        """Build the bitmaps of single items, where each item has all of its own bits set."""
        regular, oversized, n_oversized = items.set_aside(min_support - 1)
        return cls(
            items,
            regular,
            None if oversized is None else _OversizedBaskets.of(oversized, n_oversized),
        )

    def _pair_words(self) -> DataFrame:
        """Build pair bitmaps by setting each basket's bit for each item and every later item."""
        item_lists = self.seated.with_later(["set_no"])
        indexed = _assign_bit_positions(
            item_lists.select("basket_id", "set_no", "block", "later_set_no")
        )
        pairs = indexed.selectExpr(
            "set_no AS set_no_a", "explode(later_set_no) AS set_no_b", "*"
        )
        agg_exprs = bit_or("bits").alias("bits"), col("set_no_a").alias("root_no")
        return pairs.groupBy(*_SIBLING_KEY, "block", "word").agg(*agg_exprs)

    def _union_words(self) -> DataFrame:
        """Intersect each bitmap word of an itemset with the same word of its siblings."""
        sibling_lists = self.families.with_later(
            ["set_no", "bits"], by=["block"], within=["word"]
        )
        sibling_expr = "posexplode(later_set_no) AS (i, set_no_b)"
        pairs = sibling_lists.selectExpr("set_no AS set_no_a", sibling_expr, "*")
        return pairs.withColumn("bits", expr("bits & later_bits[i]")).filter(
            "bits != 0"
        )

    def intersect(self, min_support: int) -> DataFrame:
        """Return the bitmap words of sibling unions, except those known to miss ``min_support``."""
        if self.families is None:
            words = self._pair_words()
            partition_keys = ["block"]
        else:
            words = self._union_words()
            partition_keys = ["parent_no", "block", *self.families.tile_keys]
        block_support = F.sum(bit_count("bits")).over(
            Window.partitionBy(*_SIBLING_KEY, *partition_keys)
        )
        min_block_support = min_support - (self.aside.count if self.aside else 0)
        with_support = words.select(
            *_SIBLING_KEY, *_BITMAP_WORD_KEY, "bits", block_support.alias("n")
        )
        return with_support.filter(
            f"block != {_SINGLE_BLOCK_ID} OR n >= {min_block_support}"
        ).drop("n")

    def supports(
        self, min_support: int, intersections: DataFrame | None = None
    ) -> DataFrame:
        """Return the sibling unions that reach ``min_support``, with their support as ``n``.

        Pass a saved result of :meth:`intersect` as ``intersections`` to avoid recomputing it.
        """
        if intersections is None:
            if self.families is None:
                return self.items.pair_counts(min_support)
            intersections = self.intersect(min_support)
        partial_counts = intersections.select(
            *_SIBLING_KEY, bit_count("bits").alias("n")
        )
        if self.aside and self.aside.count >= min_support:
            partial_counts = partial_counts.union(
                self.aside.unions().select(*_SIBLING_KEY, lit(0))
            )
        counts = partial_counts.groupBy(*_SIBLING_KEY).agg(F.sum("n").alias("n"))
        counts = self.aside.added_to(counts) if self.aside else counts
        return counts.filter(col("n") >= min_support)

    def of_unions(self, itemsets: DataFrame, intersections: DataFrame) -> BasketBitmaps:
        """Build bitmaps for the next level's ``itemsets``, unions of ``parent_no`` and ``sibling_no``."""
        unions = itemsets.withColumns(
            {"set_no_a": col("parent_no"), "set_no_b": col("sibling_no")}
        )
        # A sibling group is never larger than its parent's group.
        if self.families is None:
            sibling_groups = GroupedRows.of(itemsets, ["parent_no"], "set_no")
        else:
            sibling_groups = self.families.narrowed(itemsets)
        words = skew_join(
            intersections,
            unions.select(*_SIBLING_KEY, "parent_no", "set_no"),
            _SIBLING_KEY,
        )
        oversized = self.aside.of_unions(unions) if self.aside else None
        return replace(
            self,
            aside=oversized,
            families=sibling_groups.with_rows(words.drop(*_SIBLING_KEY)),
        )

    def merged(self) -> BasketBitmaps:
        """OR together the bitmaps of unions with the same root, keeping one ``set_no`` per word."""
        agg_exprs = F.min("set_no").alias("set_no"), bit_or("bits").alias("bits")
        words = self.families.rows.groupBy(*_BITMAP_WORD_KEY).agg(*agg_exprs)
        return replace(self, families=self.families.with_rows(words))

    def holders(self, skippable_baskets: DataFrame | None = None) -> DataFrame:
        """Decode the bitmaps into one row of ``basket_id`` and ``set_no`` per set bit.

        Baskets in ``skippable_baskets`` may be omitted, but are not guaranteed to be.
        """
        if self.families is None:
            return self.items.rows.select("basket_id", "set_no")
        positions = _assign_bit_positions(self.seated.rows).withColumnRenamed(
            "set_no", "root_no"
        )
        if skippable_baskets is not None:
            positions = skew_join(
                positions, skippable_baskets, skippable_baskets.columns, "anti"
            )
        by_word = positions.groupBy(*_BITMAP_WORD_KEY).agg(
            collect_list(struct("basket_id", "bits"))
        )
        decoded = (
            skew_join(
                self.families.rows,
                by_word.toDF(*_BITMAP_WORD_KEY, "seats"),
                _BITMAP_WORD_KEY,
            )
            .withColumn("seat", explode("seats"))
            .filter("bits & seat.bits != 0")
            .select("seat.basket_id", "set_no")
        )
        return decoded.union(self.aside.holders()) if self.aside else decoded
