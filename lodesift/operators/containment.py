"""Set containment joins between itemsets and baskets, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    get,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
)

from lodesift.functions.itemsets import to_itemset, frequency_ordered_id
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import materialize


def assign_itemset_ids(itemsets: DataFrame) -> DataFrame:
    """Deduplicate ``items``, assign each a unique ``set_no`` and materialize the result."""
    distinct_itemsets = itemsets.select("items").distinct()
    return materialize(
        distinct_itemsets.withColumn("set_no", monotonically_increasing_id())
    )


def find_containing_baskets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """Return each ``set_no`` and ``basket_id`` where the basket contains all the set's ``items``.

    An itemset is joined only to the baskets that contain its two rarest items, so itemsets that
    share a popular item do not each fan out to all of that item's baskets. Its remaining items are
    then looked up in the matched baskets.
    """
    baskets = materialize(baskets)
    members = itemsets.select(
        "set_no", F.size("items").alias("size"), explode("items").alias("item_id")
    )
    item_counts = (
        baskets.groupBy("item_id")
        .count()
        .join(members.select("item_id"), "item_id", "semi")
    )
    item_lookup = materialize(
        item_counts.select("item_id", frequency_ordered_id("count").alias("item_no"))
    )
    basket_items = materialize(
        skew_join(baskets, item_lookup, "item_id").select("basket_id", "item_no")
    )
    size = col("size")
    matchable_itemsets = materialize(
        skew_join(members, item_lookup, "item_id")
        .groupBy("set_no", size)
        .agg(sort_array(collect_list("item_no")).alias("item_nos"))
        .filter(F.size("item_nos") == size)
    )

    singletons = matchable_itemsets.filter(size == 1).select(
        "set_no", get("item_nos", 0).alias("item_no")
    )
    rarest_pairs = matchable_itemsets.filter(size > 1).select(
        "set_no",
        get("item_nos", 0).alias("item_no_a"),
        get("item_nos", 1).alias("item_no_b"),
        F.slice("item_nos", least(size, lit(3)), size).alias("rest"),
    )
    items_to_verify = (
        GroupedRows.of(basket_items, ["basket_id"], "item_no")
        .holders(rarest_pairs)
        .select(
            "set_no",
            "basket_id",
            F.size("rest").alias("asked"),
            explode("rest").alias("item_no"),
        )
    )
    verified = (
        items_to_verify.join(basket_items, ["item_no", "basket_id"], "semi")
        .groupBy("set_no", "basket_id", "asked")
        .count()
        .filter("count = asked")
    )
    output_cols = ["set_no", "basket_id"]
    return verified.select(*output_cols).union(
        skew_join(basket_items, singletons, "item_no").select(*output_cols)
    )


def clean_candidates(candidates: DataFrame, items_col: str = "item_ids") -> DataFrame:
    """Normalize the array column ``items_col`` to the itemset ``items`` and drop empty candidates."""
    other_cols = [name for name in candidates.columns if name != items_col]
    return candidates.select(*other_cols, to_itemset(items_col).alias("items")).filter(
        F.size("items") > 0
    )


def count_candidate_support(candidates: DataFrame, baskets: DataFrame) -> DataFrame:
    """Add ``support``, the number of baskets that contain all of a candidate's ``items``.

    Duplicate candidates are matched only once.
    """
    itemsets = assign_itemset_ids(candidates)
    counts = (
        find_containing_baskets(itemsets, baskets)
        .groupBy("set_no")
        .agg(count("*").alias("support"))
    )
    supports = (
        itemsets.join(counts, "set_no", "left").select("items", "support").fillna(0)
    )
    return skew_join(candidates, supports, "items")
