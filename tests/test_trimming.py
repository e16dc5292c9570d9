"""Tests for trimming baskets without enumerating their candidate itemsets."""

from lodesift.operators import candidates, itemsets
from tests.helpers import (
    LARGE_INPUT_CONF,
    make_baskets_df,
    rows,
    settings,
    shuffles,
    table,
)


def test_skips_candidate_enumeration_for_baskets_with_frequent_itemset(spark):
    # Only the last basket contains the candidate {x, y, z}. It is kept, but its items are removed.
    baskets_df = make_baskets_df(
        spark, ["abcdefghijklmnop"] * 200 + ["xy", "xz", "yz"] * 9 + ["xyz"]
    )
    _, pairs, triples = itemsets.iter_levels(
        itemsets.build_first_level(baskets_df), 3, all_bitmaps=True
    )
    with settings(spark, LARGE_INPUT_CONF), shuffles(spark) as shuffle_metrics:
        trimmed_rows = rows(candidates.trim_baskets(baskets_df, pairs, triples))
    assert trimmed_rows == [*rows(baskets_df.filter("basket_id < 200")), (227, None)]
    assert shuffle_metrics.rows < 200 * triples.sets.count() / 3


def test_trims_same_basket_id_independently_per_scope(spark):
    baskets_by_shop = {"north": ["abc", "abc", "ab"], "south": ["ab", "abc", "abc"]}
    item_rows = [
        (shop, n, item)
        for shop in baskets_by_shop
        for n, basket in enumerate(baskets_by_shop[shop])
        for item in basket
    ]
    baskets_df = table(spark, "shop string, basket_id long, item_id string", item_rows)
    _, pairs, triples = itemsets.iter_levels(
        itemsets.build_first_level(baskets_df, 2, ["shop"]), 3
    )
    trimmed_rows = rows(candidates.trim_baskets(baskets_df, pairs, triples))
    assert trimmed_rows == [
        row for row in item_rows if baskets_by_shop[row[0]][row[1]] == "abc"
    ]
