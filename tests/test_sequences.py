"""Test frequent sequence counts and shuffle volume with long histories and popular items."""

import random
from collections import Counter
from itertools import combinations

from lodesift.operators.sequences import frequent_sequences
from lodesift.scale.joins import TILE_SIZE_CONF_KEY
from tests import brute_force
from tests.helpers import collect_as_dict, settings, shuffles, table


def test_avoids_shuffling_one_row_per_user_and_sequence(spark):
    histories_df = spark.range(3000).selectExpr(
        "id div 10 basket_id", "id % 10 item_id", "id ts"
    )
    with shuffles(spark) as shuffle_metrics:
        actual = collect_as_dict(frequent_sequences(histories_df), "items", "support")
    assert actual == {
        items: 300 for k in (2, 3, 4) for items in combinations(range(10), k)
    }
    assert shuffle_metrics.rows < sum(actual.values()) / 5


def test_support_is_exact_for_long_histories_and_popular_items(spark):
    rng = random.Random(1)
    baskets = brute_force.random_baskets(seed=4, n_baskets=150)
    first_seen_by_basket = [
        {item: rng.randrange(7) for item in sorted(basket)} for basket in baskets
    ]
    supports = Counter(
        sequence
        for first_seen in first_seen_by_basket
        for size in (2, 3, 4)
        for sequence in combinations(sorted(first_seen, key=first_seen.get), size)
        if len({first_seen[item] for item in sequence}) == size
    )
    records = [
        (n, *event)
        for n, first_seen in enumerate(first_seen_by_basket)
        for event in first_seen.items()
    ]
    histories_df = table(spark, "basket_id long, item_id string, ts long", records)
    small_batch_conf = {
        TILE_SIZE_CONF_KEY: "2",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, small_batch_conf):
        actual = collect_as_dict(
            frequent_sequences(histories_df, min_support=3), "items", "support"
        )
    assert actual == {sequence: n for sequence, n in supports.items() if n >= 3}
