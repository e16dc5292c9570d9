"""Test the approximate and model-based queries against brute force on small edge-case tables."""

from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, format_string, lit, when

from lodesift.queries import itemsets, matrices, neighbors, words
from lodesift.queries.common_sql import item_model_ctes, latest
from lodesift.queries.itemsets_sql import FREQUENT_ITEMSETS
from lodesift.queries.neighbors_sql import ITEM_SIMILARITY
from lodesift.queries.similarity_sql import COLLECTION_JACCARD
from tests import brute_force, small_tables
from tests.comparison import assert_matches_sql, connect_duckdb
from tests.helpers import collect_as_dict, rows, table

SHINGLE_SETS = {
    doc_id: brute_force.shingles(text)
    for doc_id, _, text, _ in small_tables.documents()
}
EXACT_JACCARD = brute_force.jaccard_pairs(SHINGLE_SETS, 0)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return small_tables.write(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="module")
def sql(folder) -> Callable[[str], pd.DataFrame]:
    return lambda statement: connect_duckdb(folder).execute(statement).df()


def assert_estimates_are_close(pairs_df):
    for pair, estimate in collect_as_dict(
        pairs_df, "doc_a", "doc_b", "estimate"
    ).items():
        assert estimate == pytest.approx(EXACT_JACCARD.get(pair), abs=0.2)


def test_heavy_words(spark, folder):
    exact_counts = Counter(
        word for *_, text in small_tables.crawl_lines() for word in text.lower().split()
    )
    assert collect_as_dict(words.heavy_words(spark, folder)) == {
        w: n for w, n in exact_counts.items() if n > 1
    }


def test_nearest_neighbors_of_mood_word_are_other_moods(spark, folder):
    actual = rows(words.context_word_neighbors(spark, folder), "word", "neighbor")
    moods = sorted(small_tables.MOODS)
    assert actual == [
        (word, other) for word in moods for other in moods if other != word
    ]


def test_word_at_min_count_has_neighbors_in_large_crawl(spark, tmp_path):
    common_mood = lit(list(small_tables.MOODS))[col("id") % len(small_tables.MOODS)]
    mood = (
        when(col("id") < 30, "wistful")
        .when(col("id") < 59, "rarer")
        .otherwise(common_mood)
    )
    lines_df = spark.range(330_000).select(
        format_string("I feel %s today", mood).alias("line_text")
    )
    lines_df.write.parquet(str(tmp_path / "crawl_lines.parquet"))
    actual = rows(
        words.context_word_neighbors(spark, str(tmp_path)), "word", "neighbor"
    )
    assert Counter(word for word, _ in actual) == dict.fromkeys(
        [*small_tables.MOODS, "wistful"], 5
    )
    assert {neighbor for _, neighbor in actual} <= {
        *small_tables.MOODS,
        "wistful",
        "rarer",
    }


def test_sampled_itemsets_are_exact_by_default(spark, folder):
    actual_df = itemsets.sampled_itemsets(spark, folder).withColumnRenamed(
        "estimate", "support"
    )
    assert_matches_sql(actual_df, FREQUENT_ITEMSETS, folder)


def test_operand_norms(spark, folder):
    assert collect_as_dict(matrices.operand_norms(spark, folder)) == pytest.approx(
        {(1, "m"): 5, (1, "n"): 0}
    )


def test_neighbor_weights_match_closed_form_ridge_solution(spark, folder, sql):
    cells_pdf = sql(f"WITH {item_model_ctes()} FROM cells")
    centred_pdf = cells_pdf.pivot(index="user_id", columns="item_id", values="centred")
    raters_pdf = centred_pdf.dropna(subset="000").fillna(0)
    neighbor_ids = list(sql(f"{ITEM_SIMILARITY} WHERE item_id <> target_id")["item_id"])
    x = raters_pdf[neighbor_ids].to_numpy()
    y = raters_pdf["000"].to_numpy()
    weights = np.linalg.solve(x.T @ x + 10 * np.eye(len(neighbor_ids)), x.T @ y)
    actual = collect_as_dict(
        neighbors.learned_neighbor_weights(spark, folder), "item_id", "weight"
    )
    assert actual == pytest.approx(dict(zip(neighbor_ids, weights)))
