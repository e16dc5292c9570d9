"""Test the built-in queries on the sample tables against independent pure-Python implementations."""

import math
import re
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import datetime
from itertools import combinations, groupby, permutations
from statistics import fmean, median, multimode

import pyarrow.parquet as pq
import pytest

from lodesift.queries import itemsets, map_reduce, neighbors, ratings, words
from tests import brute_force
from tests.helpers import collect_as_dict, rows


def read_records(data_dir, table_name, columns):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=columns.split()
    )
    return [row for row in zip(*arrow_table.to_pydict().values()) if None not in row]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def rank_by_count(counts, limit):
    return enumerate(
        sorted(counts, key=lambda key: (-counts[key], key))[:limit], start=1
    )


def assert_rows(df, expected):
    assert rows(df) == [pytest.approx(row) for row in sorted(expected)] != []


def filter_by_activity(pairs, min_users, min_items):
    users_per_item = Counter(item for _, item in pairs)
    filtered_pairs = [
        (user, item) for user, item in pairs if users_per_item[item] >= min_users
    ]
    items_per_user = Counter(user for user, _ in filtered_pairs)
    return [
        (user, item)
        for user, item in filtered_pairs
        if items_per_user[user] >= min_items
    ]


@pytest.fixture(scope="module")
def crawl(data_dir):
    return sorted(read_records(data_dir, "crawl_lines", "file_path line_no line_text"))


@pytest.fixture(scope="module")
def pages(crawl):
    """Return each WARC record's header lines and the words that follow "i feel" in its body."""
    records = []
    for _, lines in groupby(crawl, key=lambda line: line[0]):
        section = None
        for *_, text in lines:
            if text == "WARC/1.0":
                records.append(([], []))
                section = "header"
            elif section == "header":
                records[-1][0].append(text)
                section = "header" if text else "body"
            elif section == "body":
                records[-1][1].extend(brute_force.words_after(text, "i feel"))
    return records


def get_header_value(header, prefix):
    return next(
        (line.removeprefix(prefix) for line in header if line.startswith(prefix)), ""
    )


def test_context_word_lift(spark, data_dir, crawl):
    context_counts = Counter(
        word for *_, text in crawl for word in brute_force.words_after(text, "i feel")
    )
    corpus_counts = Counter(
        token for *_, text in crawl for token in re.findall("[a-z0-9_]+", text.lower())
    )
    expected = [
        (
            word,
            n,
            corpus_counts[word],
            n / context_counts.total() / (corpus_counts[word] / corpus_counts.total()),
        )
        for word, n in context_counts.items()
        if n >= 30
    ]
    assert_rows(words.context_word_lift(spark, data_dir), expected)


def test_context_word_trend(spark, data_dir, pages):
    counts_by_day = defaultdict(Counter)
    for header, context_words in pages:
        with suppress(ValueError):
            timestamp = datetime.strptime(
                get_header_value(header, "WARC-Date: "), "%Y-%m-%dT%H:%M:%SZ"
            )
            counts_by_day[timestamp.date()].update(context_words)
    total_counts = sum(counts_by_day.values(), Counter())
    shares = [
        (day, w, n, n / counts.total())
        for day, counts in counts_by_day.items()
        for w, n in counts.items()
    ]
    expected = [share for share in shares if total_counts[share[1]] >= 30]
    assert_rows(words.context_word_trend(spark, data_dir), expected)


def test_context_words_by_host(spark, data_dir, pages):
    counts_by_host = defaultdict(Counter)
    for header, context_words in pages:
        address = get_header_value(header, "WARC-Target-URI:").partition("://")[2]
        if host := re.match("[A-Za-z0-9.-]+", address):
            counts_by_host[host[0].lower()].update(context_words)
    expected = [
        (host, w, rank, counts[w])
        for host, counts in counts_by_host.items()
        for rank, w in rank_by_count(counts, 5)
    ]
    assert_rows(words.context_words_by_host(spark, data_dir), expected)


def test_context_word_sets(spark, data_dir, pages):
    supports = brute_force.supports(
        (set(context_words) for _, context_words in pages), max_size=3, minimum=10
    )
    expected = [
        (len(itemset), ",".join(itemset), n)
        for itemset, n in supports.items()
        if len(itemset) > 1
    ]
    assert_rows(words.context_word_sets(spark, data_dir), expected)


@pytest.fixture(scope="module")
def holders(data_dir):
    """Map each item to the set of active users who rated it."""
    pairs = filter_by_activity(
        set(read_records(data_dir, "ratings", "user_id item_id")), 10, 5
    )
    return {
        item: set(users)
        for item, users in group_by_key(pair[::-1] for pair in pairs).items()
    }


@pytest.fixture(scope="module")
def frequent(holders):
    """Return the support of each frequent itemset, grouped by itemset size up to four."""
    users_by_itemset, supports_by_size = {(): set().union(*holders.values())}, {}
    for size in range(5):
        supports_by_size[size] = {
            items: len(users) for items, users in users_by_itemset.items()
        }
        users_by_itemset = {
            (*items, item): common_users
            for items, users in users_by_itemset.items()
            for item in holders
            if (item,) > items[-1:] and len(common_users := users & holders[item]) >= 10
        }
    return supports_by_size


def test_also_rated(spark, data_dir, holders):
    expected = []
    for item, users in holders.items():
        cooccurrences = {
            other: len(users & holders[other]) for other in holders.keys() - {item}
        }
        for rank, other in rank_by_count(
            {other: n for other, n in cooccurrences.items() if n >= 2}, 10
        ):
            n = cooccurrences[other]
            expected.append((item, other, rank, n, n / len(users | holders[other])))
    assert rows(neighbors.also_rated(spark, data_dir)) == sorted(expected)


def test_pair_candidates(spark, data_dir, holders, frequent):
    pairs = combinations(sorted(item for (item,) in frequent[1]), 2)
    expected = {f"{a},{b}": n for a, b in pairs if (n := len(holders[a] & holders[b]))}
    assert collect_as_dict(itemsets.pair_candidates(spark, data_dir)) == expected


def test_candidate_level_counts(spark, data_dir, holders, frequent):
    expected = [(1, len(holders), len(holders), len(frequent[1]))]
    for k in (2, 3, 4):
        by_prefix = group_by_key(
            (items[:-1], items[-1]) for items in sorted(frequent[k - 1])
        )
        candidates = [
            prefix + pair
            for prefix, suffixes in by_prefix.items()
            for pair in combinations(suffixes, 2)
        ]
        n_after_pruning = sum(
            set(combinations(items, k - 1)) <= frequent[k - 1].keys()
            for items in candidates
        )
        expected.append((k, len(candidates), n_after_pruning, len(frequent[k])))
    assert_rows(itemsets.candidate_level_counts(spark, data_dir), expected)


def test_support_sweep(spark, data_dir, frequent):
    def meets_rule_thresholds(items, support, consequent):
        antecedent = tuple(item for item in items if item != consequent)
        confidence = support / frequent[len(antecedent)][antecedent]
        interest = confidence - frequent[1][consequent,] / frequent[0][()]
        return confidence >= 0.05 and interest >= 0.02

    expected = []
    for min_support in (10, 20, 50, 100):
        for k in (1, 2, 3, 4):
            frequent_sets = [
                (items, n) for items, n in frequent[k].items() if n >= min_support
            ]
            n_rules = sum(
                meets_rule_thresholds(items, n, item)
                for items, n in frequent_sets
                for item in items
            )
            expected.append((min_support, k, len(frequent_sets), n_rules))
    assert_rows(itemsets.support_sweep(spark, data_dir), expected)


@pytest.fixture(scope="module")
def stars(data_dir):
    """Map each active (user, item) pair to its latest (timestamp, rating)."""
    history = read_records(data_dir, "ratings", "ts rating user_id item_id")
    latest = {
        row[2:]: row[:2]
        for row in sorted(row for row in history if math.isfinite(row[1]))
    }
    return {pair: latest[pair] for pair in filter_by_activity(latest, 25, 10)}


def build_item_model(latest_ratings):
    """Return item means, item norms, mean-centred ratings by user and neighbour similarities."""
    by_item = group_by_key(
        (item, rating) for (_, item), (_, rating) in latest_ratings.items()
    )
    means = {item: fmean(values) for item, values in by_item.items()}
    norms = {
        item: math.hypot(*(r - means[item] for r in values))
        for item, values in by_item.items()
    }
    centred = group_by_key(
        (user, (item, r - means[item]))
        for (user, item), (_, r) in latest_ratings.items()
    )
    co_ratings = (
        pair
        for user_ratings in centred.values()
        for pair in permutations(user_ratings, 2)
    )
    products = group_by_key(
        ((a, b), x * y) for (a, x), (b, y) in co_ratings if norms[a] and norms[b]
    )
    sims = {
        (a, b): sum(p) / norms[a] / norms[b]
        for (a, b), p in products.items()
        if len(p) > 1
    }
    return (
        means,
        norms,
        centred,
        {pair: sim for pair, sim in sims.items() if sim > 1e-12},
    )


def test_item_norms_and_clusters(spark, data_dir, stars):
    _, norms, _, sims = build_item_model(stars)
    assert_rows(ratings.item_norms(spark, data_dir), norms.items())
    edges = [pair for pair, sim in sims.items() if round(sim, 9) >= 0.3]
    assert_rows(
        neighbors.item_families(spark, data_dir),
        brute_force.connected_components(norms, edges),
    )


def test_neighbor_count_tuning(spark, data_dir, stars):
    events_by_user = group_by_key(
        (user, (ts, item)) for (user, item), (ts, _) in stars.items()
    )
    held_out = {(user, max(events)[1]) for user, events in events_by_user.items()}
    means, _, centred, sims = build_item_model(
        {p: stars[p] for p in stars if p not in held_out}
    )
    errors_by_k = defaultdict(list)
    for user, target in held_out:
        rated_neighbors = [
            (sims[target, item], x)
            for item, x in centred[user]
            if (target, item) in sims
        ]
        rated_neighbors.sort(
            key=lambda pair: (round(pair[0], 9), pair[1]), reverse=True
        )
        for k in (2, 3, 5, 10, 50) if len(rated_neighbors) > 1 else ():
            offset = fmean(
                [x for _, x in rated_neighbors[:k]],
                [sim for sim, _ in rated_neighbors[:k]],
            )
            baseline_error = means[target] - stars[user, target][1]
            errors_by_k[k].append((baseline_error + offset, baseline_error))
    expected = [
        (
            k,
            len(error_pairs),
            *(
                math.hypot(*errors) / len(error_pairs) ** 0.5
                for errors in zip(*error_pairs)
            ),
        )
        for k, error_pairs in errors_by_k.items()
    ]
    assert_rows(neighbors.neighbor_count_tuning(spark, data_dir), expected)


def test_rating_medians(spark, data_dir):
    valid_rows = [
        row
        for row in read_records(data_dir, "ratings", "item_id rating")
        if math.isfinite(row[1])
    ]
    by_item = group_by_key(valid_rows).items()
    expected = [
        (item, len(values), median(values), max(multimode(values)))
        for item, values in by_item
    ]
    assert_rows(map_reduce.rating_medians(spark, data_dir), expected)


def test_rating_medians_with_high_cardinality_ratings(spark, tmp_path):
    by_item = {
        "even": [i / 7 for i in range(-5_000, 20_000)],
        "odd": [1.0, 1.0, 2.5, 4.0, 4.0],
        "single": [-3.0],
    }
    valid_rows = [
        (item, rating) for item, values in by_item.items() for rating in values
    ]
    invalid_rows = [
        ("odd", -math.inf),
        ("odd", None),
        ("unrated", math.nan),
        (None, 2.0),
    ]
    ratings_df = spark.createDataFrame(
        valid_rows + invalid_rows, "item_id string, rating double"
    )
    ratings_df.write.parquet(str(tmp_path / "ratings.parquet"))
    expected = [
        (item, len(values), median(values), max(multimode(values)))
        for item, values in by_item.items()
    ]
    assert_rows(map_reduce.rating_medians(spark, str(tmp_path)), expected)
