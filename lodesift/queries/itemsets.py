"""Frequent itemset, candidate and association rule queries on ``ratings`` and ``basket_lines``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from lodesift.functions.itemsets import joined
from lodesift.operators import candidates, containment, itemsets, rules, sequences
from lodesift.operators.activity import build_baskets, build_user_baskets
from lodesift.operators.itemsets import (
    MAX_SIZE,
    MIN_SUPPORT,
    ItemsetLevel,
    build_next_level,
)
from lodesift.plans.itemsets import (
    mine_all_sizes,
    mine_baskets,
    mine_categories,
    refresh_itemsets,
)
from lodesift.queries.common import (
    load_rating_baskets,
    create_scratch_run,
    format_baskets,
    format_itemsets,
    format_rules,
)
from lodesift.scale.ranking import with_global_row_number
from lodesift.scale.ranking import IdEncoder
from lodesift.scale.scratch import materialize, new_scratch_path
from lodesift.sources.baskets import parse_basket_items, parse_baskets
from lodesift.sources.reports import ITEMSET_REPORT_ORDER
from lodesift.sources.tables import load_table

ALL_SIZES_RULE_FILTER = rules.RuleFilter(sizes=(2, 3, 4))
BUNDLE_MIN_SUPPORT = 2
SUPPORT_SWEEP_VALUES = (10, 20, 50, 100)
BACKTEST_START = datetime(2024, 1, 1, tzinfo=UTC)
LAST_REFRESH = datetime(2024, 7, 1, tzinfo=UTC)


def _build_item_level(spark: SparkSession, data_dir: str) -> ItemsetLevel:
    return itemsets.build_first_level(load_rating_baskets(spark, data_dir))


def _mine_all_rules(baskets: DataFrame) -> DataFrame:
    return rules.association_rules(
        itemsets.frequent_itemsets(baskets), baskets, ALL_SIZES_RULE_FILTER
    )


def read_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``basket_lines`` into cleaned, sorted baskets."""
    return format_baskets(parse_baskets(load_table(spark, data_dir, "basket_lines")))


def frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items rated by at least ten active users."""
    return itemsets.frequent_items(load_rating_baskets(spark, data_dir))


def frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second itemset level: item pairs rated by at least ten active users."""
    return format_itemsets(
        build_next_level(_build_item_level(spark, data_dir), is_last=True).itemsets()
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the itemsets of one to four items rated by at least ten active users."""
    return format_itemsets(
        itemsets.frequent_itemsets(load_rating_baskets(spark, data_dir))
    )


def itemset_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frequent itemsets of each size from one to four."""
    itemsets_df = itemsets.frequent_itemsets(load_rating_baskets(spark, data_dir))
    return itemsets.itemset_level_counts(itemsets_df)


def all_size_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of every size, stopping after size three and then resuming."""
    baskets = load_rating_baskets(spark, data_dir)
    output = new_scratch_path(spark)
    mine_all_sizes(baskets, output, stop_after=3)
    return format_itemsets(mine_all_sizes(baskets, output))


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed frequent itemsets of every size, flagging the maximal ones."""
    itemsets_df = itemsets.frequent_itemsets(
        load_rating_baskets(spark, data_dir), max_size=None
    )
    return format_itemsets(itemsets.closed_itemsets(itemsets_df))


def sampled_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use sampling to quickly find itemsets rated by at least one in 500 active users."""
    return format_itemsets(
        itemsets.sampled_itemsets(load_rating_baskets(spark, data_dir))
    )


def rating_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of two to four items first rated in order by at least ten active users."""
    histories = sequences.build_user_histories(load_table(spark, data_dir, "ratings"))
    return format_itemsets(sequences.frequent_sequences(histories))


def itemset_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changes to the stored itemsets caused by ratings loaded since July 2024."""
    ratings = load_table(spark, data_dir, "ratings")
    table_path = new_scratch_path(spark)
    refresh_itemsets(
        build_user_baskets(ratings.filter(col("loaded_at") < LAST_REFRESH)), table_path
    )
    return format_itemsets(refresh_itemsets(build_user_baskets(ratings), table_path))


def pair_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of frequent items that co-occur in a basket, regardless of pair support."""
    return format_itemsets(
        candidates.generate_pair_candidates(_build_item_level(spark, data_dir))
    )


def prefix_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four-item candidates generated from frequent triples, before pruning."""
    triples = build_next_level(
        build_next_level(_build_item_level(spark, data_dir)), is_last=True
    )
    return format_itemsets(candidates.generate_prefix_candidates(triples.sets))


def pruned_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three- and four-item candidates whose subsets are all frequent, with their support."""
    pairs = build_next_level(_build_item_level(spark, data_dir))
    triples = build_next_level(pairs)
    candidate_counts = candidates.count_all_candidates(pairs).union(
        candidates.count_all_candidates(triples)
    )
    return format_itemsets(
        candidate_counts.withColumn("is_frequent", col("support") >= MIN_SUPPORT)
    )


def candidate_level_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the candidates generated, retained after pruning and found frequent, per size."""
    return candidates.candidate_level_counts(load_rating_baskets(spark, data_dir))


def trimmed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user baskets as trimmed after mining frequent pairs, and again after triples."""
    baskets = load_rating_baskets(spark, data_dir)
    level = itemsets.build_first_level(baskets)
    snapshots = []
    for k in (2, 3):
        previous_level = level
        level = build_next_level(level)
        baskets = materialize(candidates.trim_baskets(baskets, previous_level, level))
        snapshots.append(baskets.withColumn("k", lit(k)))
    trimmed = build_baskets(DataFrame.unionByName(*snapshots), scope=["k"])
    return format_baskets(trimmed).withColumnRenamed("basket_id", "user_id")


def candidate_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the basket lines that contain each itemset in ``candidate_sets``."""
    candidate_sets = containment.clean_candidates(
        load_table(spark, data_dir, "candidate_sets")
    )
    baskets = parse_basket_items(load_table(spark, data_dir, "basket_lines"))
    is_frequent = (col("support") >= BUNDLE_MIN_SUPPORT).alias("is_frequent")
    candidate_counts = containment.count_candidate_support(candidate_sets, baskets)
    return candidate_counts.select(
        "candidate_id", size("items").alias("n_items"), "support", is_frequent
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rules of two to four items that meet the confidence and interest thresholds."""
    return format_rules(_mine_all_rules(load_rating_baskets(spark, data_dir)), "k")


def category_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the association rules from four-item itemsets within each category."""
    result = mine_categories(
        load_table(spark, data_dir, "ratings"), new_scratch_path(spark)
    )
    return format_rules(result.rules, "category")


def itemset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered lines of a mining run's text report."""
    result = mine_baskets(
        load_rating_baskets(spark, data_dir), create_scratch_run(spark, "ratings")
    )
    return with_global_row_number(
        result.report, ITEMSET_REPORT_ORDER, "line_no"
    ).select("line_no", "line")


def support_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the itemsets and rules at several minimum support thresholds."""
    baskets = load_rating_baskets(spark, data_dir)
    itemsets_df = itemsets.frequent_itemsets(baskets, min(SUPPORT_SWEEP_VALUES))
    rules_df = rules.association_rules(itemsets_df, baskets, ALL_SIZES_RULE_FILTER)
    return rules.support_sweep(itemsets_df, rules_df, SUPPORT_SWEEP_VALUES, MAX_SIZE)


def basket_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend up to three items for each basket line, using rules mined from the ratings."""
    carts = parse_basket_items(load_table(spark, data_dir, "basket_lines"))
    baskets = load_rating_baskets(spark, data_dir)
    item_encoder = IdEncoder(baskets, "item_id")
    rules_df = _mine_all_rules(materialize(item_encoder.encode(baskets)))
    return item_encoder.decode(
        rules.complete_baskets(rules_df, item_encoder.encode(carts))
    )


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine rules from ratings before 2024 and evaluate their hit rate on later ratings."""
    ratings = load_table(spark, data_dir, "ratings")
    is_train = col("ts") < int(BACKTEST_START.timestamp())
    train_baskets = build_user_baskets(ratings.filter(is_train))
    rules_df = rules.association_rules(
        itemsets.frequent_itemsets(train_baskets), train_baskets
    )
    test_baskets = (
        ratings.filter(~is_train).selectExpr("user_id AS basket_id", "item_id").dropna()
    )
    backtest_df = rules.backtest_rules(rules_df, train_baskets, test_baskets)
    return backtest_df.withColumn("antecedent", joined("antecedent"))
