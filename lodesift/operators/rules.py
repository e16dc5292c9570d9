"""Generate, apply and backtest association rules with a single consequent."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    ceil,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    transform,
    xxhash64,
)

from lodesift.operators.containment import (
    count_candidate_support,
    find_containing_baskets,
)
from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import skew_join
from lodesift.scale.partitions import repartition_by_input_size
from lodesift.scale.ranking import top_n_per_group
from lodesift.scale.scratch import materialize


@dataclass(frozen=True)
class RuleFilter:
    """The itemset sizes to generate rules from, and the thresholds a rule must meet."""

    sizes: Sequence[int] = (4,)
    min_confidence: float = 0.05
    min_interest: float = 0.02


def association_rules(
    itemsets: DataFrame,
    baskets: DataFrame,
    rule_filter: RuleFilter = RuleFilter(),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Generate ``antecedent`` -> ``consequent`` rules from the frequent itemsets of ``baskets``.

    ``support`` counts the baskets containing all ``k`` items and ``antecedent_support`` those
    containing the antecedent. ``confidence`` is their ratio. ``interest`` is the confidence minus
    the fraction of all baskets containing the consequent, and is negative if the antecedent makes
    the consequent less likely.
    """
    candidate_rules = (
        itemsets.filter(col("k").isin(*rule_filter.sizes))
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
    )
    antecedents = itemsets.filter((col("k") + 1).isin(*rule_filter.sizes)).select(
        *scope,
        col("items").alias("antecedent"),
        col("support").alias("antecedent_support"),
    )
    singletons = itemsets.filter("k = 1")
    basket_counts = baskets.groupBy(*scope).agg(
        count_distinct("basket_id").alias("n_baskets")
    )
    if scope:
        singletons = skew_join(singletons, basket_counts, scope)
    else:
        singletons = singletons.withColumn("n_baskets", basket_counts.scalar())
    item_frequencies = singletons.select(
        *scope,
        get("items", 0).alias("consequent"),
        (col("support") / col("n_baskets")).alias("share"),
    )
    confidence = col("support") / col("antecedent_support")
    rules = skew_join(candidate_rules, antecedents, ["antecedent", *scope])
    rules = skew_join(rules, item_frequencies, ["consequent", *scope]).select(
        *scope,
        *["k", "antecedent", "consequent", "support", "antecedent_support"],
        confidence.alias("confidence"),
        (confidence - col("share")).alias("interest"),
    )
    return rules.filter(
        (col("confidence") >= rule_filter.min_confidence)
        & (col("interest") >= rule_filter.min_interest)
    )


def support_sweep(
    itemsets: DataFrame, rules: DataFrame, supports: Sequence[int], max_size: int
) -> DataFrame:
    """Count the itemsets and rules of each size ``k`` that meet each ``min_support``.

    A single mining run at the lowest threshold covers all the higher ones.
    """
    sizes = itemsets.sparkSession.range(1, max_size + 1).select(
        col("id").cast("int").alias("k")
    )
    sweep_df = (
        itemsets.select("k", "support", lit("itemset").alias("kind"))
        .union(rules.select("k", "support", lit("rule")))
        .unionByName(sizes, allowMissingColumns=True)
        .withColumn("min_support", explode(lit(sorted(set(supports)))))
    )
    is_frequent = col("support") >= col("min_support")
    return sweep_df.groupBy("min_support", "k").agg(
        count_if(is_frequent & (col("kind") == "itemset")).alias("n_itemsets"),
        count_if(is_frequent & (col("kind") == "rule")).alias("n_rules"),
    )


def _index_rules_by_antecedent(rules: DataFrame) -> DataFrame:
    """Materialize rules with an antecedent id ``set_no``. ``is_first`` flags one rule per id."""
    renamed_df = rules.selectExpr(
        "antecedent AS items", "consequent AS item_id", "confidence"
    )
    partitioned_df = repartition_by_input_size(renamed_df, "items")
    numbered_df = partitioned_df.withColumn("rule_no", monotonically_increasing_id())
    min_rule_no = F.min("rule_no").over(Window.partitionBy("items"))
    index_cols = {"set_no": min_rule_no, "is_first": col("rule_no") == min_rule_no}
    return materialize(numbered_df.withColumns(index_cols).drop("rule_no"))


def complete_baskets(rules: DataFrame, carts: DataFrame, limit: int = 3) -> DataFrame:
    """Recommend items not yet in each cart, ranked by the highest matching rule ``confidence``.

    A cart's candidates and existing items are co-partitioned, so only the top candidates are
    shuffled further. Very large carts are salted by item to spread them over several tasks.
    """
    carts = materialize(carts)
    indexed_rules = _index_rules_by_antecedent(rules)
    matches = find_containing_baskets(
        indexed_rules.filter("is_first").select("items", "set_no"), carts
    )
    candidates = skew_join(
        matches, indexed_rules.select("set_no", "item_id", "confidence"), "set_no"
    )
    cart_items = carts.dropna(subset="basket_id").selectExpr(
        "basket_id", "item_id", "true AS is_own"
    )
    combined_df = candidates.drop("set_no").unionByName(
        cart_items, allowMissingColumns=True
    )
    groups = GroupedRows.of(carts, ["basket_id"], "item_id")
    partition_cols = ["basket_id"]
    if groups.long is not None:
        salt = pmod(xxhash64("item_id"), ceil(col("_size") / groups.tile**0.5))
        combined_df = skew_join(
            combined_df, groups.long, "basket_id", "left"
        ).withColumn("lane", salt)
        partition_cols.append("lane")
    new_items = (
        repartition_by_input_size(combined_df, *partition_cols)
        .groupBy(*partition_cols, "item_id")
        .agg(F.max("confidence").alias("confidence"), F.max("is_own").alias("is_own"))
        .filter("is_own IS NULL")
    )
    order_by = [desc("confidence"), "item_id"]
    ranked_df = top_n_per_group(new_items, ["basket_id"], order_by, limit)
    return ranked_df.select("basket_id", "rank", "item_id", "confidence")


def backtest_rules(
    rules: DataFrame, baskets: DataFrame, later_baskets: DataFrame
) -> DataFrame:
    """Evaluate rules mined from ``baskets`` against the items added in ``later_baskets``.

    ``n_open`` counts the baskets with the antecedent but not the consequent, and ``n_hits`` those
    of them that later added the consequent. Added items are tagged as distinct items, so counting
    hits reduces to counting the support of one more itemset.
    """

    def tag_item(item: Column, is_added: bool) -> Column:
        return struct(item.alias("item"), lit(is_added).alias("gained"))

    join_keys = ["basket_id", "item_id"]
    added_items = (
        later_baskets.select(*join_keys).distinct().join(baskets, join_keys, "anti")
    )
    tagged_baskets = baskets.select(
        "basket_id", tag_item(col("item_id"), False).alias("item_id")
    ).union(added_items.select("basket_id", tag_item(col("item_id"), True)))
    tagged_antecedent = transform("antecedent", lambda item: tag_item(item, False))
    candidates = rules.withColumn(
        "items", array_append(tagged_antecedent, tag_item(col("consequent"), True))
    )
    candidates = candidates.withColumn(
        "n_open", col("antecedent_support") - col("support")
    )
    support_counts = count_candidate_support(
        materialize(candidates.drop("support")), tagged_baskets
    )
    n_hits = col("support").alias("n_hits")
    return support_counts.select(
        "antecedent", "consequent", "confidence", "n_open", n_hits
    )
