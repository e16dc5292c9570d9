"""Mine frequent itemsets and association rules, and keep stored itemsets up to date."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodesift.operators.activity import BASKET_THRESHOLDS, Activity, build_user_baskets
from lodesift.operators.candidates import count_observed_candidates
from lodesift.operators.itemsets import (
    MAX_SIZE,
    MIN_SUPPORT,
    build_first_level,
    frequent_itemsets,
    diff_itemsets,
    itemset_level_counts,
    union_levels,
    iter_levels,
    build_next_level,
)
from lodesift.operators.rules import RuleFilter, association_rules
from lodesift.plans.ratings import read_valid_ratings
from lodesift.scale.scratch import materialize, release
from lodesift.sources.baskets import read_baskets
from lodesift.sources.batch_table import BatchTable
from lodesift.sources.reports import (
    ITEMSET_REPORT_ORDER,
    format_itemset_report,
    write_report,
)
from lodesift.sources.results import Run
from lodesift.sources.steps import StepCheckpoints

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Mining:
    """Mining parameters. Set ``rules`` to ``None`` to mine itemsets only."""

    min_support: int = MIN_SUPPORT
    max_size: int = MAX_SIZE
    rules: RuleFilter | None = RuleFilter()

    def __post_init__(self) -> None:
        if self.rules and not all(
            2 <= size <= self.max_size for size in self.rules.sizes
        ):
            raise ValueError(
                f"rule sizes {list(self.rules.sizes)} must lie between 2 and the largest set size, "
                f"{self.max_size}"
            )


class MiningResult(NamedTuple):
    """The saved outputs of a mining run."""

    itemsets: DataFrame
    rules: DataFrame | None
    report: DataFrame


def mine_baskets(
    baskets: DataFrame,
    run: Run,
    mining: Mining = Mining(),
    scopes: DataFrame | None = None,
) -> MiningResult:
    """Mine baskets and save the ``itemsets`` and ``rules`` tables and a text ``report`` of both.

    ``scopes`` lists the groups of baskets to mine independently. Every output is partitioned by
    scope.
    """
    scope_cols = [] if scopes is None else scopes.columns
    baskets = materialize(baskets)
    itemsets = frequent_itemsets(
        baskets, mining.min_support, mining.max_size, scope_cols
    )
    itemsets = run.save("itemsets", itemsets, scope_cols)
    rules = None
    if mining.rules:
        rules = run.save(
            "rules",
            association_rules(itemsets, baskets, mining.rules, scope_cols),
            scope_cols,
        )
    report = format_itemset_report(
        itemset_level_counts(itemsets, mining.max_size, scopes), rules, scope_cols
    )
    write_report(report, run.path("report"), ITEMSET_REPORT_ORDER, scope_cols)
    log.info("Wrote the mining report to %s", run.path("report"))
    return MiningResult(itemsets, rules, report)


def mine_rating_files(
    spark: SparkSession,
    path: str,
    output: str,
    mining: Mining = Mining(),
    activity: Activity = BASKET_THRESHOLDS,
    strict: bool = False,
) -> MiningResult:
    """Run :func:`mine_baskets` on the rating files at ``path``, with one basket per active user."""
    run = Run.start(output, path)
    ratings = read_valid_ratings(spark, path, run, strict, check_numbers=False)
    return mine_baskets(build_user_baskets(ratings, activity), run, mining)


def count_frequent_sets(
    spark: SparkSession,
    path: str,
    output: str,
    min_support: int = MIN_SUPPORT,
    max_size: int = 2,
    activity: Activity = BASKET_THRESHOLDS,
    strict: bool = False,
) -> DataFrame:
    """Mine small itemsets from rating files and report their counts, for initial exploration."""
    mining = Mining(min_support, max_size, rules=None)
    return mine_rating_files(spark, path, output, mining, activity, strict).itemsets


def mine_basket_files(
    spark: SparkSession, path: str, output: str, mining: Mining = Mining(min_support=2)
) -> MiningResult:
    """Run :func:`mine_baskets` on comma-separated baskets at ``path``, without activity filters."""
    return mine_baskets(read_baskets(spark, path), Run.start(output, path), mining)


def count_candidates(
    spark: SparkSession,
    path: str,
    output: str,
    min_support: int = 2,
    max_size: int = MAX_SIZE,
) -> DataFrame:
    """Mine the basket files at ``path``, including candidates below ``min_support``.

    For each size ``k`` from 2, writes a ``candidates-<k>`` table with the ``items``, ``support``
    and ``is_frequent`` of every itemset that occurs in a basket and whose subsets are all frequent.
    A text ``report`` lists the number of frequent itemsets per size. Returns the union of the
    candidate tables.
    """
    if max_size < 2:
        raise ValueError("candidates have at least two items")
    run = Run.start(output, path)
    level = build_first_level(read_baskets(spark, path), min_support)
    itemsets, candidate_dfs = level.itemsets(), []
    for k in range(2, max_size + 1):
        candidate_counts = materialize(count_observed_candidates(level))
        select_exprs = (
            f"{k} AS k",
            "items",
            "n AS support",
            f"n >= {min_support} AS is_frequent",
        )
        candidate_dfs.append(
            run.save(f"candidates-{k}", candidate_counts.selectExpr(*select_exprs))
        )
        level = build_next_level(level, candidate_counts)
        itemsets = itemsets.union(level.itemsets())
        release(candidate_counts)
    report = format_itemset_report(itemset_level_counts(itemsets, max_size))
    write_report(report, run.path("report"), ITEMSET_REPORT_ORDER)
    return reduce(DataFrame.union, candidate_dfs)


def mine_categories(
    ratings: DataFrame,
    output: str,
    categories: Sequence[str] | None = None,
    mining: Mining = Mining(),
    activity: Activity = BASKET_THRESHOLDS,
) -> MiningResult:
    """Mine each ``category`` of the ratings independently, optionally limited to ``categories``.

    All categories are processed in the same Spark jobs. Later runs write new outputs and do not
    overwrite existing ones.
    """
    if categories is not None:
        ratings = ratings.filter(col("category").isin(*categories))
    baskets = build_user_baskets(ratings, activity, ["category"])
    scopes = ratings.select("category").distinct()
    return mine_baskets(baskets, Run.start(output, "categories"), mining, scopes)


def mine_all_sizes(
    baskets: DataFrame,
    output: str,
    min_support: int = MIN_SUPPORT,
    stop_after: int | None = None,
) -> DataFrame:
    """Mine itemsets level by level until none are frequent, checkpointing each level in ``output``.

    Rerunning with the same ``output`` resumes from the checkpointed levels.
    """
    checkpoints = StepCheckpoints(baskets.sparkSession, output)
    checkpoints.require_settings(min_support=min_support)
    first_level = build_first_level(baskets, min_support, store=checkpoints.table)
    return union_levels(iter_levels(first_level, stop_after, all_bitmaps=True))


def load_itemsets(spark: SparkSession, path: str) -> DataFrame:
    """Load the itemsets that :func:`refresh_itemsets` maintains at ``path``."""
    return BatchTable(spark, path, keys=["k", "items"]).read().dropna(subset="support")


def refresh_itemsets(
    baskets: DataFrame, path: str, mining: Mining = Mining()
) -> DataFrame:
    """Update the itemsets stored at ``path`` to match ``baskets``, and return the changes.

    New ratings can restore users and items that the activity filters had dropped, so the itemsets
    are fully recomputed. Only the changes are written; a null support is a tombstone marking a
    deleted itemset.
    """
    table = BatchTable(baskets.sparkSession, path, keys=["k", "items"])
    batch_id = table.next_batch()
    new_itemsets = frequent_itemsets(baskets, mining.min_support, mining.max_size)
    changes = materialize(
        diff_itemsets(table.before(batch_id, new_itemsets), new_itemsets)
    )
    if batch_id == 0 or not changes.isEmpty():
        table.write(
            batch_id, changes.selectExpr("k", "items", "new_support AS support")
        )
    return changes
