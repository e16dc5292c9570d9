"""Score users against a table of short per-item link lists, without shuffling every joined row."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    struct,
    when,
    xxhash64,
)

from lodesift.scale.groups import GroupedRows
from lodesift.scale.joins import skew_join
from lodesift.scale.partitions import repartition_by_input_size, get_num_partitions
from lodesift.scale.scratch import materialize_with

MAX_BROADCAST_LINKS = 500_000

_ROWS_PER_TASK = 1 << 17


def _with_locality_key(rows: DataFrame) -> DataFrame:
    """Add a locality key, ``_home``, that users with many items in common are likely to share.

    The key is the MinHash of the user's items. Popular items are ignored to avoid skew.
    """
    popular_items = GroupedRows.of(rows, ["item_id"], "user_id").long
    flagged, item_hash = rows, xxhash64("item_id")
    if popular_items is not None:
        flagged = skew_join(rows, popular_items, "item_id", "left")
        item_hash = when(col("_size").isNull(), item_hash)
    min_hash = coalesce(
        F.min(item_hash).over(Window.partitionBy("user_id")), xxhash64("user_id")
    )
    return repartition_by_input_size(flagged, "user_id").select(
        *rows.columns, F.hash(min_hash).alias("_home")
    )


def aggregate_over_links(
    rows: DataFrame,
    links: DataFrame,
    *aggregates: Column,
    self_target_col: str = "item_id",
) -> DataFrame:
    """Aggregate per ``user_id`` and ``target_id`` over the links from that user's items.

    ``rows`` are unique per ``user_id`` and ``item_id``. ``links`` maps each ``item_id`` to a
    bounded number of other items, ``target_id``. Targets that the user already has are excluded.
    ``self_target_col`` is the column of ``rows`` that identifies the item as ``target_id`` does.

    Each row fans out into dozens of joined rows, so the input is partitioned by user first and the
    joined rows are aggregated in the task that produces them. Only users with very many rows are
    split across tasks. Links too numerous to broadcast are shuffled as arrays. Users with similar
    items are co-located so that copies of an array are adjacent in the shuffle and compress well.
    """
    # Self-links flag the user's own items, which avoids an anti join on all the joined rows.
    self_links = rows.selectExpr(
        "item_id", f"{self_target_col} AS target_id", "true AS _own"
    ).distinct()
    links, stats = materialize_with(
        links.unionByName(self_links, allowMissingColumns=True), n=count("*")
    )
    n_partitions = get_num_partitions(rows.sparkSession, rows.count() / _ROWS_PER_TASK)
    can_broadcast = stats["n"] <= MAX_BROADCAST_LINKS

    def aggregate(df: DataFrame, *partition_cols: str) -> DataFrame:
        if can_broadcast:
            joined = df.repartition(n_partitions, *partition_cols).join(
                broadcast(links), "item_id"
            )
        else:
            fields = links.drop("item_id").columns
            link_arrays = links.groupBy("item_id").agg(
                collect_list(struct(*fields)).alias("_list")
            )
            link_arrays = link_arrays.select(
                "item_id", *[col("_list")[name].alias(name) for name in fields]
            )
            with_arrays = skew_join(df, link_arrays, "item_id").repartition(
                n_partitions, *partition_cols
            )
            joined = with_arrays.select(*df.columns, inline(arrays_zip(*fields)))
        group_keys = [*df.drop(*rows.columns).columns, "user_id", "target_id"]
        aggregated = joined.groupBy(*group_keys).agg(
            *aggregates, F.max("_own").alias("_own")
        )
        return aggregated.filter("_own IS NULL").drop("_own", "_home")

    small_df, oversized_df = GroupedRows.of(rows, ["user_id"], "item_id").split()
    result = (
        aggregate(small_df, "user_id")
        if can_broadcast
        else aggregate(_with_locality_key(small_df), "_home")
    )
    return (
        result
        if oversized_df is None
        else result.union(aggregate(oversized_df, "user_id", "item_id"))
    )
