"""Reader for basket files, which have one basket of comma-separated item ids per line."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, explode, split, transform

from lodesift.functions.itemsets import to_itemset
from lodesift.functions.text import trim_field
from lodesift.scale.scratch import materialize
from lodesift.sources.lines import read_balanced_lines


def _items() -> Column:
    return to_itemset(array_remove(transform(split("line_text", ","), trim_field), ""))


def parse_baskets(lines: DataFrame) -> DataFrame:
    """Return ``basket_id`` and sorted ``items`` for each ``line_text`` with at least one item."""
    non_empty = lines.filter(col("line_text").rlike(r"[^, \t]"))
    return non_empty.select("basket_id", _items().alias("items"))


def parse_basket_items(lines: DataFrame) -> DataFrame:
    """Parse baskets into one row per ``basket_id`` and ``item_id``, the format used for mining."""
    return lines.select("basket_id", explode(_items()).alias("item_id"))


def read_baskets(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialize the basket items at ``path``, generating a basket id for each line."""
    lines = read_balanced_lines(spark, path)
    return materialize(
        parse_basket_items(lines.withColumnRenamed("read_order", "basket_id"))
    )
