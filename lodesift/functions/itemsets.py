"""Column expressions for itemsets, represented as sorted arrays of distinct items."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    monotonically_increasing_id,
    shiftleft,
    sort_array,
)

from lodesift.functions.numeric import frequency_bucket

# monotonically_increasing_id() stays below 2**56 for up to eight million partitions.
_ROW_ID_BITS = 56


def to_itemset(items: Column | str) -> Column:
    """Return the distinct, non-null elements of an array in ascending order."""
    return sort_array(array_distinct(array_compact(items)))


def joined(items_col: str, separator: str = ",") -> Column:
    """Format an itemset column as a delimited string, keeping the column name."""
    return array_join(col(items_col).cast("array<string>"), separator).alias(items_col)


def frequency_ordered_id(count: Column | str) -> Column:
    """Generate unique row ids ordered by ascending frequency bucket, without a global sort.

    The ids are non-deterministic, so the rows must be materialized before use.
    """
    return (
        shiftleft(frequency_bucket(count), _ROW_ID_BITS) + monotonically_increasing_id()
    )
