"""Ranking and row numbering without moving a whole group or table into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from lodesift.scale.joins import skew_join
from lodesift.scale.scratch import materialize


def top_n_per_group(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit on the map side (up to 1,000 by default), so even the largest
    group shuffles only ``limit`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in the given order.

    The rows are range-partitioned and sorted, and each partition is offset by the row count of the
    preceding ones. Only one summary row per partition is collected to the driver.
    """
    position_cols = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    sorted_df = materialize(rows.orderBy(*order_by).withColumns(position_cols))
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, first_serial, n_rows in partition_stats:
        offsets[partition_id] = next_number - first_serial
        next_number += n_rows
    offset = get(lit(offsets).cast("array<long>"), col("_range"))
    return sorted_df.withColumn(output_col, col("_serial") + offset).drop(
        *position_cols
    )


class IdEncoder:
    """Encodes the ids in one column of ``rows`` as dense integers, preserving their sort order."""

    def __init__(self, rows: DataFrame, column: str):
        self._column = column
        self._numbers = with_global_row_number(
            rows.select(column).dropna().distinct(), [column], "_other"
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace ids with their integer codes, dropping rows with an unknown id."""
        return self._replace(rows, self._numbers)

    def decode(self, rows: DataFrame) -> DataFrame:
        """Replace integer codes with the original ids."""
        return self._replace(rows, self._numbers.toDF("_other", self._column))

    def _replace(self, rows: DataFrame, mapping: DataFrame) -> DataFrame:
        joined = skew_join(rows, mapping, self._column)
        return joined.withColumn(self._column, col("_other")).drop("_other")
