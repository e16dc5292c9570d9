"""A large pre-partitioned table that iterative jobs can join repeatedly without reshuffling it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, col, count, pmod, xxhash64

from lodesift.scale.joins import explode_salts, skew_join, get_tile_size
from lodesift.scale.partitions import repartition_by_keys
from lodesift.scale.scratch import materialize


class PrepartitionedTable:
    """A table that is partitioned and sorted by ``keys`` once, and cached within a ``with`` block.

    Each join then shuffles only the other side. A hot key's rows are salted into buckets by the
    ``salt`` column, and the other side's row is replicated to each bucket. Pass a materialized
    DataFrame so that a lost partition is cheap to recompute.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], salt: str):
        self._keys = list(keys)
        self._on = list(keys)
        self._hot = None
        n_salts = ceil(count("*") / get_tile_size(rows.sparkSession) ** 2).alias(
            "_pieces"
        )
        hot_keys = rows.groupBy(*keys).agg(n_salts).filter("_pieces > 1")
        if not hot_keys.isEmpty():
            self._hot = materialize(hot_keys)
            self._on = [*keys, "_piece"]
            row_salt = pmod(xxhash64(salt), "_pieces")
            rows = (
                self._with_pieces(rows).withColumn("_piece", row_salt).drop("_pieces")
            )
        self._rows = repartition_by_keys(rows, *self._on).sortWithinPartitions(
            *self._on
        )

    def __enter__(self) -> PrepartitionedTable:
        self._rows.persist()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._rows.unpersist()

    def join(self, lookup_df: DataFrame) -> DataFrame:
        """Inner join to a table with one row per key."""
        if self._hot is not None:
            lookup_df = self._with_pieces(lookup_df).withColumn(
                "_piece", explode_salts(col("_pieces"))
            )
        return self._rows.join(lookup_df.hint("merge"), self._on).drop(
            "_piece", "_pieces"
        )

    def _with_pieces(self, rows: DataFrame) -> DataFrame:
        return skew_join(rows, self._hot, self._keys, "left").fillna({"_pieces": 1})
