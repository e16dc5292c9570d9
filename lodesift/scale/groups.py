"""Exact co-occurrence counting within groups, robust to skewed group sizes.

Counting co-occurrences is quadratic in the size of a group, so one large basket or bucket can cost
more than all the others combined. Two techniques handle this skew, and neither drops any rows.

* The largest groups are excluded from pair generation. If at most ``n - 1`` groups are excluded, a
  pair shared by ``n`` groups still appears in one of the remaining groups. So the remaining groups
  generate the candidate pairs, and the largest are only checked for containing both members.
* Any other oversized group is salted into buckets, and each pair of buckets forms a tile with its
  own shuffle key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from lodesift.scale.joins import (
    explode_salts,
    join_pair_details,
    skew_join,
    get_tile_size,
    add_column_suffix,
)
from lodesift.scale.partitions import repartition_by_keys, get_num_partitions
from lodesift.scale.scratch import materialize, materialize_with

MAX_BITMASK_GROUPS = 32

_PAIRS_PER_BUCKET = 1 << 21

PairScorer = Callable[[pa.Table, np.ndarray, np.ndarray], dict[str, np.ndarray]]


@dataclass(frozen=True)
class GroupedRows:
    """Group membership rows, with at most one row per ``member`` and group ``keys``.

    ``long`` lists the oversized groups (those larger than a tile), or is None if there are none.
    """

    rows: DataFrame
    keys: Sequence[str]
    member: str
    tile: int
    long: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        member: str,
        pair_cost: int = 1,
        row_weight: Column | None = None,
    ) -> GroupedRows:
        """Create an instance by computing the group sizes of ``df``, which every method rereads.

        A higher ``pair_cost`` shrinks the tiles. Each row counts as ``row_weight`` rows of a tile.
        """
        tile_size = get_tile_size(df.sparkSession, pair_cost)
        size = (count("*") if row_weight is None else F.sum(row_weight)).alias("_size")
        oversized = df.groupBy(*keys).agg(size).filter(col("_size") > tile_size)
        return cls(
            df,
            keys,
            member,
            tile_size,
            None if oversized.isEmpty() else materialize(oversized),
        )

    def with_rows(self, df: DataFrame) -> GroupedRows:
        """Return a copy with new rows for the same groups and members, keeping the tiling."""
        return replace(self, rows=df)

    def narrowed(self, df: DataFrame) -> GroupedRows:
        """Like :meth:`of`, for rows whose groups are known to be no larger than the current ones."""
        if self.long is None:
            return self.with_rows(df)
        return GroupedRows.of(df, self.keys, self.member)

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Split the rows into those of groups that fit a tile and those of any oversized groups."""
        if self.long is None:
            return self.rows, None
        small_df, oversized_df = (
            skew_join(self.rows, self.long, self.keys, how) for how in ("anti", "semi")
        )
        return small_df, oversized_df

    @property
    def tile_keys(self) -> list[str]:
        """The columns that identify a tile within a group. Empty if no group is oversized."""
        return [] if self.long is None else ["_low", "_high"]

    def bundles(self) -> DataFrame:
        """Collect a ``bundle`` of up to roughly one tile of rows per group and salt (``piece``)."""
        row_struct = struct(*self.rows.drop(*self.keys).columns)
        buckets = self._in_pieces().groupBy(*self.keys, col("_piece").alias("piece"))
        return buckets.agg(collect_list(row_struct).alias("bundle"))

    def with_later(
        self, columns: Sequence[str], by: Sequence[str] = (), within: Sequence[str] = ()
    ) -> DataFrame:
        """Add ``later_<column>`` arrays with the values of the higher members in each row's group.

        A row of an oversized group appears once per tile, with that tile's part of the arrays. Only
        rows that match on the ``by`` and ``within`` columns are combined. The result is partitioned
        by the keys, ``by`` and the ``tile_keys``. The collected values must not be null.
        """
        partition_cols = [*self.keys, *by, *self.tile_keys]
        desc_window = Window.partitionBy(*partition_cols, *within).orderBy(
            desc(self.member)
        )
        preceding_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)

        def collect_later(name: str) -> Column:
            if self.long is None:
                return collect_list(name).over(preceding_window)
            low_values, high_values = (
                collect_list(when(col("_piece") == col(tile_key), col(name))).over(
                    preceding_window
                )
                for tile_key in self.tile_keys
            )
            return when(col("_piece") == col("_low"), high_values).otherwise(low_values)

        df = repartition_by_keys(
            self.rows if self.long is None else self._in_tiles(), *partition_cols
        )
        return df.withColumns(
            {f"later_{name}": collect_later(name) for name in columns}
        ).drop("_piece")

    def pairs(self) -> DataFrame:
        """Self-join each group, suffixing non-key columns ``_a`` (lower member) and ``_b``."""
        df, join_keys = self.rows, list(self.keys)
        pair_filter = col(f"{self.member}_a") < col(f"{self.member}_b")
        if self.long is not None:
            df = self._in_tiles()
            join_keys = [*join_keys, *self.tile_keys]
            pair_filter &= col("_piece_a") + col("_piece_b") == col("_low") + col(
                "_high"
            )
        df = repartition_by_keys(df, *join_keys).hint("merge")
        paired = add_column_suffix(df, "_a", keep=join_keys).join(
            add_column_suffix(df, "_b", keep=join_keys), join_keys
        )
        return paired.filter(pair_filter).drop("_low", "_high", "_piece_a", "_piece_b")

    def score_pairs(self, scorer: PairScorer, score_schema: str) -> DataFrame:
        """Score all pairs per tile, returning the keys, both members and ``score_schema`` (DDL).

        ``scorer(table, left_idx, right_idx)`` receives a tile and the row indices of its pairs, and
        returns one array per score column.
        """
        keys, member = list(self.keys), self.member

        def score_tile(table: pa.Table) -> pa.Table:
            table = table.sort_by(member)
            salt, low, high = (
                table[name].to_numpy() for name in ("_piece", "_low", "_high")
            )
            left_idx, right_idx = np.triu(
                salt[:, None] + salt == low + high, 1
            ).nonzero()
            id_cols = {key: table[key].take(left_idx) for key in keys}
            id_cols[f"{member}_a"], id_cols[f"{member}_b"] = map(
                table[member].take, (left_idx, right_idx)
            )
            return pa.table({**id_cols, **scorer(table, left_idx, right_idx)})

        ids_df = self.rows.selectExpr(
            *keys, f"{member} AS {member}_a", f"{member} AS {member}_b"
        )
        tile_cols = [*keys, "_low", "_high"]
        tiles = repartition_by_keys(self._in_tiles(), *tile_cols).groupBy(*tile_cols)
        return tiles.applyInArrow(
            score_tile, f"{ids_df.schema.toNullable().toDDL()}, {score_schema}"
        )

    def pair_counts(
        self,
        min_count: int,
        weight: str | None = None,
        max_excluded: int | None = None,
        rare_first: bool = False,
    ) -> DataFrame:
        """Return the member pairs shared by at least ``min_count`` groups, with that count as ``n``.

        With a ``weight`` column, ``dot`` sums the products of the two members' weights. Callers that
        do not need pairs found only in the few largest groups can set ``max_excluded`` to skip that
        many during pair generation. Set ``rare_first`` if members are numbered from rarest to most
        frequent: pairs are then counted in the lower member's partition, which shuffles far less.
        """
        remaining, largest, n_largest = self.set_aside(max_excluded or min_count - 1)
        aggregates = [count("*").alias("n")]
        if weight:
            aggregates.append(
                F.sum(col(f"{weight}_a") * col(f"{weight}_b")).alias("dot")
            )
        pair_cols = f"{self.member}_a", f"{self.member}_b"
        if rare_first:
            pairs = remaining._pairs_in_lanes(
                [self.member, weight] if weight else [self.member]
            )
            counts = pairs.groupBy("_lane", *pair_cols).agg(*aggregates).drop("_lane")
        else:
            counts = remaining.pairs().groupBy(*pair_cols).agg(*aggregates)
        if largest is not None:
            candidates = counts.filter(col("n") >= min_count - n_largest)
            counts = add_shared_group_counts(
                candidates, largest, self.keys, self.member, weight
            )
        return counts.filter(col("n") >= min_count)

    def holders(self, target_pairs: DataFrame) -> DataFrame:
        """Join each row of ``target_pairs`` to the keys of every group containing both members.

        ``target_pairs`` has the lower member in ``<member>_a`` and the higher in ``<member>_b``.
        """
        col_a = f"{self.member}_a"
        col_b = f"{self.member}_b"
        remaining, largest, _ = self.set_aside(MAX_BITMASK_GROUPS)
        matched = skew_join(
            remaining.pairs().select(*self.keys, col_a, col_b),
            target_pairs,
            [col_a, col_b],
        )
        if largest is None:
            return matched
        members = largest.select(*self.keys, self.member)
        matched_a = skew_join(
            add_column_suffix(members, "_a", self.keys), target_pairs, col_a
        )
        members_b = add_column_suffix(members, "_b", self.keys)
        return matched.unionByName(
            matched_a.join(members_b, [*self.keys, col_b], "semi")
        )

    def set_aside(self, limit: int) -> tuple[GroupedRows, DataFrame | None, int]:
        """Exclude up to ``limit`` largest groups; return the rest, their rows and the group count."""
        if self.long is None or limit < 1:
            return self, None, 0
        by_size = self.long.orderBy(desc("_size"), *self.keys).select(*self.keys)
        largest_keys, stats = materialize_with(
            by_size.limit(min(limit, MAX_BITMASK_GROUPS)), n=count("*")
        )
        remaining, largest = (
            self.rows.join(broadcast(largest_keys), list(self.keys), how)
            for how in ("anti", "semi")
        )
        return self.with_rows(remaining), largest, stats["n"]

    def _pairs_in_lanes(self, columns: Sequence[str]) -> DataFrame:
        """Generate the ``columns`` of :meth:`pairs` in the lower member's partition (``_lane``).

        A tile sends each partition one list, starting at the first member of that partition.
        """
        group_sizes = self.rows.groupBy(*self.keys).count()
        n_pairs = group_sizes.agg(F.sum(col("count") ** 2 / 2)).first()[0] or 0
        n_partitions = get_num_partitions(
            self.rows.sparkSession, n_pairs / _PAIRS_PER_BUCKET
        )
        partition_id = (
            pmod(xxhash64(self.member), lit(n_partitions)).cast("int").alias("_lane")
        )
        tile_cols = [*self.keys, "_low", "_high"]
        entries = sort_array(
            collect_list(struct(*columns, "_piece", partition_id))
        ).alias("_entries")
        tiles = (
            repartition_by_keys(self._in_tiles(), *tile_cols)
            .groupBy(*tile_cols)
            .agg(entries)
        )
        array_cols = {name: col("_entries")[name] for name in columns}
        # In a tile of two salt buckets, only pair members from different buckets.
        array_cols["_piece"] = when(col("_low") != col("_high"), col("_entries._piece"))
        with_arrays = tiles.withColumns(array_cols | {"_lanes": col("_entries._lane")})
        replicated = with_arrays.withColumn(
            "_lane", expr("explode(array_distinct(slice(_lanes, 1, size(_lanes) - 1)))")
        )
        start = expr("int(array_position(_lanes, _lane))")
        tails = [
            F.slice(name, start, F.size("_lanes")).alias(name) for name in array_cols
        ]
        shuffled = replicated.select("_lane", *tails).repartitionById(
            n_partitions, "_lane"
        )

        col_a = f"{self.member}_a"
        col_b = f"{self.member}_b"
        lower_members = shuffled.select("*", posexplode(self.member).alias("_i", col_a))
        local_members = lower_members.filter(
            pmod(xxhash64(col_a), lit(n_partitions)) == col("_lane")
        )
        pairs = local_members.select("*", posexplode(self.member).alias("_j", col_b))
        valid_pairs = pairs.filter(
            "_i < _j AND (_piece IS NULL OR _piece[_i] != _piece[_j])"
        )
        index_cols = {"a": "_i", "b": "_j"}.items()
        value_exprs = [
            f"{name}[{idx}] AS {name}_{side}"
            for name in columns
            for side, idx in index_cols
        ]
        return valid_pairs.selectExpr("_lane", *value_exprs)

    def _in_pieces(self) -> DataFrame:
        """Add each row's salt (``_piece``) and its group's number of salt buckets (``_pieces``)."""
        if self.long is None:
            return self.rows.selectExpr("*", "1L AS _pieces", "0L AS _piece")
        n_salts = coalesce(ceil(col("_size") / self.tile), lit(1))
        return skew_join(self.rows, self.long, self.keys, "left").select(
            *self.rows.columns,
            n_salts.alias("_pieces"),
            pmod(xxhash64(self.member), n_salts).alias("_piece"),
        )

    def _in_tiles(self) -> DataFrame:
        """Replicate each row to every tile (``_low``, ``_high``) containing its salt ``_piece``."""
        if self.long is None:
            return self.rows.selectExpr(
                "*", "0L AS _piece", "0L AS _low", "0L AS _high"
            )
        replicated = self._in_pieces().withColumn(
            "_other", explode_salts(col("_pieces"))
        )
        tile_coords = {
            "_low": least("_piece", "_other"),
            "_high": greatest("_piece", "_other"),
        }
        return replicated.withColumns(tile_coords).drop("_other", "_pieces")


def add_shared_group_counts(
    counts: DataFrame,
    df: DataFrame,
    keys: Sequence[str],
    member: str,
    weight: str | None = None,
) -> DataFrame:
    """Add the contribution of a few extra groups to pair counts, without generating their pairs.

    ``df`` may contain up to ``MAX_BITMASK_GROUPS`` groups. Each group is assigned one bit, each
    member gets a bitmask of its groups, and a pair's shared groups are the AND of its two bitmasks.
    """
    groups = df.select(*keys).distinct().repartition(1)
    group_bits, stats = materialize_with(
        groups.withColumn("_bit", monotonically_increasing_id().cast("int")),
        n=count("*"),
    )
    agg_exprs = ["bit_or(shiftleft(1L, _bit)) AS _bits"]
    update_exprs = {"n": "n + zeroifnull(bit_count(_bits_a & _bits_b))"}
    if weight:
        used_bits = range(stats["n"])
        agg_exprs += [
            f"max(IF(_bit = {bit}, {weight}, NULL)) AS _weight{bit}"
            for bit in used_bits
        ]
        products = [f"zeroifnull(_weight{bit}_a * _weight{bit}_b)" for bit in used_bits]
        update_exprs["dot"] = " + ".join(["dot", *products])
    bitmasks = (
        df.join(broadcast(group_bits), list(keys))
        .groupBy(member)
        .agg(*map(expr, agg_exprs))
    )
    select_exprs = [
        f"{update_exprs.get(name, name)} AS {name}" for name in counts.columns
    ]
    return join_pair_details(counts, materialize(bitmasks), member, "left").selectExpr(
        *select_exprs
    )
