"""Equi-joins that stay balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from lodesift.scale.partitions import repartition_by_keys, repartition_by_input_size
from lodesift.scale.scratch import materialize

TILE_SIZE_CONF_KEY = "spark.lodesift.tileSize"
DEFAULT_TILE_SIZE = 1024

_TILES_PER_SALT_BUCKET = 64


def get_tile_size(spark: SparkSession, pair_cost: int = 1) -> int:
    """Return the maximum rows of one key to pair in a task, given the relative ``pair_cost``."""
    base_size = int(spark.conf.get(TILE_SIZE_CONF_KEY, str(DEFAULT_TILE_SIZE)))
    return max(2, int(base_size / pair_cost**0.5))


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the left side's hot keys.

    Spark splits a skewed partition only if both sides come directly from the join's own shuffle
    and nothing downstream relies on that shuffle. So it does not split the common "aggregate by a
    key, then join back on it" pattern. Comparing ``greatest(key, key)`` is equivalent to comparing
    the key, but decouples the join's partitioning from that of adjacent operators. A side that is
    small enough is still broadcast. ``how`` is inner, left, semi or anti.
    """
    right_keys = {key: f"_right_{key}" for key in ([on] if isinstance(on, str) else on)}
    predicates = [
        f"greatest(`{a}`, `{a}`) = greatest(`{b}`, `{b}`)"
        for a, b in right_keys.items()
    ]
    condition = " AND ".join(predicates)
    return left.join(right.withColumnsRenamed(right_keys), expr(condition), how).drop(
        *right_keys.values()
    )


def add_column_suffix(
    df: DataFrame, suffix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Add ``suffix`` to every column name not in ``keep``, to disambiguate the sides of a pair."""
    return df.toDF(*[name if name in keep else name + suffix for name in df.columns])


def join_pair_details(
    pairs: DataFrame, details: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``details`` on both ``<key>_a`` and ``<key>_b``, suffixing its columns to match."""
    for suffix in ("_a", "_b"):
        pairs = skew_join(pairs, add_column_suffix(details, suffix), key + suffix, how)
    return pairs


def symmetrize_pairs(
    pairs: DataFrame, key: str, output_cols: tuple[str, str]
) -> DataFrame:
    """Emit each ``<key>_a``, ``<key>_b`` pair in both directions as ``output_cols``, in one pass."""
    a, b = col(f"{key}_a"), col(f"{key}_b")
    directions = [
        struct(src.alias(output_cols[0]), dst.alias(output_cols[1]))
        for src, dst in ((a, b), (b, a))
    ]
    return pairs.select(inline(array(*directions)), "*").drop(f"{key}_a", f"{key}_b")


def explode_salts(n_salts: Column) -> Column:
    """Replicate a row once for each salt from 0 to ``n_salts`` - 1."""
    return explode(sequence(lit(0).cast("long"), n_salts - 1))


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], sample_hash: Column, min_rows: int = 0
) -> DataFrame:
    """Return the few keys that need salting, with their number of salt buckets as ``_pieces``.

    Sizes are estimated by sampling one row per tile using ``sample_hash``. A hot key may be missed,
    which only affects load balance, but every returned key is guaranteed at least ``min_rows`` rows.
    """
    sample = df.filter(sample_hash % get_tile_size(df.sparkSession) == 0)
    sizes = sample.groupBy(*keys).agg(F.count("*").alias("_tiles"))
    hot_keys = sizes.filter(col("_tiles") >= max(_TILES_PER_SALT_BUCKET, min_rows))
    n_salts = ceil(col("_tiles") / _TILES_PER_SALT_BUCKET)
    return broadcast(hot_keys.select(*keys, n_salts.alias("_pieces")))


def with_group_size(df: DataFrame, keys: Sequence[str], exact_below: int) -> DataFrame:
    """Add ``_size``, the number of rows with the same non-null keys, in one balanced shuffle.

    A hot key's rows are salted across tasks, and all get one estimate of at least ``exact_below``.
    """
    df = df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))
    # This hash blocks filter pushdown and column pruning, so the sample reuses the shuffles of ``df``.
    sample_hash = xxhash64(*df.columns, monotonically_increasing_id())
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if name in keys or dtype not in ("float", "double")
    ]
    with_salt_counts = df.join(
        find_hot_keys(df, keys, sample_hash, exact_below), list(keys), "left"
    )
    salted = with_salt_counts.withColumn(
        "_piece", pmod(xxhash64(*stable_cols), "_pieces")
    )
    estimate = col("_pieces") * _TILES_PER_SALT_BUCKET * get_tile_size(df.sparkSession)
    size = coalesce(estimate, F.count("*").over(Window.partitionBy(*keys, "_piece")))
    return repartition_by_input_size(salted, *keys, "_piece").select(
        *df.columns, size.alias("_size")
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], pair_cost: int = 1
) -> DataFrame:
    """Many-to-many inner join in which no task produces more than a tile of any key's output.

    AQE detects skew from input bytes, so it misses a key with modest input and very large output.
    This join salts both sides of such a key into buckets and gives each pair of buckets its own
    join key. Both inputs are read twice.
    """
    tile_size = get_tile_size(left.sparkSession, pair_cost)
    all_keys = left.select(*on, lit(True).alias("is_left")).union(
        right.select(*on, lit(False))
    )
    # A key present on only one side produces no output, but its rows must still be distributed.
    counts = count_if("is_left"), count_if(~col("is_left"))
    n_left, n_right = (greatest(count, lit(1)) for count in counts)
    hot_keys = (
        all_keys.groupBy(*on)
        .agg(
            ceil(n_left / tile_size).alias("_rows"),
            ceil(n_right / tile_size).alias("_columns"),
        )
        .filter(col("_rows") * col("_columns") > 1)
    )
    join_keys = list(on)
    if not hot_keys.isEmpty():
        hot_keys = materialize(hot_keys)
        left = _add_salt_columns(left, hot_keys, on, own="_row", other="_column")
        right = _add_salt_columns(right, hot_keys, on, own="_column", other="_row")
        join_keys += ["_row", "_column"]
    joined = repartition_by_keys(left, *join_keys).join(
        repartition_by_keys(right, *join_keys).hint("merge"), join_keys
    )
    return joined.drop("_row", "_column")


def _add_salt_columns(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], own: str, other: str
) -> DataFrame:
    """Assign each row one salt on its own side and replicate it for every salt of the other."""
    n_own_salts, n_other_salts = (coalesce(f"{axis}s", lit(1)) for axis in (own, other))
    # Floating-point sums can differ when a task is retried, and a row's salt must be deterministic.
    stable_cols = [
        name
        for name, dtype in df.dtypes
        if name in on or dtype not in ("float", "double")
    ]
    return skew_join(df, hot_keys, on, "left").select(
        *df.columns,
        pmod(xxhash64(*stable_cols), n_own_salts).alias(own),
        explode_salts(n_other_salts).alias(other),
    )


def salted_join(df: DataFrame, lookup_df: DataFrame, key: str, salt: str) -> DataFrame:
    """Inner join to a table with one row per key, salting hot keys by the ``salt`` column.

    :func:`skew_join` leaves a key in one task until it reaches hundreds of megabytes, compressed.
    This join bounds the task size up front, at the cost of reading ``df`` twice.
    """
    hot_keys = find_hot_keys(df, [key], xxhash64(key, salt))
    n_salts = coalesce("_pieces", lit(1))
    row_salt = pmod(xxhash64(salt), n_salts)
    all_salts = explode_salts(n_salts)
    left, right = (
        side.join(hot_keys, key, "left").select(
            *side.columns, salt_expr.alias("_piece")
        )
        for side, salt_expr in ((df, row_salt), (lookup_df, all_salts))
    )
    return skew_join(left, right, [key, "_piece"]).drop("_piece")
