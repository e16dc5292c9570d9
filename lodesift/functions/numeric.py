"""Column expressions for numbers and timestamps."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    log2,
    rint,
    shiftrightunsigned,
    try_multiply,
    unix_seconds,
    xxhash64,
    year,
)

# Round scores before comparing them, so floating-point summation order cannot affect rankings.
RANKING_DECIMALS = 9

_SECONDS_PER_DAY = 86_400


def is_finite(value: Column | str) -> Column:
    """Return whether a value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < math.inf


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to ``RANKING_DECIMALS`` places, using doubles because decimals are slow."""
    scale = lit(10.0**RANKING_DECIMALS)
    return rint(try_multiply(score, scale)) / scale


def score_desc(score: Column | str) -> Column:
    """Return a descending sort expression that treats floating-point noise in scores as ties."""
    return round_for_ranking(score).desc()


def frequency_bucket(count: Column | str) -> Column:
    """Map a positive count to a log-scale bucket from 0 to 126, one step per increase of about 41%."""
    return floor(2 * log2(count))


def uniform_hash(*cols: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a deterministic pseudo-random number in [0, 1).

    Unlike ``rand()``, the result is stable across task retries and repartitioning.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / 2.0**53


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp, regardless of the session time zone."""
    epoch_day = floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    return year(date_from_unix_date(epoch_day))
