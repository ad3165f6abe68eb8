"""Batch key lookups that use predicate pushdown to avoid a full table scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillflow.operators.skew import null_safe_join

_MAX_RANGES = 32
_PREFIX_LENGTHS = list(range(21))


class KeySet:
    """A materialized set of keys, with a few ranges that cover the values of its first column.

    Spark pushes the range predicates down to the scan, which skips non-matching files and pages if the table
    is sorted by that column. The ranges only affect how much data is read, never the result.
    """

    def __init__(self, keys: DataFrame):
        self._keys = keys
        key_col = keys.columns[0]
        ranges = _covering_ranges(keys.select(F.col(key_col).alias("key")))
        self._within = _in_any_range(
            F.col(key_col),
            sorted(bounds for bounds in ranges if bounds.low is not None),
        )
        if any(bounds.low is None for bounds in ranges):
            self._within |= F.col(key_col).isNull()

    def rows_in(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` that match one of the keys, using null-safe equality."""
        return null_safe_join(
            df.filter(self._within), self._keys, self._keys.columns, "semi"
        )


def _covering_ranges(keys: DataFrame) -> list[Row]:
    """Return the min and max key per prefix, using the longest prefix that yields at most about `_MAX_RANGES` ranges.

    A cluster of recent IDs then shares one range, while each isolated older ID gets its own narrow range.
    """
    prefixes = keys.select("key", F.explode(F.lit(_PREFIX_LENGTHS)).alias("length"))
    counts = (
        prefixes.groupBy("length")
        .agg(F.expr("approx_count_distinct(left(string(key), length))"))
        .collect()
    )
    prefix_length = max(
        (length for length, count in counts if count <= _MAX_RANGES), default=0
    )
    by_prefix = keys.groupBy(F.expr(f"left(string(key), {prefix_length})"))
    return (
        by_prefix.agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .select("low", "high")
        .collect()
    )


def _in_any_range(key: Column, ranges: Sequence[Row]) -> Column:
    if len(ranges) <= 1:
        return key.between(ranges[0].low, ranges[0].high) if ranges else F.lit(False)
    return _in_any_range(key, ranges[: len(ranges) // 2]) | _in_any_range(
        key, ranges[len(ranges) // 2 :]
    )
