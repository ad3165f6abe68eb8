"""Deterministic, hash-based pseudorandom values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hash_to_unit_interval(value: Column | str, seed: int = 0) -> Column:
    """Hash a value and a seed to a deterministic pseudorandom number between 0 and 1."""
    return F.xxhash64(F.lit(seed), value) / 2.0**64 + 0.5
