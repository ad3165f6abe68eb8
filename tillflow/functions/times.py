"""Conversions to and from UTC TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_utc_ntz(timestamp_column: str) -> Column:
    """Convert a TIMESTAMP column to TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({timestamp_column}), {_EPOCH})"
    )


def epoch_micros(ntz_column: str) -> Column:
    """Convert a UTC TIMESTAMP_NTZ column to microseconds since the Unix epoch."""
    return F.expr(f"({ntz_column} - {_EPOCH}) div INTERVAL '0.000001' SECOND")
