"""Strict parsing of raw strings. Invalid values become null regardless of ANSI mode.

Spark's casts are lenient (they accept '2024-1-5 noon' as a date), so each is guarded by a regex.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillflow.functions.money import MONEY

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_int(text: Column) -> Column:
    """Parse a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse a decimal with magnitude below 1e16, rounding half away from zero to cents.

    A sign, an exponent and surrounding spaces are allowed. Values such as 1e-999999999 are replaced with
    zero before the cast, because rescaling them as decimals would stall a task for hours.
    """
    is_near_zero = text.rlike("[eE]") & (F.abs(text.try_cast("double")) < 0.001)
    return F.when(
        text.rlike(_DECIMAL_PATTERN),
        F.when(is_near_zero, "0").otherwise(text).try_cast(MONEY),
    )
