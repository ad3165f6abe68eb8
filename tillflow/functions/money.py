"""Exact monetary arithmetic. Amounts are decimals throughout, so totals do not depend on row order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"


def rounded_ratio_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded half away from zero to two decimals; null for a zero denominator.

    Spark's decimal division already rounds its result, and double rounding can be off by a cent. Adding
    half a cent and subtracting the remainder first makes the division exact.
    """
    dividend = f"(abs({numerator}) * 200 + abs({denominator}))"
    divisor = f"(abs(nullif({denominator}, 0)) * 2)"
    sign = f"if((({numerator}) < 0) = (({denominator}) < 0), 0.01, -0.01)"
    return f"cast(cast({dividend} - {dividend} % {divisor} AS {MONEY_TOTAL}) / {divisor} * {sign} AS {MONEY_TOTAL})"


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Divide two SQL expressions, rounding half away from zero to two decimals."""
    return F.expr(rounded_ratio_sql(numerator, denominator))


def rounded_mean(column: str) -> Column:
    """Average the non-null values in a group, rounding half away from zero to two decimals."""
    return rounded_ratio(f"sum({column})", f"count({column})")


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Use as the last step before a dashboard or notebook."""
    decimal_columns = [
        name for name, data_type in df.dtypes if data_type.startswith("decimal")
    ]
    return df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_columns}
    )
