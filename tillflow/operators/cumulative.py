"""Running totals and exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.skew import null_safe_join, assign_range_slices

# Log-scale bucketing: values in the same slice have magnitudes within about 0.4% of each other.
_SLICES_PER_E_FOLD = 256


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add `<name>_before`, the sum over all preceding rows, and `<name>_total` for each amount.

    `order_by` must order the rows uniquely, with no ties.
    """
    return _running_totals_by_slice(
        assign_range_slices(df, order_by), [], order_by, amounts
    )


def value_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the distribution of a non-null numeric column, with one row per group and distinct value.

    `rows_equal` counts the rows with that value, `rows_before` counts the rows with a smaller value,
    and `rows_total` is the size of the group.
    """
    numeric_value = F.col(value_col).cast("double")
    value_counts = (
        df.groupBy(*group_cols, value_col)
        .agg(F.count("*").alias("rows_equal"))
        .withColumn(
            "_slice",
            F.floor(
                F.signum(numeric_value)
                * F.log1p(F.abs(numeric_value))
                * _SLICES_PER_E_FOLD
            ),
        )
    )
    return _running_totals_by_slice(
        value_counts, group_cols, [value_col], {"rows": F.col("rows_equal")}
    )


def ranked_percentile(value_col: str, percentile: str) -> Column:
    """Build an aggregate over `value_ranks` output for an exact, linearly interpolated percentile, such as "0.9"."""
    numerator, denominator = Decimal(percentile).as_integer_ratio()
    # Scale positions by the denominator so they can be compared as integers.
    target_pos = (F.col("rows_total") - 1) * numerator
    start_pos = F.col("rows_before") * denominator
    lower = F.max(F.when(start_pos <= target_pos, F.col(value_col)))
    upper = F.max(F.when(start_pos < target_pos + denominator, F.col(value_col)))
    return lower + (upper - lower) * (
        (F.max("rows_total") - 1) * F.lit(Decimal(percentile)) % 1
    )


def _running_totals_by_slice(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Compute running totals per slice in parallel, then offset them by the sum of the group's preceding slices."""
    group_window = Window.partitionBy(*group_cols)
    preceding_slices = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*group_cols, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*group_cols, "_slice")
        .agg(*(F.sum(amount).alias(f"_{name}") for name, amount in amounts.items()))
        .select(
            *group_cols,
            "_slice",
            *(
                F.sum(f"_{name}").over(preceding_slices).alias(f"{name}_before")
                for name in amounts
            ),
            *(
                F.sum(f"_{name}").over(group_window).alias(f"{name}_total")
                for name in amounts
            ),
        )
    )
    prefix_sums = {
        f"{name}_before": F.zeroifnull(f"{name}_before")
        + F.zeroifnull(F.sum(amount).over(preceding_rows))
        for name, amount in amounts.items()
    }
    return (
        null_safe_join(df, offsets, [*group_cols, "_slice"])
        .withColumns(prefix_sums)
        .drop("_slice")
    )
