"""Collapsing each key's history into periods of unchanged state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.skew import (
    ROWS_PER_TASK,
    null_safe_join,
    assign_range_slices,
    split_large_groups,
)


def build_state_periods(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    state_cols: Sequence[str],
    max_rows: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each key's first row and every row where `state_cols` change, using null-safe comparison.

    `period_number` numbers a key's periods from 1. `next` holds the `order_by` and `state_cols` values of
    the following period and is null for the last. Rows of one key that tie on `order_by` must be duplicates.
    Keys with more than `max_rows` rows are distributed across multiple tasks.
    """
    small_groups, large_groups = split_large_groups(
        df.select(key, *order_by, *state_cols), key, max_rows
    )
    periods = _periods_within_groups(small_groups, [key], order_by, state_cols)
    if large_groups is not None:
        periods = periods.unionByName(
            _periods_across_slices(large_groups, key, order_by, state_cols)
        )
    return periods


def _periods_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    state_cols: Sequence[str],
) -> DataFrame:
    """Build the periods of each group. An optional `_state_before` column supplies the group's initial state."""
    history_window = Window.partitionBy(*group_cols).orderBy(*order_by)
    previous_state = F.lag(F.struct(*state_cols)).over(history_window)
    if "_state_before" in df.columns:
        previous_state = F.coalesce(previous_state, "_state_before")
    return (
        df.withColumn("_unchanged", F.struct(*state_cols).eqNullSafe(previous_state))
        .filter("NOT _unchanged")
        .select(
            *group_cols,
            *order_by,
            *state_cols,
            F.row_number().over(history_window).cast("bigint").alias("period_number"),
            F.lead(F.struct(*order_by, *state_cols)).over(history_window).alias("next"),
        )
    )


def _periods_across_slices(
    df: DataFrame, key: str, order_by: Sequence[str], state_cols: Sequence[str]
) -> DataFrame:
    """Build periods per slice in parallel, then reconcile slice boundaries using one summary row per slice."""
    group_cols = [key, "_slice"]
    slice_window = Window.partitionBy(key).orderBy("_slice")
    sliced = assign_range_slices(df.distinct(), [key, *order_by])

    prior_states = (
        sliced.groupBy(*group_cols)
        .agg(F.max_by(F.struct(*state_cols), F.struct(*order_by)).alias("last_state"))
        .select(
            *group_cols, F.lag("last_state").over(slice_window).alias("_state_before")
        )
    )
    periods = _periods_within_groups(
        null_safe_join(sliced, prior_states, group_cols),
        group_cols,
        order_by,
        state_cols,
    )

    slice_boundaries = (
        periods.groupBy(*group_cols)
        .agg(
            F.count("*").alias("periods"),
            F.min(F.struct(*order_by, *state_cols)).alias("first_period"),
        )
        .select(
            *group_cols,
            (F.sum("periods").over(slice_window) - F.col("periods")).alias(
                "_periods_before"
            ),
            F.lead("first_period").over(slice_window).alias("_period_after"),
        )
    )
    return null_safe_join(periods, slice_boundaries, group_cols).select(
        key,
        *order_by,
        *state_cols,
        (F.col("period_number") + F.col("_periods_before")).alias("period_number"),
        F.coalesce("next", "_period_after").alias("next"),
    )
