"""Operators on daily time series. A series has at most one row per day, so its date range bounds its size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_missing_days(daily: DataFrame, date_col: str) -> DataFrame:
    """Add a row for each missing date between the first and last dates, with 0 in all other columns."""
    row_date = F.col(date_col)
    fill_end_date = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), row_date
    )
    measure_cols = [name for name in daily.columns if name != date_col]
    return (
        daily.withColumn("_until", fill_end_date)
        .withColumn(
            "_day", F.explode(F.sequence(F.unix_date(date_col), F.unix_date("_until")))
        )
        .withColumn("_day", F.date_from_unix_date("_day"))
        .select(
            F.col("_day").alias(date_col),
            *(
                F.when(F.col("_day") == row_date, F.col(name)).otherwise(0).alias(name)
                for name in measure_cols
            ),
        )
    )


def as_of_join(
    daily: DataFrame, changes: DataFrame, key: str, date_col: str
) -> DataFrame:
    """Join each row of `daily` to the latest change for its key on or before its date.

    Both inputs have one row per key and date. They are unioned and forward-filled instead of
    range-joined, so the cost is linear regardless of how often a key changes.
    """
    value_cols = [name for name in changes.columns if name not in (key, date_col)]
    timeline = daily.withColumn("_asks", F.lit(True)).unionByName(
        changes.select(
            key,
            date_col,
            F.struct(*value_cols).alias("_change"),
            F.lit(False).alias("_asks"),
        ),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy(key)
        .orderBy(date_col, "_asks")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "_change", F.last("_change", ignorenulls=True).over(fill_window)
        )
        .filter("_asks")
        .select(*daily.columns, "_change.*")
    )
