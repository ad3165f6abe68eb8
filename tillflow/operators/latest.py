"""Deduplication to the latest record per key. Older versions are dropped before the shuffle, so hot keys are cheap."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `version_cols`, regardless of input order."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(F.desc, version_cols))
    return (
        df.withColumn("_age", F.row_number().over(latest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def latest_with_summary(
    df: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
    **aggregates: Column
) -> DataFrame:
    """Like `keep_latest`, with aggregates over all versions of the key computed in the same pass."""
    value_cols = [
        name for name in df.columns if name not in {*keys, *version_cols, *aggregates}
    ]
    return (
        df.groupBy(*keys)
        .agg(
            F.max(F.struct(*version_cols, *value_cols)).alias("_latest"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_latest.*", *aggregates)
    )
