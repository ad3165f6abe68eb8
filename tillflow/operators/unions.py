"""DataFrame union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def labelled_union(
    label_col: str, dfs_by_label: Mapping[str, DataFrame] | Mapping[int, DataFrame]
) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column that identifies each row's source."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def signed_union(before: DataFrame, after: DataFrame) -> DataFrame:
    """Union `before` with `sign` -1 and `after` with `sign` 1, so that summing signed amounts gives the delta."""
    return labelled_union("sign", {-1: before, 1: after})
