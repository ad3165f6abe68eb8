"""Clustering and Z-ordering of output files for data skipping."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.scratch import materialize

CLUSTER_KEY = "_cluster_key"
ROWS_PER_FILE = 4_000_000
_MAX_BITS_PER_COLUMN = 12


def cluster(
    df: DataFrame,
    partition_by: Sequence[str],
    cluster_by: Sequence[str],
    min_files: int,
) -> DataFrame:
    """Range-partition the rows by the partition columns and then by `cluster_by`.

    Multiple numeric or date columns are combined into a Z-order value, added as `CLUSTER_KEY`. A row
    hash breaks ties, so a skewed value is spread over several files rather than sent to one task.
    """
    tiebreaker = F.xxhash64(*df.columns)
    if len(cluster_by) == 1 and min_files == 1:
        return df.repartitionByRange(*partition_by, *cluster_by, tiebreaker)

    df = materialize(df)
    num_files = max(min_files, math.ceil(df.count() / ROWS_PER_FILE))
    if len(cluster_by) == 1:
        return df.repartitionByRange(num_files, *partition_by, *cluster_by, tiebreaker)
    return with_z_order(df, cluster_by, num_files).repartitionByRange(
        num_files, *partition_by, CLUSTER_KEY, tiebreaker
    )


def with_z_order(df: DataFrame, columns: Sequence[str], num_files: int) -> DataFrame:
    """Add a Z-order `CLUSTER_KEY`, so rows with similar values in all `columns` sort close together.

    The key interleaves the bits of each value's quantile bucket rather than of the raw value, so outliers
    and differing scales do not let one column dominate. Buckets are found by a binary search that alternates
    between columns: each comparison halves one column's range and appends one bit to the key.
    """
    bits_per_col = min(
        math.ceil(math.log2(num_files) / len(columns)) + 2,
        _MAX_BITS_PER_COLUMN,
        63 // len(columns),
    )
    num_buckets = 2**bits_per_col
    dtypes = dict(df.dtypes)
    numeric_cols = [
        (F.unix_date(name) if dtypes[name] == "date" else F.col(name)).cast("double")
        for name in columns
    ]
    probabilities = [i / num_buckets for i in range(1, num_buckets)]
    quantiles = (
        df.select(*numeric_cols)
        .toDF(*columns)
        .approxQuantile(list(columns), probabilities, 0.25 / num_buckets)
    )
    bucket_specs = {
        f"_cell_{name}": (
            value,
            F.expr(f"array({', '.join(f'{bound!r}D' for bound in bounds)})"),
        )
        for name, value, bounds in zip(columns, numeric_cols, quantiles)
        if bounds
    }

    keyed = df.withColumns(
        {CLUSTER_KEY: F.lit(0).cast("bigint"), **dict.fromkeys(bucket_specs, F.lit(0))}
    )
    for step in (2**i for i in reversed(range(bits_per_col))):
        for bucket, (value, bounds) in bucket_specs.items():
            bit = F.when(
                value > F.element_at(bounds, F.col(bucket) + step), 1
            ).otherwise(0)
            keyed = keyed.withColumns(
                {
                    bucket: F.col(bucket) + bit * step,
                    CLUSTER_KEY: F.col(CLUSTER_KEY) * 2 + bit,
                }
            )
    return keyed.drop(*bucket_specs)
