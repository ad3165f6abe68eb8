"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.operators.skew import null_safe_join
from tillflow.scratch import Materializer, materialize


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    n: int,
    rank_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return the rows ranked in the top `n` of their group by `measure`, with the rank in `rank_col`.

    Ties share a rank and are all kept; nulls rank last. Rows are first filtered to the top `n` within
    each Spark partition, and global ranks are derived from the value counts of those candidates. This
    avoids shuffling a whole group to one task, even if all its rows are tied.
    """
    sort_order = F.desc_nulls_last(measure)
    local_rank = F.rank().over(
        Window.partitionBy("_task", *group_cols).orderBy(sort_order)
    )
    ranked = df.withColumn("_task", F.spark_partition_id()).withColumn(
        rank_col, local_rank
    )
    candidates = materializer(ranked.filter(F.col(rank_col) <= n).drop(rank_col))

    join_keys = ["_task", *group_cols, measure]
    group_window = Window.partitionBy(*group_cols).orderBy(sort_order)
    cumulative_count = F.sum("_tied").over(group_window)
    tie_count = F.sum("_tied").over(
        group_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    top_values = (
        candidates.groupBy(*join_keys)
        .agg(F.count("*").alias("_tied"))
        .withColumn(rank_col, cumulative_count - tie_count + 1)
        .filter(F.col(rank_col) <= n)
        .select(*join_keys, F.col(rank_col).cast("int"))
    )
    return null_safe_join(candidates, top_values, join_keys).drop("_task")
