"""Join and partitioning helpers that mitigate data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.hashing import hash_to_unit_interval
from tillflow.scratch import materialize
from tillflow.session import get_parallelism, shuffle_tasks

# A single task can comfortably sort or buffer a group of up to this size.
ROWS_PER_TASK = 100_000

# Expected sample count for a key at the hot-key threshold; enough to distinguish hot keys from cold ones.
_SAMPLE_HITS_AT_LIMIT = 100
_MAX_SALTED_KEYS = 200


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the key columns from `left`.

    Adaptive query execution (AQE) only splits a skewed partition when both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A regular join breaks that condition
    whenever one side was just grouped by the key. Null-safe keys are hashed differently, so Spark can
    always split this join, or broadcast a side that turns out to be small at runtime.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    return left.join(right.withColumnsRenamed(aliases), F.expr(condition), how).drop(
        *aliases.values()
    )


def lookup_join(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join facts to a dimension with one row per key, relying on AQE to handle skew. Null keys never match."""
    return null_safe_join(facts, dimension.filter(f"{key} IS NOT NULL"), [key], how)


def salted_lookup(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    hot: Sequence[object] | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Like `lookup_join`, but salted. Use when `facts` is cheap to scan twice or its hot keys are passed in `hot`.

    Fact rows with a hot key are distributed across the join's tasks, and that key's few dimension rows are
    replicated for each salt value. With no hot keys this is a regular join, which avoids reshuffling a
    dimension that was just deduplicated by the key. `also_on` lists additional join keys.
    """
    hot = hot_keys(facts, key) if hot is None else hot
    keys = [key, *also_on]
    dimension_cols = [
        name
        for name in dimension.columns
        if name not in keys and how not in ("semi", "anti")
    ]
    if not hot:
        return facts.join(dimension, keys, how).select(*facts.columns, *dimension_cols)

    is_hot = F.col(key).isNull() | F.col(key).isin(
        [value for value in hot if value is not None]
    )
    num_salts = F.when(is_hot, shuffle_tasks(facts.sparkSession)).otherwise(1)
    # Salting by input partition ID spreads even identical rows and is deterministic across task retries.
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_dimension, [*keys, "_salt"], how).select(
        *facts.columns, *dimension_cols
    )


def hot_keys(
    rows: DataFrame, key: str, unique: str | None = None, max_rows: int = ROWS_PER_TASK
) -> list[object]:
    """Return the values of `key`, including null, estimated by sampling to occur in more than `max_rows` rows.

    The result only affects how a join is distributed, never its output. Only the most frequent values are
    returned, because Spark can split any others once the join is salted. If a `unique` column is given,
    rows are sampled by its hash, a filter that Spark can push below a deduplication on that column.
    """
    fraction = min(_SAMPLE_HITS_AT_LIMIT / max_rows, 1.0)
    sample = (
        rows.filter(hash_to_unit_interval(unique) < fraction)
        if unique
        else rows.select(key).sample(fraction, seed=0)
    )
    key_counts = sample.groupBy(key).count()
    hot_key_counts = key_counts.filter(F.col("count") > max_rows * fraction).orderBy(
        F.desc("count")
    )
    return [value for value, _ in hot_key_counts.take(_MAX_SALTED_KEYS)]


def split_large_groups(
    rows: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into (small, large) by group size, where small groups have at most `max_rows` rows.

    The second result is None if there are no large groups, so the caller can skip its more expensive path.
    """
    large_keys = materialize(
        rows.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    if large_keys.isEmpty():
        return rows, None
    return null_safe_join(rows, large_keys, [key], "anti"), null_safe_join(
        rows, large_keys, [key], "semi"
    )


def assign_range_slices(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows by `order_by` into similarly sized slices, adding the partition ID as `_slice`.

    Range boundaries are sampled and could change on recomputation, so the result is materialized.
    """
    return materialize(
        rows.repartitionByRange(*order_by).withColumn("_slice", F.spark_partition_id())
    )


def ensure_parallelism(df: DataFrame, *partition_cols: Column) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it already has enough partitions."""
    num_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(num_partitions, *partition_cols)
        if df.rdd.getNumPartitions() < num_partitions
        else df
    )
