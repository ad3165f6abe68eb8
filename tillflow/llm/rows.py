"""DataFrame helpers shared by the operators: row keys, size-checked broadcasts and vocabulary cutoffs."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.scratch import materialize
from tillflow.session import session_settings

# Assumes a few fixed-width key columns per row, giving a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash. Null is treated as an empty string."""
    return F.unhex(F.substring(F.sha2(F.coalesce(text, F.lit("")), 256), 1, 32))


def row_key(documents: DataFrame) -> Column:
    """Return a hash key of `doc_id` and `text`, which distinguishes rows even when ids are null or duplicated."""
    doc_id = F.coalesce(documents["doc_id"].cast("string"), F.lit(""))
    return digest(F.concat_ws(":", doc_id, documents["text"]))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Materialize a table of short keys and add a broadcast hint if it has at most `MAX_BROADCAST_ROWS` rows.

    Broadcasting avoids shuffling document text when the table is joined to a corpus. Larger tables
    fall back to a shuffle join.
    """
    materialized = materialize(keys)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def exclude_rows(documents: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is not in `excluded_keys`, preserving all columns."""
    return _join_on_row_key(documents, excluded_keys, "anti")


def include_rows(documents: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in `included_keys`, preserving all columns."""
    return _join_on_row_key(documents, included_keys, "semi")


def count_cutoff(counts: DataFrame, max_rows: int) -> int:
    """Return the smallest cutoff such that at most `max_rows` rows have `n > cutoff`.

    Only the histogram of `n` is collected, and it has at most sqrt(2 * sum(n)) rows.
    """
    cumulative_rows = 0
    for count, n_rows in counts.groupBy("n").count().orderBy(F.desc("n")).collect():
        cumulative_rows += n_rows
        if cumulative_rows > max_rows:
            return count
    return 0


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which shuffle files are deleted once the result is stored, without waiting for JVM GC."""
    return session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def _join_on_row_key(documents: DataFrame, named: DataFrame, how: str) -> DataFrame:
    keys = broadcast_if_small(named.select("row_key"))
    return documents.join(keys, row_key(documents) == keys["row_key"], how)
