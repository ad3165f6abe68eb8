"""Change detection between two table snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def diff_snapshots(
    old_df: DataFrame,
    new_df: DataFrame,
    key: str,
    columns: Sequence[str],
    absent_is_deleted: bool = True,
) -> DataFrame:
    """Return one row per non-null key that was inserted, deleted, or updated in any of `columns`.

    `change_type` identifies the operation; `old_<column>` and `new_<column>` hold the before and after values.
    Set `absent_is_deleted` to False if `new_df` is an incremental batch, so missing keys count as unchanged.
    """
    joined_df = old_df.select(key, F.struct(*columns).alias("old")).join(
        new_df.select(key, F.struct(*columns).alias("new")),
        key,
        "full" if absent_is_deleted else "right",
    )
    change_type = F.expr(
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    )
    return joined_df.filter("old IS DISTINCT FROM new").select(
        key,
        change_type.alias("change_type"),
        *(
            F.col(f"{side}.{name}").alias(f"{side}_{name}")
            for name in columns
            for side in ("old", "new")
        ),
    )
