"""Schema drift handling for fields that are not in a source's declared schema.

Each record stores all such fields as one JSON object in `_added_fields`, regardless of their names or
number. Silver also promotes the most frequent ones to top-level columns.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.unions import union_all
from tillflow.schemas import ADDED_FIELDS, TableSpec
from tillflow.scratch import materialize

# Fields beyond this limit remain only in `_added_fields`, so headerless files cannot bloat the schema.
MAX_PROMOTED_COLUMNS = 100


def promote_added_fields(
    df: DataFrame, target: TableSpec, existing: Collection[str] = ()
) -> DataFrame:
    """Promote added fields to string columns: the `existing` ones, then the most frequent others up to the limit.

    A name is eligible if it is a plain identifier with no case-insensitive collision with another column.
    """
    reserved_names = {
        name.lower() for name in (*target.columns, *df.columns, *existing)
    }
    name_col = F.col("name")
    names_df = df.dropna(subset=ADDED_FIELDS).select(
        F.explode(F.json_object_keys(ADDED_FIELDS)).alias("name")
    )
    top_fields = (
        names_df.filter(
            name_col.rlike(r"\A[A-Za-z][A-Za-z0-9_]*\z")
            & ~F.lower(name_col).isin(*reserved_names)
        )
        .groupBy(F.lower(name_col))
        .agg(
            F.mode(name_col, deterministic=True).alias("name"),
            F.count("*").alias("records"),
        )
        .orderBy(F.desc("records"), "name")
        .take(max(MAX_PROMOTED_COLUMNS - len(existing), 0))
    )
    columns = [*existing, *sorted(row.name for row in top_fields)]
    return (
        df.select("*", F.json_tuple(ADDED_FIELDS, *columns).alias(*columns))
        if columns
        else df
    )


def flatten_added_fields(df: DataFrame, *keys: str) -> DataFrame:
    """Flatten added fields to one row per non-null scalar, with a `field_path` such as `specs.sizes[0]`."""
    children = F.expr("""CASE left(json, 1)
           WHEN '{' THEN transform(map_entries(from_json(json, 'map<string,variant>')),
                                   entry -> (concat_ws('.', field_path, entry.key), to_json(entry.value)))
           WHEN '[' THEN transform(from_json(json, 'array<variant>'),
                                   (element, index) -> (concat(field_path, '[', index, ']'), to_json(element)))
           END""")
    is_nested = F.expr("left(json, 1) IN ('{', '[')")
    level_df = df.selectExpr(
        *keys, "string(NULL) AS field_path", f"{ADDED_FIELDS} AS json"
    )
    leaf_dfs = []
    while not leaf_dfs or not level_df.filter(is_nested).isEmpty():
        level_df = materialize(
            level_df.select(*keys, F.inline(children).alias("field_path", "json"))
        )
        leaf_dfs.append(level_df.filter(~is_nested))
    values_df = union_all(leaf_dfs).selectExpr(
        *keys, "field_path", "string(parse_json(json)) AS field_value"
    )
    return values_df.filter("field_value IS NOT NULL")
