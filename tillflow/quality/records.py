"""Data quality checks on raw records before cleaning."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.layers.silver import PARSERS, is_complete
from tillflow.operators.unions import labelled_union
from tillflow.schemas import VERSION_COLUMNS, Source, TableSpec

QUARANTINE = TableSpec(
    "quarantine",
    {
        "source_name": "string",
        "source_file": "string",
        "line_no": "bigint",
        "landed_at": "timestamp_ntz",
        "record_id": "string",
        "record": "string",
        "faults": "array<struct<column_name:string,reason:string,raw_value:string>>",
    },
)


def find_invalid_records(records: DataFrame, source: Source) -> DataFrame:
    """Return quarantine rows for bronze records that cleaning drops or cannot fully parse.

    `record` holds the full record as JSON. Each entry in `faults` is a 'missing' critical field or a
    'malformed' date or amount. Superseded versions are included; records loaded twice are deduplicated.
    """
    checks = []
    for name in source.critical:
        raw_value = F.col(name)
        reason = F.when(raw_value.isNull(), "missing")
        if parser := PARSERS[source.name].get(name):
            reason = reason.when(parser(raw_value).isNull(), "malformed")
        checks.append((name, reason))

    check_results = F.array(
        *(
            F.struct(
                F.lit(name).alias("column_name"),
                reason.alias("reason"),
                F.col(name).alias("raw_value"),
            )
            for name, reason in checks
        )
    )
    return (
        records.filter(F.coalesce(*(reason for _, reason in checks)).isNotNull())
        .select(*source.columns, *VERSION_COLUMNS)
        .distinct()
        .select(
            F.lit(source.name).alias("source_name"),
            *(F.col(name).alias(name.lstrip("_")) for name in VERSION_COLUMNS),
            F.col(source.key).alias("record_id"),
            F.to_json(F.struct(*source.columns), {"ignoreNullFields": "false"}).alias(
                "record"
            ),
            F.filter(check_results, lambda result: result.reason.isNotNull()).alias(
                "faults"
            ),
        )
    )


def reconcile_row_counts(
    records: DataFrame, source: Source, silver_row_count: int
) -> DataFrame:
    """Return one row that breaks down the bronze row count into incomplete, superseded and silver rows."""
    complete = is_complete(source)
    silver_count = F.lit(silver_row_count).cast("bigint")
    return records.agg(
        F.count("*").alias("bronze_rows"),
        F.count_if(~complete).alias("incomplete_rows"),
        (F.count_if(complete) - silver_count).alias("superseded_rows"),
        silver_count.alias("silver_rows"),
    )


def find_inconsistent_loads(records: DataFrame) -> DataFrame:
    """Return source files with duplicate line numbers in bronze, or with gaps before the last loaded line."""
    distinct_line_count = F.count_distinct("_line_no")
    return (
        records.groupBy(F.col("_source_file").alias("source_file"))
        .agg(
            F.min("_landed_at").alias("landed_at"),
            distinct_line_count.alias("lines_loaded"),
            (F.count("*") - distinct_line_count).alias("surplus_copies"),
            F.greatest(F.max("_line_no") - distinct_line_count, F.lit(0)).alias(
                "missing_lines"
            ),
        )
        .filter("surplus_copies > 0 OR missing_lines > 0")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute null, blank, padded and exact distinct counts and the maximum length for each column of each table.

    Each table is scanned once. Values are pre-aggregated before the shuffle, and each distinct value is checked once.
    """
    value_counts = (
        labelled_union(
            "table_name", {name: _unpivot_columns(df) for name, df in tables.items()}
        )
        .groupBy("table_name", "column_name", "value")
        .agg(F.sum("copies").alias("copies"))
    )
    return value_counts.groupBy("table_name", "column_name").agg(
        F.expr("sum(copies) AS row_count"),
        F.expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
        F.expr("sum(if(trim(value) = '', copies, 0)) AS blank_count"),
        F.expr("sum(if(trim(value) NOT IN ('', value), copies, 0)) AS padded_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )


def _unpivot_columns(df: DataFrame) -> DataFrame:
    """Unpivot to one row per value, plus a zero-count placeholder per column so empty tables are still profiled."""
    string_df = df.selectExpr(
        *(f"cast({name} AS string) AS {name}" for name in df.columns)
    )
    unpivoted = string_df.unpivot([], df.columns, "column_name", "value").withColumn(
        "copies", F.lit(1)
    )
    placeholders = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)).alias("column_name")
    )
    return unpivoted.unionByName(
        placeholders.withColumn("copies", F.lit(0)), allowMissingColumns=True
    )
