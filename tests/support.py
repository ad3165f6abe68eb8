"""Test helpers for comparing results and building small input DataFrames."""

import math
from datetime import date, datetime

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillflow import Rules
from tillflow.functions.money import cast_decimals_to_double
from tillflow.queries.shop import drop_audit_columns
from tillflow.schemas import to_ddl
from tillflow.sources.deliveries import TABLE_SCHEMAS

RULES = Rules(as_of=date(2026, 1, 1))


def create_df(spark, rows, schema):
    """Create a small DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(arrow_table, struct_type)


def create_bronze_records(spark, source, rows):
    """Create bronze records numbered as consecutive lines of one file, so later rows are newer versions."""
    schema = f"{to_ddl(source.columns)}, _landed_at timestamp_ntz, _source_file string, _line_no bigint"
    bronze_rows = [
        (*row, datetime(2025, 1, 1), "file", line_no)
        for line_no, row in enumerate(rows, start=1)
    ]
    return create_df(spark, bronze_rows, schema).selectExpr(
        "*",
        f"'{source.name}' AS _source_name",
        "now() AS _ingestion_timestamp",
        "string(NULL) AS _added_fields",
    )


def collect_rows(df, *columns):
    """Collect a DataFrame as sorted tuples, optionally selecting column expressions first."""
    return sort_rows(
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    )


def collect_dashboard_rows(df):
    """Collect rows in dashboard format, with audit columns dropped and decimals cast to double."""
    return collect_rows(cast_decimals_to_double(drop_audit_columns(df)))


def sort_rows(rows):
    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows match in any order, allowing a small relative tolerance for floats."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(left, float)
                and isinstance(right, float)
                and math.isclose(left, right, rel_tol=1e-12)
            )
            assert left == right or is_close, f"{actual_row} != {expected_row}"


def connect_duckdb(export_dir):
    """Open an in-process DuckDB connection with the exported tables registered as views."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{export_dir}/{name}.parquet").create_view(name)
    return connection


def get_executed_plan(df):
    """Run a query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def simulate_interruption(*args, **kwargs):
    """Raise InterruptedError; patch this over a step to stop a job at that point."""
    raise InterruptedError
