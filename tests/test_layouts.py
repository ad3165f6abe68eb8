"""Tests that storage layouts enable partition pruning and data skipping."""

import numpy as np
import pytest

from tests.support import connect_duckdb, get_executed_plan, sort_rows, collect_rows
from tillflow.queries import layouts
from tillflow.queries.crosscheck import duckdb_sql


def test_quarter_filter_uses_partition_pruning(spark, hostile_export):
    plan = get_executed_plan(layouts.orders_partition_pruning(spark, hostile_export))
    assert "DataFilters: []" in plan
    assert "PartitionFilters: [isnotnull(order_year" in plan


def test_z_order_narrows_file_ranges_on_both_columns(spark, shop_export):
    result = layouts.orders_two_column_clustering(spark, shop_export)
    expected = connect_duckdb(shop_export).sql(duckdb_sql("silver_orders"))
    assert collect_rows(result.drop("data_file")) == sort_rows(
        expected.select(*result.columns[:3]).fetchall()
    )

    pdf = result.selectExpr(
        "unix_date(order_date) AS day", "total_amount", "data_file"
    ).toPandas()
    rows_by_file = pdf.groupby("data_file")
    assert len(rows_by_file) >= 16 and rows_by_file.size().max() <= len(pdf) / 8
    for column in ("day", "total_amount"):
        values = pdf[column].dropna()
        range_coverage = [
            values.between(file_rows[column].min(), file_rows[column].max()).mean()
            for _, file_rows in rows_by_file
        ]
        assert np.mean(range_coverage) < 0.5
