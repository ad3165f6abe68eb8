"""Tests for reconciling order totals with their line items, regardless of order count and size."""

import re
from functools import partial

import pytest

from tests.support import get_executed_plan, collect_rows
from tillflow.operators.skew import hot_keys
from tillflow.quality.orders import reconcile_totals

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def tables(spark):
    orders = spark.range(4).selectExpr(
        "string(id) AS order_id", "decimal(4 + id) AS total_amount"
    )
    order_id_expr = (
        "CASE WHEN id < 2 THEN string(id) WHEN id < 60 THEN '2' END AS order_id"
    )
    items = spark.range(100).selectExpr(
        order_id_expr, "string(id % 5) AS product_id", "2 AS quantity"
    )
    return (
        orders,
        items,
        spark.range(5).selectExpr("string(id) AS product_id", "decimal(2) AS price"),
    )


def test_lines_are_aggregated_only_after_repartition_sized_by_row_count(
    tables, monkeypatch
):
    monkeypatch.setattr("tillflow.session._ROWS_IN_MEMORY", 4, raising=False)
    plan = get_executed_plan(reconcile_totals(*tables))
    _, before_shuffle = re.split(
        r"Exchange hashpartitioning\(order_id#\d+, 25\), REPARTITION", plan
    )
    assert "HashAggregate" not in before_shuffle


@pytest.mark.parametrize("max_rows", [10, 100])
def test_reconciliation_is_independent_of_hot_key_threshold(
    tables, monkeypatch, max_rows
):
    monkeypatch.setattr(
        "tillflow.quality.orders.hot_keys", partial(hot_keys, max_rows=max_rows)
    )
    assert collect_rows(reconcile_totals(*tables)) == [
        ("0", 4, 1, 4, 0, "match"),
        ("1", 5, 1, 4, 1, "over"),
        ("2", 6, 58, 232, -226, "under"),
        ("3", 7, 0, None, None, "no_lines"),
    ]
