"""Tests for the physical plan properties that the jobs rely on to scale."""

import re
from dataclasses import replace

import pytest

from tests.support import RULES, get_executed_plan, collect_rows
from tillflow.analytics.sales import units_by_period
from tillflow.functions.hashing import hash_to_unit_interval
from tillflow.layers.gold import enrich_lines, build_sold_orders
from tillflow.models import categories
from tillflow.queries.shop import Shop

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture
def shop(spark, hostile_export):
    return Shop(spark, hostile_export)


def get_shuffle_keys(plan):
    """Return the partitioning columns of each shuffle, from the last shuffle to the first."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange \w+\((.*)\), [A-Z_]+", plan)
    ]


def test_cleaning_shuffles_once_after_filtering_and_partial_deduplication(shop):
    plan = get_executed_plan(shop.orders)
    before_shuffle = plan.partition("Exchange")[2]
    assert get_shuffle_keys(plan) == [["order_id"]]
    assert re.search("WindowGroupLimit .* Partial", before_shuffle)
    assert (
        "PushedFilters: [IsNotNull(order_id)" in before_shuffle
        and "RLIKE" not in before_shuffle
    )


def test_monthly_revenue_joins_only_orders_and_line_counts(shop):
    plan = get_executed_plan(shop.monthly_revenue)
    month_keys = ["order_year", "order_month"]
    assert get_shuffle_keys(plan) == [
        month_keys,
        [*month_keys, "customer_id"],
        ["order_id"],
        ["order_id"],
    ]
    assert plan.count("FileScan") == 2 and "ReadSchema: struct<order_id:string>" in plan


def test_excluding_statuses_adds_no_scan_or_join(shop):
    plan = get_executed_plan(
        build_sold_orders(
            shop.items, shop.orders, replace(RULES, excluded_statuses=("CANCELLED",))
        )
    )
    assert (
        get_shuffle_keys(plan) == [["order_id"], ["order_id"]]
        and plan.count("FileScan") == 2
    )


def test_unskewed_line_join_reuses_order_deduplication_partitioning(shop):
    plan = get_executed_plan(units_by_period(shop.items, shop.orders, "order_date"))
    assert get_shuffle_keys(plan) == [
        ["product_id", "order_date"],
        ["order_id"],
        ["order_id"],
    ]


def test_hot_key_sampling_filter_is_pushed_below_deduplication(shop):
    plan = get_executed_plan(
        shop.orders.filter(hash_to_unit_interval("order_id") < 0.5)
    )
    after_shuffle, _, before_shuffle = plan.partition("Exchange")
    assert "xxhash64" in before_shuffle and "xxhash64" not in after_shuffle


def test_products_join_only_categories_with_shared_tokens(spark, monkeypatch):
    joined_dfs = []
    original_lookup = categories.salted_lookup
    monkeypatch.setattr(
        categories,
        "salted_lookup",
        lambda *args: joined_dfs.append(original_lookup(*args)) or joined_dfs[-1],
    )
    name_expr = "repeat(char(97 + id % 20), 4) AS product_name"
    products = spark.range(100).selectExpr(
        "string(id) AS product_id", name_expr, "string(id % 20) AS category"
    )
    assert (
        collect_rows(
            categories.predict_categories(products), "category = predicted_category"
        )
        == [(True,)] * 100
    )
    assert [df.count() for df in joined_dfs] == [100]


def test_votes_are_aggregated_only_after_size_based_repartition(spark, monkeypatch):
    monkeypatch.setattr("tillflow.session._ROWS_IN_MEMORY", 4, raising=False)
    products = spark.range(100).selectExpr(
        "string(id) product_id", "'kite' product_name", "string(id % 4) category"
    )
    plan = get_executed_plan(categories.predict_categories(products))
    _, before_shuffle = re.split(
        r"Exchange hashpartitioning\(product_id#\d+, 100\), REPARTITION", plan
    )
    assert "HashAggregate(keys=[product_id" not in before_shuffle


def test_enrich_lines_does_not_force_broadcast(shop):
    assert "Broadcast" not in get_executed_plan(
        enrich_lines(shop.items, shop.orders, shop.customers, shop.products)
    )
