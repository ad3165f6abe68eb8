"""Queries for the gold tables and their dashboard views."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillflow.layers.gold import enrich_lines, monthly_revenue, build_sold_orders
from tillflow.layers.views import create_session_views
from tillflow.queries.shop import (
    RULES,
    Shop,
    query,
    write_and_read_back,
    drop_audit_columns,
)
from tillflow.schemas import (
    GOLD_CUSTOMER_CLV,
    GOLD_MONTHLY_REVENUE,
    GOLD_TOP_PRODUCTS,
    TableSpec,
)


@query
def enriched_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to its cleaned order, customer and product.

    A denormalised table lets analysts slice sales without writing joins.
    """
    shop = Shop(spark, data_dir)
    return enrich_lines(shop.items, shop.orders, shop.customers, shop.products)


@query
def gold_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, order counts, customer counts and order values at order-line grain.

    Feeds the monthly and executive dashboards.
    """
    return drop_audit_columns(
        write_and_read_back(Shop(spark, data_dir).monthly_revenue, GOLD_MONTHLY_REVENUE)
    )


@query
def gold_monthly_revenue_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly gold table, excluding lines from cancelled and returned orders.

    Shows how much reported revenue remains net of cancellations and returns.
    """
    shop = Shop(spark, data_dir)
    net_orders = build_sold_orders(
        shop.items,
        shop.orders,
        replace(RULES, excluded_statuses=("CANCELLED", "RETURNED")),
    )
    return drop_audit_columns(
        write_and_read_back(monthly_revenue(net_orders), GOLD_MONTHLY_REVENUE)
    )


@query
def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 products by revenue at current list prices, including ties.

    Feeds the product dashboard.
    """
    return drop_audit_columns(
        write_and_read_back(Shop(spark, data_dir).top_products, GOLD_TOP_PRODUCTS)
    )


@query
def gold_customer_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's lifetime value and segment at order-line grain.

    Feeds the segment dashboard and marketing outreach.
    """
    return drop_audit_columns(
        write_and_read_back(Shop(spark, data_dir).customer_clv, GOLD_CUSTOMER_CLV)
    )


@query
def view_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of monthly revenue with month-over-month growth.

    Shows whether sales are rising or falling.
    """
    return _build_view(
        "vw_monthly_revenue",
        Shop(spark, data_dir).monthly_revenue,
        GOLD_MONTHLY_REVENUE,
    )


@query
def view_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of the top ten products.

    Shows which products are most important to keep in stock.
    """
    return _build_view(
        "vw_top_products", Shop(spark, data_dir).top_products, GOLD_TOP_PRODUCTS
    )


@query
def view_clv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard view of customer counts, revenue and averages per lifetime value segment.

    Shows how concentrated revenue is among high-value customers.
    """
    return _build_view(
        "vw_clv_summary", Shop(spark, data_dir).customer_clv, GOLD_CUSTOMER_CLV
    )


@query
def view_kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single-row executive KPI view, rolled up from the monthly table.

    Gives management an overview of business performance.
    """
    return _build_view(
        "vw_kpi_summary", Shop(spark, data_dir).monthly_revenue, GOLD_MONTHLY_REVENUE
    )


def _build_view(view_name: str, df: DataFrame, spec: TableSpec) -> DataFrame:
    create_session_views(spec, write_and_read_back(df, spec))
    return df.sparkSession.table(view_name)
