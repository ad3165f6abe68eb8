"""Revenue reports at order grain, with each order counted once."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import revenue
from tillflow.queries.shop import RULES, Shop, query


@query
def kpi_summary_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the executive KPIs directly from the orders table.

    By contrast, the executive view counts an order once per line and a customer once per month.
    """
    return revenue.headline_kpis(Shop(spark, data_dir).orders)


@query
def monthly_revenue_order_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, both gross and net of cancellations.

    Each order is counted once, so the totals can be reconciled with accounting records.
    """
    return revenue.monthly_orders(Shop(spark, data_dir).orders)


@query
def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a revenue cube over year, country and status, including subtotals.

    Dashboards can slice the cube without rescanning the orders.
    """
    shop = Shop(spark, data_dir)
    return revenue.cube_by_year_country_status(shop.orders, shop.customers)


@query
def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled daily revenue with a seven-day moving average and a year-to-date total.

    Shows trend changes weeks before the monthly table does.
    """
    return revenue.daily_trend(Shop(spark, data_dir).orders)


@query
def order_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order value percentiles per year and country.

    Shows the distribution behind the average and where the high-value threshold falls within it.
    """
    shop = Shop(spark, data_dir)
    return revenue.value_percentiles(shop.orders, shop.customers, RULES)
