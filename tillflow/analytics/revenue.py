"""Revenue reports computed at order grain, so each order is counted once."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.analytics.sales import filter_dated_orders, filter_priced_orders
from tillflow.functions.classes import is_cancelled, is_high_value
from tillflow.functions.money import rounded_mean, sum_or_zero
from tillflow.layers.gold import with_customer
from tillflow.operators.cumulative import ranked_percentile, value_ranks
from tillflow.operators.skew import lookup_join
from tillflow.operators.timeline import fill_missing_days
from tillflow.rules import Rules
from tillflow.schemas import MONTH_COLUMNS

ORDER_VALUE_PERCENTILES = {"p50": "0.5", "p90": "0.9", "p99": "0.99"}


def headline_kpis(orders: DataFrame) -> DataFrame:
    """Compute executive KPIs directly from orders, avoiding line item fan-out and double-counted customers."""
    return orders.agg(
        F.sum("total_amount").alias("total_revenue_all_time"),
        F.count("*").alias("total_orders_all_time"),
        F.count_distinct("customer_id").alias("total_unique_customers"),
        rounded_mean("total_amount").alias("overall_avg_order_value"),
        F.max("total_amount").alias("highest_single_order"),
    )


def monthly_orders(orders: DataFrame) -> DataFrame:
    """Compute monthly revenue, gross and net of cancellations. Undated orders are grouped under a null month."""
    cancelled = is_cancelled(F.col("status"))
    return orders.groupBy(*MONTH_COLUMNS).agg(
        F.sum("total_amount").alias("total_revenue"),
        F.count("*").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        rounded_mean("total_amount").alias("avg_order_value"),
        F.max("total_amount").alias("max_order_value"),
        F.count_if(cancelled).alias("cancelled_orders"),
        sum_or_zero(F.when(~cancelled, F.col("total_amount"))).alias("net_revenue"),
    )


def quarter_by_day(orders: DataFrame, year: int, quarter: int) -> DataFrame:
    """Compute daily orders and revenue for one quarter, with partition pruning on month-partitioned tables."""
    months = [f"{month:02d}" for month in range(3 * quarter - 2, 3 * quarter + 1)]
    return (
        orders.filter(
            (F.col("order_year") == f"{year:04d}") & F.col("order_month").isin(months)
        )
        .groupBy("order_date", *MONTH_COLUMNS)
        .agg(
            F.count("*").alias("order_count"),
            F.count_if("is_high_value").alias("high_value_orders"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def cube_by_year_country_status(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate orders, buyers and revenue for every grouping set of year, country and status.

    `rollup_level` is a bitmask of rolled-up dimensions (year 4, country 2, status 1) that distinguishes
    subtotals from real nulls. Orders are pre-aggregated per customer before the cube's eightfold expansion.
    """
    per_customer = orders.groupBy("customer_id", "order_year", "status").agg(
        F.count("*").alias("order_count"), F.sum("total_amount").alias("revenue")
    )
    return (
        lookup_join(
            per_customer, customers.select("customer_id", "country_code"), "customer_id"
        )
        .cube("order_year", "country_code", "status")
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("order_count").alias("order_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            F.sum("revenue").alias("revenue"),
        )
        .selectExpr("rollup_level", "* EXCEPT (rollup_level)")
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Compute revenue for every day from the first order to the last, with a 7-day moving average and YTD total."""
    daily = (
        filter_dated_orders(orders)
        .groupBy(F.col("order_date").alias("calendar_date"))
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("total_amount").alias("revenue"),
        )
    )
    trailing_7d_window = Window.orderBy("calendar_date").rowsBetween(-6, 0)
    ytd_window = Window.partitionBy(F.year("calendar_date")).orderBy("calendar_date")
    return fill_missing_days(daily, "calendar_date").withColumns(
        {
            "revenue_avg_7d": F.sum("revenue").over(trailing_7d_window).cast("double")
            / 7,
            "revenue_ytd": F.sum("revenue").over(ytd_window),
        }
    )


def value_percentiles(
    orders: DataFrame,
    customers: DataFrame,
    rules: Rules,
    percentiles: Mapping[str, str] = ORDER_VALUE_PERCENTILES,
) -> DataFrame:
    """Compute exact order value percentiles and the share of high-value orders per year and country."""
    group_columns = ["order_year", "country_code"]
    high_value_count = F.when(
        is_high_value(F.col("total_amount"), rules), F.col("rows_equal")
    )
    return (
        value_ranks(
            with_customer(filter_priced_orders(orders), customers, "country_code"),
            group_columns,
            "total_amount",
        )
        .groupBy(*group_columns)
        .agg(
            F.sum("rows_equal").alias("order_count"),
            *(
                ranked_percentile("total_amount", fraction).alias(name)
                for name, fraction in percentiles.items()
            ),
            (sum_or_zero(high_value_count) / F.sum("rows_equal")).alias(
                "high_value_share"
            ),
        )
    )
