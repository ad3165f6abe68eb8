"""Product and category reports. Revenue is quantity times the current list price unless stated otherwise."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.analytics.sales import (
    with_list_price_revenue,
    product_revenue,
    units_by_period,
)
from tillflow.functions.parsing import parse_money
from tillflow.functions.text import empty_as_null
from tillflow.layers.silver import is_complete
from tillflow.operators.cumulative import running_totals
from tillflow.operators.latest import keep_latest
from tillflow.operators.ranking import top_n_per_group
from tillflow.operators.skew import salted_lookup
from tillflow.operators.timeline import as_of_join
from tillflow.rules import Rules
from tillflow.schemas import PRODUCTS, VERSION_COLUMNS


def top_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Return the non-null category with the highest revenue, breaking ties by name."""
    return (
        product_revenue(items, products)
        .filter("category IS NOT NULL")
        .groupBy("category")
        .agg(
            F.sum("product_revenue").alias("category_revenue"),
            F.sum("units_sold").alias("units_sold"),
            F.count("*").alias("product_count"),
        )
        .orderBy(F.desc("category_revenue"), "category")
        .limit(1)
    )


def category_leaders(
    items: DataFrame, orders: DataFrame, products: DataFrame, places: int = 5
) -> DataFrame:
    """Return the top `places` products by revenue per category and year, including ties."""
    year = F.expr("lpad(year(order_date), 4, '0') AS order_year")
    yearly_revenue = with_list_price_revenue(
        units_by_period(items, orders, year), products
    ).select("order_year", "product_id", "category", "units_sold", "product_revenue")
    return top_n_per_group(
        yearly_revenue,
        ["order_year", "category"],
        "product_revenue",
        places,
        "category_rank",
    )


def monthly_category_growth(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    month = F.trunc("order_date", "month").alias("month_start")
    monthly_revenue = (
        with_list_price_revenue(units_by_period(items, orders, month), products)
        .groupBy("category", "month_start")
        .agg(F.sum("product_revenue").alias("revenue"))
    )
    category_window = Window.partitionBy("category").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )

    def growth_pct(lag_months: int) -> Column:
        prior_revenue = F.max("revenue").over(
            category_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide(
            ((F.col("revenue") - prior_revenue) * 100).cast("double"),
            prior_revenue.cast("double"),
        )

    return monthly_revenue.withColumns(
        {"mom_growth_pct": growth_pct(1), "yoy_growth_pct": growth_pct(12)}
    )


def return_rates(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the cancelled and returned shares of ordered value per category and price tier.

    The gold tables count both as revenue, so this shows where they overstate it most.
    """
    ordered_items = items.filter("quantity > 0").select(
        "order_id", "product_id", "quantity"
    )
    units = (
        salted_lookup(
            ordered_items, orders.select("order_id", "status"), "order_id", "inner"
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(quantity) AS ordered"),
            F.expr("sum(if(status = 'CANCELLED', quantity, 0)) AS cancelled"),
            F.expr("sum(if(status = 'RETURNED', quantity, 0)) AS returned"),
        )
    )
    return (
        units.join(products.filter("price > 0"), "product_id")
        .groupBy(empty_as_null("category").alias("category"), "price_tier")
        .agg(
            F.expr("sum(ordered) AS units_ordered"),
            F.expr("sum(ordered * price) AS ordered_value"),
            F.expr(
                "double(sum(cancelled * price)) / double(sum(ordered * price)) AS cancelled_share"
            ),
            F.expr(
                "double(sum(returned * price)) / double(sum(ordered * price)) AS returned_share"
            ),
        )
    )


def abc_classes(
    items: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and assign ABC classes by the revenue share of those ranked higher."""
    revenue_by_product = (
        product_revenue(items, products)
        .filter("product_revenue > 0")
        .select("product_id", "product_revenue")
    )
    ranked = running_totals(
        revenue_by_product,
        [F.desc("product_revenue"), "product_id"],
        products=F.lit(1),
        revenue=F.col("product_revenue"),
    )
    revenue_before = F.col("revenue_before")
    revenue_total = F.col("revenue_total")
    abc_class = (
        F.when(revenue_before * 100 < revenue_total * a_percent, "A")
        .when(revenue_before * 100 < revenue_total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        "product_id",
        "product_revenue",
        (F.col("products_before") + 1).alias("revenue_position"),
        (
            (revenue_before + F.col("product_revenue")).cast("double")
            / revenue_total.cast("double")
        ).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def value_at_sale_price(
    items: DataFrame, orders: DataFrame, product_records: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute each product's revenue at both the list price as of the order date and the current list price.

    The price history comes from the bronze `product_records`. A line item is unpriced if no record had
    landed by the end of its order date, or if the latest record at that point has no valid price.
    """
    complete_records = product_records.filter(is_complete(PRODUCTS)).withColumn(
        "order_date", F.col("_landed_at").cast("date")
    )
    end_of_day_prices = keep_latest(
        complete_records, ["product_id", "order_date"], VERSION_COLUMNS
    ).select(
        "product_id", "order_date", parse_money(F.col("price")).alias("sale_price")
    )
    return (
        as_of_join(
            units_by_period(items, orders, "order_date"),
            end_of_day_prices,
            "product_id",
            "order_date",
        )
        .groupBy("product_id")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(nvl2(sale_price, 0, line_count)) AS unpriced_lines"),
            F.expr("sum(units_sold * sale_price) AS revenue_at_sale"),
            F.expr("sum(units_sold) AS units"),
        )
        .join(products, "product_id", "left")
        .selectExpr(
            "product_id",
            "line_count",
            "unpriced_lines",
            "revenue_at_sale",
            "units * price AS revenue_at_current",
        )
    )


def idle_products(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    rules: Rules,
    max_idle_days: int = 90,
) -> DataFrame:
    """Find products that never sold or last sold over `max_idle_days` days ago. Returns do not count as sales."""
    as_of = F.lit(rules.as_of)
    past_orders = orders.filter(F.col("order_date") < as_of).select(
        "order_id", "order_date"
    )
    last_sales = (
        salted_lookup(items.filter("quantity > 0"), past_orders, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.max("order_date").alias("last_sold_date"))
    )
    return (
        products.select("product_id", "category", "price_tier")
        .join(last_sales, "product_id", "left")
        .withColumn("days_idle", F.datediff(as_of, "last_sold_date"))
        .filter(F.col("days_idle").isNull() | (F.col("days_idle") > max_idle_days))
    )
