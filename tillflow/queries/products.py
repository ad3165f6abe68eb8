"""Product, category and market basket reports."""

from pyspark.sql import DataFrame, SparkSession

from tillflow.analytics import baskets, products
from tillflow.queries.shop import RULES, Shop, query
from tillflow.schemas import PRODUCTS


@query
def kpi_top_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product category with the highest revenue.

    This KPI cannot be derived from the top 50 products alone.
    """
    shop = Shop(spark, data_dir)
    return products.top_category(shop.items, shop.products)


@query
def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products per category and year.

    Covers low-priced categories that never appear in the overall ranking.
    """
    shop = Shop(spark, data_dir)
    return products.category_leaders(shop.items, shop.orders, shop.products)


@query
def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue per category with month-over-month and year-over-year growth.

    Separates underlying growth from seasonality.
    """
    shop = Shop(spark, data_dir)
    return products.monthly_category_growth(shop.items, shop.orders, shop.products)


@query
def category_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of order value that is cancelled or returned, per category and price tier.

    Shows where the gold tables, which include all statuses, overstate revenue the most.
    """
    shop = Shop(spark, data_dir)
    return products.return_rates(shop.items, shop.orders, shop.products)


@query
def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue.

    Shows which products need the tightest inventory control.
    """
    shop = Shop(spark, data_dir)
    return products.abc_classes(shop.items, shop.products)


@query
def revenue_at_sale_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue at both the price effective on the order date and the current price.

    Shows how much current prices distort historical revenue.
    """
    shop = Shop(spark, data_dir)
    return products.value_at_sale_price(
        shop.items, shop.orders, shop.records(PRODUCTS), shop.products
    )


@query
def dormant_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that have never sold or have no sales in the last 90 days.

    These are candidates for clearance or delisting.
    """
    shop = Shop(spark, data_dir)
    return products.idle_products(shop.items, shop.orders, shop.products, RULES)


@query
def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift.

    Used for cross-sell recommendations.
    """
    return baskets.bought_together(Shop(spark, data_dir).items)


@query
def copurchase_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph.

    A stockout of a central product also reduces sales of other products.
    """
    return baskets.product_centrality(Shop(spark, data_dir).items)


@query
def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of any size as candidates for product bundles.

    Pairwise analysis would miss sets of three or more products.
    """
    return baskets.bundle_candidates(Shop(spark, data_dir).items)
