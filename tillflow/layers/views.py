"""The four SQL views that dashboards read."""

from pyspark.sql import DataFrame

from tillflow.functions.money import rounded_ratio_sql
from tillflow.schemas import (
    GOLD_CUSTOMER_CLV,
    GOLD_MONTHLY_REVENUE,
    GOLD_TOP_PRODUCTS,
    TableSpec,
)

# Growth is measured against the previous month that has a row; the null month sorts first.
MONTHLY_REVENUE = f"""
SELECT * EXCEPT (previous),
       {rounded_ratio_sql("(total_revenue - previous) * 100", "previous")} AS mom_revenue_growth_pct
FROM (
    SELECT order_year, order_month, total_revenue, total_orders, unique_customers,
           avg_order_value, max_order_value,
           lag(total_revenue) OVER (ORDER BY order_year NULLS FIRST, order_month) AS previous
    FROM {{table}}
)
ORDER BY order_year NULLS FIRST, order_month
"""

TOP_PRODUCTS = """
SELECT product_id, product_name, category, price_tier, units_sold, product_revenue, order_count, revenue_rank
FROM {table}
ORDER BY revenue_rank, product_id NULLS LAST
LIMIT 10
"""

CLV_SUMMARY = f"""
SELECT clv_segment,
       count(*) AS customer_count,
       sum(lifetime_value) AS segment_total_revenue,
       {rounded_ratio_sql("sum(lifetime_value)", "count(lifetime_value)")} AS avg_clv,
       {rounded_ratio_sql("sum(total_orders)", "count(*)")} AS avg_orders_per_customer
FROM {{table}}
GROUP BY clv_segment
ORDER BY avg_clv DESC
"""

# Rolls up monthly rows: customers are counted once per active month, and the average of months is unweighted.
KPI_SUMMARY = f"""
SELECT sum(total_revenue) AS total_revenue_all_time,
       sum(total_orders) AS total_orders_all_time,
       sum(unique_customers) AS total_unique_customers,
       {rounded_ratio_sql("sum(avg_order_value)", "count(avg_order_value)")} AS overall_avg_order_value,
       max(max_order_value) AS highest_single_order
FROM {{table}}
"""

# View definitions, keyed by gold table name and then by view name.
VIEWS = {
    GOLD_MONTHLY_REVENUE.name: {
        "vw_monthly_revenue": MONTHLY_REVENUE,
        "vw_kpi_summary": KPI_SUMMARY,
    },
    GOLD_TOP_PRODUCTS.name: {"vw_top_products": TOP_PRODUCTS},
    GOLD_CUSTOMER_CLV.name: {"vw_clv_summary": CLV_SUMMARY},
}


def create_session_views(spec: TableSpec, df: DataFrame) -> list[str]:
    """Register a gold table as `gold_<name>`, create or replace its temp views and return their names."""
    table = f"gold_{spec.name}"
    df.createOrReplaceTempView(table)
    for name, query in VIEWS[spec.name].items():
        df.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query.format(table=table)}"
        )
    return list(VIEWS[spec.name])
