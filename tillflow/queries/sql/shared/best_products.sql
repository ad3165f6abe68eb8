SELECT product_id, product_name, nullif(category, '') AS category, price_tier,
       sum(quantity)::BIGINT AS units_sold, sum(quantity * price) AS product_revenue,
       count(DISTINCT order_id) AS order_count,
       (rank() OVER (ORDER BY sum(quantity * price) DESC NULLS LAST))::INT AS revenue_rank
FROM order_items LEFT JOIN clean_products USING (product_id)
GROUP BY 1, 2, 3, 4
QUALIFY revenue_rank <= 50
