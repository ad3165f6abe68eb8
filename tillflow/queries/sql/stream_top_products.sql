SELECT date_trunc('month', landed_at)::DATE AS month_start, product_id, sum(quantity)::BIGINT AS units_sold,
       sum(quantity * price)::DOUBLE AS product_revenue,
       (rank() OVER (PARTITION BY month_start ORDER BY sum(quantity * price) DESC))::INT AS revenue_rank
FROM order_items JOIN clean_products USING (product_id)
WHERE quantity IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
QUALIFY revenue_rank <= 10
