SELECT order_year, product_id, category, sum(quantity)::BIGINT AS units_sold, sum(revenue)::DOUBLE AS product_revenue,
       (rank() OVER (PARTITION BY order_year, category ORDER BY sum(revenue) DESC))::INT AS category_rank
FROM priced_lines
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
QUALIFY category_rank <= 5
