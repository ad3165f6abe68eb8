SELECT order_date, order_year, order_month, count(*) AS order_count,
       count(*) FILTER (is_high_value) AS high_value_orders, sum(total_amount)::DOUBLE AS revenue
FROM clean_orders
WHERE order_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30'
GROUP BY ALL
