SELECT order_year, order_month, count(*) AS total_orders, count(*) FILTER (is_high_value) AS high_value_orders,
       sum(total_amount)::DOUBLE AS total_revenue
FROM clean_orders
GROUP BY ALL
