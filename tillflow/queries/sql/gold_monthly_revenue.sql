SELECT order_year, order_month, total_revenue::DOUBLE AS total_revenue, total_orders, unique_customers,
       avg_order_value::DOUBLE AS avg_order_value, max_order_value::DOUBLE AS max_order_value
FROM months_by_state
WHERE state = 'current'
