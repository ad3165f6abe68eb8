SELECT state, order_year, order_month, sum(total_amount) AS total_revenue, count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round(((sum(total_amount) * 1000)::HUGEINT // nullif(count(total_amount), 0))::DECIMAL(30, 0) * 0.001, 2)
           AS avg_order_value,
       max(total_amount) AS max_order_value
FROM lines_by_state
GROUP BY ALL
