SELECT order_year, order_month, sum(total_amount)::DOUBLE AS total_revenue, count(*) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round(((sum(total_amount) * 1000)::HUGEINT // nullif(count(total_amount), 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DOUBLE AS avg_order_value,
       max(total_amount)::DOUBLE AS max_order_value, count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
       coalesce(sum(total_amount) FILTER (status IS DISTINCT FROM 'CANCELLED'), 0)::DOUBLE AS net_revenue
FROM clean_orders
GROUP BY ALL
