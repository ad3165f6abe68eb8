SELECT order_year, order_month, sum(total_amount)::DOUBLE AS total_revenue, count(order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       round(((sum(total_amount) * 1000)::HUGEINT // nullif(count(total_amount), 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DOUBLE AS avg_order_value,
       max(total_amount)::DOUBLE AS max_order_value
FROM order_items LEFT JOIN clean_orders USING (order_id)
WHERE status IS NULL OR status NOT IN ('CANCELLED', 'RETURNED')
GROUP BY 1, 2
