SELECT customer_id, country_code, sum(total_amount)::DOUBLE AS lifetime_value, count(order_id) AS total_orders,
       round(((sum(total_amount) * 1000)::HUGEINT // nullif(count(total_amount), 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DOUBLE AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN lifetime_value >= 10000 THEN 'PLATINUM' WHEN lifetime_value >= 5000 THEN 'GOLD'
            WHEN lifetime_value >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS clv_segment
FROM clean_orders FULL JOIN clean_customers USING (customer_id)
GROUP BY 1, 2
