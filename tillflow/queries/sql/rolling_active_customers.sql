WITH visits AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date FROM clean_orders
)
SELECT calendar_date, count(DISTINCT customer_id) FILTER (order_date = calendar_date) AS active_1d,
       count(DISTINCT customer_id) FILTER (first_date = calendar_date) AS new_customers,
       count(DISTINCT customer_id) AS active_30d
FROM order_calendar LEFT JOIN visits ON order_date BETWEEN calendar_date - 29 AND calendar_date
GROUP BY calendar_date
