WITH sales AS (
    SELECT *, date_trunc('month', order_date)::DATE AS month_start FROM clean_orders WHERE order_date IS NOT NULL
), visits AS (
    SELECT customer_id, month_start, lag(month_start) OVER (PARTITION BY customer_id ORDER BY month_start) AS previous
    FROM sales GROUP BY 1, 2
)
SELECT month_start,
       CASE WHEN previous IS NULL THEN 'new' WHEN date_diff('month', previous, month_start) > 6 THEN 'reactivated'
            ELSE 'returning' END AS buyer_type,
       count(DISTINCT customer_id) AS customer_count, count(*) AS order_count,
       coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM sales JOIN visits USING (customer_id, month_start)
GROUP BY 1, 2
