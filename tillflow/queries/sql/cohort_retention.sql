WITH tagged AS (
    SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM clean_orders
    WHERE order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM tagged GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, coalesce(sum(total_amount), 0)::DOUBLE AS revenue
FROM tagged JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
