WITH gaps AS (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM clean_orders WHERE order_date IS NOT NULL)
)
SELECT customer_id, count(*) AS purchase_days, list(gap ORDER BY order_date)[2]::INT AS first_gap_days,
       median(gap)::DOUBLE AS median_gap_days, max(gap)::INT AS max_gap_days
FROM gaps
GROUP BY ALL
HAVING count(*) >= 2
