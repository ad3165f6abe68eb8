WITH buyers AS (
    SELECT customer_id, (DATE '2026-01-01' - max(order_date))::INT AS recency_days, count(*) AS frequency,
           sum(total_amount) AS spend
    FROM clean_orders
    WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT customer_id, recency_days, frequency, spend::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS m_score
FROM buyers
