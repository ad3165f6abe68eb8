WITH days AS (
    SELECT calendar_date, count(order_id) AS order_count, coalesce(sum(total_amount), 0) AS takings
    FROM order_calendar LEFT JOIN clean_orders ON order_date = calendar_date
    GROUP BY ALL
)
SELECT calendar_date, order_count, takings::DOUBLE AS revenue,
       (sum(takings) OVER (ORDER BY calendar_date ROWS 6 PRECEDING))::DOUBLE / 7 AS revenue_avg_7d,
       (sum(takings) OVER (PARTITION BY year(calendar_date) ORDER BY calendar_date))::DOUBLE AS revenue_ytd
FROM days
