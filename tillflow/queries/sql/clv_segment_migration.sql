WITH usable AS (
    SELECT customer_id, year(order_date) AS y, total_amount
    FROM clean_orders
    WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
), years AS (
    SELECT customer_id, unnest(generate_series(min(y), (SELECT max(y) FROM usable)))::INT AS calendar_year
    FROM usable
    GROUP BY customer_id
), segments AS (
    SELECT customer_id, calendar_year, sum(total_amount) AS worth,
           CASE WHEN worth >= 10000 THEN 'PLATINUM' WHEN worth >= 5000 THEN 'GOLD'
                WHEN worth >= 1000 THEN 'SILVER' ELSE 'BRONZE' END AS to_segment
    FROM years JOIN usable USING (customer_id)
    WHERE y <= calendar_year
    GROUP BY 1, 2
)
SELECT calendar_year, from_segment, to_segment, count(*) AS customer_count
FROM (
    SELECT *, lag(to_segment, 1, 'NEW') OVER (PARTITION BY customer_id ORDER BY calendar_year) AS from_segment
    FROM segments
)
GROUP BY ALL
