WITH lines AS (
    SELECT order_id, count(*) AS n,
           CASE WHEN bool_and(quantity * price IS NOT NULL) THEN sum(quantity * price) END AS worth
    FROM order_items LEFT JOIN clean_products USING (product_id)
    GROUP BY ALL
)
SELECT order_id, o.total_amount::DOUBLE AS total_amount, coalesce(n, 0) AS line_count, worth::DOUBLE AS lines_value,
       (o.total_amount - worth)::DOUBLE AS difference,
       CASE WHEN n IS NULL THEN 'no_lines' WHEN difference IS NULL THEN 'unknown' WHEN difference = 0 THEN 'match'
            WHEN difference > 0 THEN 'over' ELSE 'under' END AS verdict
FROM clean_orders o LEFT JOIN lines USING (order_id)
