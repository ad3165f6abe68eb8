-- Every line with its order, as known before the fourth quarter of 2025 ('earlier') and now ('current').
SELECT 'current' AS state, order_id, customer_id, order_date, order_year, order_month, total_amount
FROM order_items LEFT JOIN clean_orders USING (order_id)
UNION ALL
SELECT 'earlier', order_id, customer_id, order_date, order_year, order_month, total_amount
FROM (SELECT order_id FROM order_items WHERE landed_at < TIMESTAMP '2025-10-01')
LEFT JOIN (
    SELECT * FROM order_versions WHERE landed_at < TIMESTAMP '2025-10-01'
    QUALIFY age = min(age) OVER (PARTITION BY order_id)
) USING (order_id)
