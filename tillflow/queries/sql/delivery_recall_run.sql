WITH kept AS (
    SELECT false AS recalled, * FROM clean_orders
    UNION ALL
    SELECT true, * FROM order_versions
    WHERE landed_at < TIMESTAMP '2025-10-20' OR landed_at >= TIMESTAMP '2025-10-27'
    QUALIFY age = min(age) OVER (PARTITION BY order_id)
), sales AS (
    FROM (FROM order_items, (VALUES (false), (true)) states(recalled)) LEFT JOIN kept USING (recalled, order_id)
), stated AS (
    SELECT recalled, 'silver_orders' AS table_name, order_id AS row_key, total_amount AS amount,
           json_array(customer_id, product_id, order_date, status, quantity) AS rest
    FROM kept
    UNION ALL
    SELECT recalled, 'gold_monthly_revenue', order_year || '-' || order_month, sum(total_amount),
           json_array(count(order_id), count(DISTINCT customer_id), round(avg(total_amount), 2), max(total_amount))
    FROM sales GROUP BY 1, 3
    UNION ALL
    SELECT recalled, 'gold_customer_clv', customer_id, sum(total_amount),
           json_array(count(order_id), round(avg(total_amount), 2), min(order_date), max(order_date))
    FROM sales GROUP BY 1, 3
)
SELECT table_name, row_key,
       CASE WHEN count(*) = 2 THEN 'update' WHEN bool_or(recalled) THEN 'insert' ELSE 'delete' END AS change_type,
       (max(amount) FILTER (NOT recalled))::DOUBLE AS old_amount, (max(amount) FILTER (recalled))::DOUBLE AS new_amount
FROM stated
GROUP BY table_name, row_key
HAVING count(*) = count(DISTINCT (amount, rest))
