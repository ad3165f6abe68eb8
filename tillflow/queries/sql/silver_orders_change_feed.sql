SELECT order_id, CASE WHEN o.age IS NULL THEN 'insert' ELSE 'update' END AS change_type,
       o.customer_id AS old_customer_id, n.customer_id AS new_customer_id,
       o.order_date AS old_order_date, n.order_date AS new_order_date,
       o.total_amount::DOUBLE AS old_total_amount, n.total_amount::DOUBLE AS new_total_amount,
       o.status AS old_status, n.status AS new_status
FROM clean_orders n
LEFT JOIN (
    SELECT * FROM order_versions WHERE landed_at < TIMESTAMP '2025-07-01'
    QUALIFY age = min(age) OVER (PARTITION BY order_id)
) o USING (order_id)
WHERE o.customer_id IS DISTINCT FROM n.customer_id OR o.order_date IS DISTINCT FROM n.order_date
   OR o.total_amount IS DISTINCT FROM n.total_amount OR o.status IS DISTINCT FROM n.status
