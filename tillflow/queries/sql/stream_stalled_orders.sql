SELECT order_id, customer_id, status, landed_at + INTERVAL 14 DAYS AS overdue_at
FROM clean_orders
WHERE status IN ('PENDING', 'SHIPPED') AND overdue_at < (SELECT max(landed_at) FROM order_versions)
