SELECT order_id, customer_id, r.landed_at AS order_landed_at, product_id, quantity, i.landed_at AS item_landed_at
FROM (SELECT DISTINCT order_id, customer_id, landed_at FROM raw_orders WHERE customer_id IS NOT NULL) r
JOIN order_items i USING (order_id)
WHERE i.landed_at BETWEEN r.landed_at - INTERVAL 24 HOURS AND r.landed_at + INTERVAL 24 HOURS
