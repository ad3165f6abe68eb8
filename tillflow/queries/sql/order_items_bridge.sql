WITH delivered AS (
    SELECT order_id, product_id, quantity, 'items' AS origin
    FROM order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
)
SELECT * FROM delivered
UNION ALL
SELECT order_id, product_id, quantity, 'order'
FROM clean_orders
WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND order_id NOT IN (SELECT order_id FROM delivered)
