SELECT order_id, min(order_id) OVER alike AS original_order_id, customer_id, order_date,
       total_amount::DOUBLE AS total_amount, count(*) OVER alike AS group_size
FROM clean_orders
WHERE order_date IS NOT NULL AND total_amount IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, order_date, total_amount, product_id, quantity)
QUALIFY order_id <> original_order_id
