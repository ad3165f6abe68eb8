SELECT order_id, customer_id, order_date, total_amount::DOUBLE AS total_amount, status, landed_at,
       (landed_at >= TIMESTAMP '2025-07-01')::INT + (landed_at >= TIMESTAMP '2025-10-01')::INT AS batch_number
FROM clean_orders
