SELECT order_id, customer_id, order_date, total_amount::DOUBLE AS total_amount, status, is_high_value,
       first_landed_at, landed_at AS last_landed_at
FROM clean_orders
