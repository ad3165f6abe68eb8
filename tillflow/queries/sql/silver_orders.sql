SELECT order_id, customer_id, product_id, order_date, total_amount::DOUBLE AS total_amount, status, quantity,
       order_year, order_month, (DATE '2026-01-01' - order_date)::INT AS days_since_order, is_high_value
FROM clean_orders
