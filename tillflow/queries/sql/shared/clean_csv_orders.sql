SELECT order_id, customer_id,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date AS DATE) END AS order_date,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(total_amount AS DECIMAL(18, 2)) END AS total_amount,
       quantity, coupon_code
FROM csv_orders c
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND c.order_date IS NOT NULL AND c.total_amount IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, file_path DESC, position DESC) = 1
