-- Every complete order record, cleaned; age 1 is the order's latest.
SELECT order_id, customer_id, product_id, parsed_date AS order_date, parsed_amount AS total_amount,
       parsed_status AS status, quantity,
       strftime(parsed_date, '%Y') AS order_year, strftime(parsed_date, '%m') AS order_month,
       coalesce(parsed_amount > 1000, false) AS is_high_value,
       landed_at, min(landed_at) OVER (PARTITION BY order_id) AS first_landed_at,
       row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS age
FROM parsed_order_records
WHERE complete
