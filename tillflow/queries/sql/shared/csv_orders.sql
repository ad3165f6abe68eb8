SELECT nullif(fields[list_position(header, 'order_id')], '') AS order_id,
       nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(header, 'product_id')], '') AS product_id,
       nullif(fields[list_position(header, 'order_date')], '') AS order_date,
       nullif(fields[list_position(header, 'total_amount')], '') AS total_amount,
       nullif(fields[list_position(header, 'status')], '') AS status,
       nullif(fields[list_position(header, 'coupon_code')], '') AS coupon_code,
       nullif(fields[list_position(header, 'quantity')], '') AS quantity_text,
       CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+') THEN try_cast(quantity_text AS INT) END AS quantity,
       CASE WHEN len(fields) <> len(header) OR (quantity_text IS NOT NULL AND quantity IS NULL) THEN line END
           AS _corrupt_record,
       file_path, landed_at, position
FROM csv_lines
WHERE source_name = 'orders' AND position > 1
