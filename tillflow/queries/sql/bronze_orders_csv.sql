SELECT order_id, customer_id, product_id, order_date, total_amount, status, quantity, _corrupt_record,
       file_path AS _source_file, 'orders' AS _source_name
FROM csv_orders
