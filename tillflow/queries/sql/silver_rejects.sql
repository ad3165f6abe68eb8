WITH cells AS (
    SELECT 'orders' AS source_name, source_file, line_no, order_id AS record_id,
           unnest(['order_id', 'customer_id', 'order_date', 'total_amount']) AS column_name,
           unnest([order_id, customer_id, order_date, total_amount]) AS raw_value,
           unnest([true, true, parsed_date IS NOT NULL, parsed_amount IS NOT NULL]) AS parses
    FROM parsed_order_records
    UNION ALL
    SELECT 'customers', source_file, line_no, customer_id,
           unnest(['customer_id', 'email']), unnest([customer_id, email]), true
    FROM raw_customers
    UNION ALL
    SELECT 'products', source_file, line_no, product_id, unnest(['product_id', 'product_name', 'price']),
           unnest([product_id, product_name, price]), unnest([true, true, parsed_price IS NOT NULL])
    FROM parsed_product_records
)
SELECT DISTINCT source_name, source_file, line_no, column_name,
       CASE WHEN raw_value IS NULL THEN 'missing' ELSE 'malformed' END AS reason, record_id, raw_value
FROM cells
WHERE raw_value IS NULL OR NOT parses
