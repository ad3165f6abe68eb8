WITH records AS (
    SELECT 'orders' AS table_name, order_id AS id, complete FROM parsed_order_records
    UNION ALL
    SELECT 'customers', customer_id, customer_id IS NOT NULL AND email IS NOT NULL FROM raw_customers
    UNION ALL
    SELECT 'products', product_id, product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
    FROM raw_products
)
SELECT table_name, count(complete) AS bronze_rows, count(*) FILTER (NOT complete) AS incomplete_rows,
       count(*) FILTER (complete) - count(DISTINCT id) FILTER (complete) AS superseded_rows,
       count(DISTINCT id) FILTER (complete) AS silver_rows
FROM (SELECT unnest(['orders', 'customers', 'products']) AS table_name) LEFT JOIN records USING (table_name)
GROUP BY ALL
