SELECT source_name, source_file, min(landed_at) AS landed_at, count(DISTINCT line_no) AS lines_loaded,
       count(*) - lines_loaded AS surplus_copies, greatest(max(line_no) - lines_loaded, 0) AS missing_lines
FROM (
    SELECT 'orders' AS source_name, source_file, landed_at, line_no FROM raw_orders
    UNION ALL
    SELECT 'customers', source_file, landed_at, line_no FROM raw_customers
    UNION ALL
    SELECT 'products', source_file, landed_at, line_no FROM raw_products
)
GROUP BY 1, 2
HAVING surplus_copies > 0 OR missing_lines > 0
