WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_customers', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'raw_products', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_products) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items', column_name, value
    FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (trim(value, ' ') = '') AS blank_count,
       count(*) FILTER (trim(value, ' ') <> '' AND (value LIKE ' %' OR value LIKE '% ')) AS padded_count,
       count(DISTINCT value) AS distinct_count, max(length(value))::INT AS max_length
FROM cells
WHERE column_name NOT IN ('landed_at', 'source_file', 'line_no')
GROUP BY ALL
