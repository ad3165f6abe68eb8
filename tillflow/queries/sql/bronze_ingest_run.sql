SELECT file_path, source_name, count(corrupt) AS rows_loaded, count(*) FILTER (corrupt) AS corrupt_rows
FROM landing_files
LEFT JOIN (
    SELECT file_path, _corrupt_record IS NOT NULL AS corrupt FROM csv_orders
    UNION ALL
    SELECT file_path, len(fields) <> len(header) FROM csv_lines WHERE source_name = 'customers' AND position > 1
    UNION ALL
    SELECT file_path, _corrupt_record IS NOT NULL FROM json_products
) USING (file_path)
WHERE source_name IN ('orders', 'customers', 'products')
GROUP BY ALL
