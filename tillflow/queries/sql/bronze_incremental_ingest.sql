SELECT file_path, CASE WHEN landed_at < TIMESTAMP '2025-01-01' THEN 1 ELSE 2 END AS run_number,
       count(*) AS rows_loaded, count(DISTINCT order_id) AS order_ids
FROM csv_orders
GROUP BY ALL
