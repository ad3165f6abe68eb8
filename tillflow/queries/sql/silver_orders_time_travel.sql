WITH cuts (table_version, cut) AS (
    VALUES (1, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2025-01-01'), (3, TIMESTAMP 'infinity')
)
SELECT table_version, status, count(*) AS order_count, sum(total_amount)::DOUBLE AS revenue
FROM (
    SELECT * FROM order_versions JOIN cuts ON landed_at < cut
    QUALIFY age = min(age) OVER (PARTITION BY table_version, order_id)
)
GROUP BY ALL
