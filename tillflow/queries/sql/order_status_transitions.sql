WITH stays AS (
    SELECT * FROM order_versions
    WHERE status <> ''
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY age DESC)
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER history AS to_status,
           epoch_us(lead(landed_at) OVER history) - epoch_us(landed_at) AS micros
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY age DESC)
)
SELECT from_status, to_status, count(*) AS transition_count, count(DISTINCT order_id) AS order_count,
       avg(micros) / 3600e6 AS avg_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
