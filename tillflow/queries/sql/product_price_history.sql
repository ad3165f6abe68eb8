WITH arrivals AS (
    SELECT * FROM product_versions QUALIFY age = min(age) OVER (PARTITION BY product_id, landed_at)
), changes AS (
    SELECT * FROM arrivals
    QUALIFY [price] IS DISTINCT FROM lag([price]) OVER (PARTITION BY product_id ORDER BY landed_at)
)
SELECT product_id, (row_number() OVER history)::INT AS version_number, price::DOUBLE AS price, price_tier,
       landed_at AS valid_from, lead(landed_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY product_id ORDER BY landed_at)
