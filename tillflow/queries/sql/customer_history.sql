WITH arrivals AS (
    SELECT *, [email, full_name, phone, country_code] AS contact
    FROM customer_versions
    QUALIFY age = min(age) OVER (PARTITION BY customer_id, landed_at)
), changes AS (
    SELECT * FROM arrivals
    QUALIFY contact IS DISTINCT FROM lag(contact) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT customer_id, (row_number() OVER history)::INT AS version_number, email, full_name, phone, country_code,
       landed_at AS valid_from, lead(landed_at) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes
WINDOW history AS (PARTITION BY customer_id ORDER BY landed_at)
