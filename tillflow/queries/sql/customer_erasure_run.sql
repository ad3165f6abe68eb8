WITH expired AS (
    SELECT customer_id, true AS erased
    FROM (SELECT customer_id, landed_at FROM raw_customers UNION ALL SELECT customer_id, landed_at FROM raw_orders)
    GROUP BY customer_id
    HAVING max(landed_at) < TIMESTAMP '2024-01-01'
), layers AS (
    SELECT 'bronze' AS layer, customer_id, email, full_name, phone, country_code, NULL::DOUBLE AS lifetime_value
    FROM raw_customers
    UNION ALL
    SELECT 'silver', customer_id, email, full_name, phone, country_code, NULL FROM clean_customers
    UNION ALL
    SELECT 'gold', customer_id, email, full_name, NULL, country_code, lifetime_value
    FROM values_by_state LEFT JOIN clean_customers USING (customer_id)
    WHERE state = 'current'
)
SELECT * REPLACE (
    if(erased, left(email, 0), email) AS email, if(erased, left(full_name, 0), full_name) AS full_name,
    if(erased, left(phone, 0), phone) AS phone, coalesce(erased, false) AS erased
)
FROM layers LEFT JOIN expired USING (customer_id)
