-- Every complete customer record, cleaned; age 1 is the account's latest.
SELECT customer_id, lower(trim(email, ' ')) AS email, trim(full_name, ' ') AS full_name,
       regexp_replace(phone, '[^0-9+]', '', 'g') AS phone,
       coalesce(upper(trim(country_code, ' ')), 'IN') AS country_code, landed_at,
       row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS age
FROM raw_customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL
