SELECT DISTINCT order_id, customer_id, total_amount::DOUBLE AS total_amount, email, country_code
FROM order_versions LEFT JOIN clean_customers USING (customer_id)
WHERE is_high_value
