SELECT customer_id, full_name, email, country_code, lifetime_value::DOUBLE AS lifetime_value, total_orders,
       avg_order_value::DOUBLE AS avg_order_value, first_order_date, last_order_date, clv_segment
FROM values_by_state LEFT JOIN clean_customers USING (customer_id)
WHERE state = 'current'
