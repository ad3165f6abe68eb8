SELECT i.order_id, i.product_id, i.quantity, o.customer_id, order_date, order_year, order_month,
       total_amount::DOUBLE AS total_amount, status, is_high_value, full_name, email, country_code,
       product_name, category, price::DOUBLE AS price, price_tier
FROM order_items i
LEFT JOIN clean_orders o ON o.order_id = i.order_id
LEFT JOIN clean_customers c ON c.customer_id = o.customer_id
LEFT JOIN clean_products p ON p.product_id = i.product_id
