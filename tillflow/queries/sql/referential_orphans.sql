SELECT relation, unmatched_id, count(*) AS row_count
FROM (
    SELECT 'line_order' AS relation, order_id AS unmatched_id FROM order_items ANTI JOIN clean_orders USING (order_id)
    UNION ALL SELECT 'line_product', product_id FROM order_items ANTI JOIN clean_products USING (product_id)
    UNION ALL SELECT 'order_customer', customer_id FROM clean_orders ANTI JOIN clean_customers USING (customer_id)
    UNION ALL SELECT 'order_line', order_id FROM clean_orders ANTI JOIN order_items USING (order_id)
)
GROUP BY ALL
