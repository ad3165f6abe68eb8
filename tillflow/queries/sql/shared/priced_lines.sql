-- The lines that have a quantity and a priced product, with the order's date where there is one.
SELECT i.product_id, nullif(category, '') AS category, i.quantity, i.quantity * price AS revenue,
       order_date, order_year
FROM order_items i
JOIN clean_products p ON p.product_id = i.product_id
LEFT JOIN clean_orders o ON o.order_id = i.order_id
WHERE i.quantity IS NOT NULL AND price IS NOT NULL
