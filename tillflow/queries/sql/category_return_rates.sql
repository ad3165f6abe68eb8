SELECT nullif(category, '') AS category, price_tier, sum(i.quantity)::BIGINT AS units_ordered,
       sum(i.quantity * price)::DOUBLE AS ordered_value,
       coalesce(sum(i.quantity * price) FILTER (status = 'CANCELLED'), 0)::DOUBLE / ordered_value AS cancelled_share,
       coalesce(sum(i.quantity * price) FILTER (status = 'RETURNED'), 0)::DOUBLE / ordered_value AS returned_share
FROM order_items i
JOIN clean_orders o ON o.order_id = i.order_id
JOIN clean_products p ON p.product_id = i.product_id
WHERE i.quantity > 0 AND price > 0
GROUP BY 1, 2
