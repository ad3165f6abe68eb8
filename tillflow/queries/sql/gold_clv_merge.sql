SELECT n.customer_id, email, n.lifetime_value::DOUBLE AS lifetime_value, n.total_orders, n.last_order_date,
       n.clv_segment, o.clv_segment AS previous_segment
FROM values_by_state n
LEFT JOIN values_by_state o ON o.state = 'earlier' AND o.customer_id IS NOT DISTINCT FROM n.customer_id
LEFT JOIN clean_customers c ON c.customer_id = n.customer_id
WHERE n.state = 'current'
