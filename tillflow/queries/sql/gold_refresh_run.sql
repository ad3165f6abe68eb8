SELECT table_name, partition_value, count(*) AS row_count, sum(revenue)::DOUBLE AS revenue
FROM (
    SELECT 'monthly_revenue' AS table_name, order_year || '-' || order_month AS partition_value,
           total_revenue AS revenue
    FROM months_by_state WHERE state = 'current'
    UNION ALL
    SELECT 'top_products', category, product_revenue FROM best_products
    UNION ALL
    SELECT 'customer_clv', clv_segment, lifetime_value FROM values_by_state WHERE state = 'current'
)
GROUP BY ALL
