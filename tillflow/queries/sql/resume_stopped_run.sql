SELECT 'silver_orders' AS table_name, 1 AS finished_in_attempt, count(*) AS row_count FROM clean_orders
UNION ALL SELECT 'silver_customers', 1, count(*) FROM clean_customers
UNION ALL SELECT 'silver_products', 1, count(*) FROM clean_products
UNION ALL SELECT 'gold_monthly_revenue', 2, count(*) FROM months_by_state WHERE state = 'current'
UNION ALL SELECT 'gold_top_products', 2, count(*) FROM best_products
UNION ALL SELECT 'gold_customer_clv', 2, count(*) FROM values_by_state WHERE state = 'current'
