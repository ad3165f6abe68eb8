SELECT * REPLACE (product_revenue::DOUBLE AS product_revenue)
FROM best_products
ORDER BY revenue_rank, product_id NULLS LAST
LIMIT 10
