SELECT * REPLACE (product_revenue::DOUBLE AS product_revenue) FROM best_products
