SELECT * EXCLUDE (landed_at, age) FROM product_versions WHERE age = 1
