SELECT * EXCLUDE (landed_at, age) FROM customer_versions WHERE age = 1
