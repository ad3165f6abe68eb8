SELECT * FROM order_versions WHERE age = 1
