SELECT * REPLACE (total_amount::DOUBLE AS total_amount) FROM clean_csv_orders
