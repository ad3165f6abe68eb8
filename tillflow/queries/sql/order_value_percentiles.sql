SELECT order_year, country_code, count(*) AS order_count, quantile_cont(total_amount::DOUBLE, 0.5) AS p50,
       quantile_cont(total_amount::DOUBLE, 0.9) AS p90, quantile_cont(total_amount::DOUBLE, 0.99) AS p99,
       count(*) FILTER (is_high_value) / count(*) AS high_value_share
FROM clean_orders LEFT JOIN clean_customers USING (customer_id)
WHERE total_amount IS NOT NULL
GROUP BY ALL
