SELECT grouping(order_year, country_code, status)::INT AS rollup_level, order_year, country_code, status,
       count(*) AS order_count, count(DISTINCT customer_id) AS unique_customers, sum(total_amount)::DOUBLE AS revenue
FROM clean_orders LEFT JOIN clean_customers USING (customer_id)
GROUP BY CUBE (order_year, country_code, status)
HAVING count(*) > 0
