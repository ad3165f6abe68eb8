SELECT sum(total_amount)::DOUBLE AS total_revenue_all_time, count(*) AS total_orders_all_time,
       count(DISTINCT customer_id) AS total_unique_customers,
       round(((sum(total_amount) * 1000)::HUGEINT // nullif(count(total_amount), 0))::DECIMAL(30, 0) * 0.001, 2)
           ::DOUBLE AS overall_avg_order_value,
       max(total_amount)::DOUBLE AS highest_single_order
FROM clean_orders
