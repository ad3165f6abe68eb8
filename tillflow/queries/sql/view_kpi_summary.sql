SELECT sum(total_revenue)::DOUBLE AS total_revenue_all_time, sum(total_orders)::BIGINT AS total_orders_all_time,
       sum(unique_customers)::BIGINT AS total_unique_customers,
       round(
           ((sum(avg_order_value) * 1000)::HUGEINT // nullif(count(avg_order_value), 0))::DECIMAL(30, 0) * 0.001, 2
       )::DOUBLE AS overall_avg_order_value,
       max(max_order_value)::DOUBLE AS highest_single_order
FROM months_by_state
WHERE state = 'current'
