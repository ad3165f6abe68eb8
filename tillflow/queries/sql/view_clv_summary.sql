SELECT clv_segment, customers AS customer_count, revenue::DOUBLE AS segment_total_revenue,
       round(((revenue * 1000)::HUGEINT // nullif(valued, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE AS avg_clv,
       round((lines * 1000 // customers)::DECIMAL(30, 0) * 0.001, 2)::DOUBLE AS avg_orders_per_customer
FROM (
    SELECT clv_segment, count(*) AS customers, count(lifetime_value) AS valued,
           sum(lifetime_value) AS revenue, sum(total_orders) AS lines
    FROM values_by_state
    WHERE state = 'current'
    GROUP BY ALL
)
