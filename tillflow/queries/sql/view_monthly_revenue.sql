SELECT order_year, order_month, total_revenue::DOUBLE AS total_revenue, total_orders, unique_customers,
       avg_order_value::DOUBLE AS avg_order_value, max_order_value::DOUBLE AS max_order_value,
       round(((cents - previous) * 100000 // nullif(previous, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
           AS mom_revenue_growth_pct
FROM (
    SELECT *, (total_revenue * 100)::HUGEINT AS cents,
           lag(cents) OVER (ORDER BY order_year NULLS FIRST, order_month) AS previous
    FROM months_by_state
    WHERE state = 'current'
)
