SELECT date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
       avg(arrival - order_date) AS avg_lag_days, max(arrival - order_date)::INT AS max_lag_days,
       count(*) FILTER (arrival > last_day(order_date)) AS late_orders,
       coalesce(sum(total_amount) FILTER (arrival > last_day(order_date)), 0)::DOUBLE AS late_revenue
FROM (SELECT *, first_landed_at::DATE AS arrival FROM clean_orders)
WHERE order_date IS NOT NULL
GROUP BY ALL
