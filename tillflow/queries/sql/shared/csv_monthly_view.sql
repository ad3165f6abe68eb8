-- The monthly dashboard view of the orders in the archived files, one line each.
WITH months AS (
    SELECT strftime(order_date, '%Y') AS order_year, strftime(order_date, '%m') AS order_month,
           sum(total_amount) AS revenue, (revenue * 100)::HUGEINT AS cents, count(*) AS total_orders,
           count(DISTINCT customer_id) AS unique_customers, count(total_amount) AS priced,
           max(total_amount) AS highest
    FROM clean_csv_orders
    GROUP BY 1, 2
)
SELECT order_year, order_month, revenue::DOUBLE AS total_revenue, total_orders, unique_customers,
       round((cents * 10 // nullif(priced, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE AS avg_order_value,
       highest::DOUBLE AS max_order_value,
       round(((cents - previous) * 100000 // nullif(previous, 0))::DECIMAL(30, 0) * 0.001, 2)::DOUBLE
           AS mom_revenue_growth_pct
FROM (SELECT *, lag(cents) OVER (ORDER BY order_year NULLS FIRST, order_month) AS previous FROM months)
