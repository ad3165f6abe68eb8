WITH months AS (
    SELECT category, date_trunc('month', order_date)::DATE AS month_start, sum(revenue) AS revenue
    FROM priced_lines
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT n.category, n.month_start, n.revenue::DOUBLE AS revenue,
       (100 * (n.revenue - m.revenue))::DOUBLE / nullif(m.revenue, 0)::DOUBLE AS mom_growth_pct,
       (100 * (n.revenue - y.revenue))::DOUBLE / nullif(y.revenue, 0)::DOUBLE AS yoy_growth_pct
FROM months n
LEFT JOIN months m ON m.category IS NOT DISTINCT FROM n.category AND m.month_start + INTERVAL 1 MONTH = n.month_start
LEFT JOIN months y ON y.category IS NOT DISTINCT FROM n.category AND y.month_start + INTERVAL 1 YEAR = n.month_start
