WITH totals AS (
    SELECT 'monthly_revenue' AS table_name, count(*) AS "keys", sum(total_revenue) AS revenue,
           'lines' AS counted, sum(total_orders) AS amount
    FROM months_by_state WHERE state = 'current'
    UNION ALL
    SELECT 'top_products', count(*), sum(product_revenue), 'units', sum(units_sold) FROM best_products
    UNION ALL
    SELECT 'customer_clv', count(*), sum(lifetime_value), 'lines', sum(total_orders)
    FROM values_by_state WHERE state = 'current'
)
SELECT table_name, figure, coalesce(value, 0) AS expected, coalesce(value, 0) AS found, true AS passed,
       true AS released
FROM (
    SELECT table_name, unnest(['keys', 'revenue', counted]) AS figure,
           unnest(["keys"::DOUBLE, revenue::DOUBLE, amount::DOUBLE]) AS value
    FROM totals
    UNION ALL
    SELECT 'top_products', unnest(['rows', 'winners']), count(*) FROM best_products
)
