WITH releases(release_number, state, until) AS (
    VALUES (1, 'earlier', TIMESTAMP '2025-10-01'), (2, 'current', TIMESTAMP 'infinity')
), prices AS (
    SELECT state, product_id, price
    FROM product_versions JOIN releases ON landed_at < until
    QUALIFY age = min(age) OVER (PARTITION BY state, product_id)
), seen AS (
    SELECT state, 'vw_monthly_revenue' AS view_name, order_year || '-' || order_month AS row_key,
           total_revenue::DOUBLE AS revenue, total_orders AS volume,
           row_number() OVER (PARTITION BY state ORDER BY order_year NULLS FIRST, order_month) AS row_position
    FROM months_by_state
    UNION ALL
    SELECT state, 'vw_top_products', product_id, sum(quantity * price), sum(quantity),
           row_number() OVER (PARTITION BY state ORDER BY sum(quantity * price) DESC, product_id) AS place
    FROM order_items JOIN releases ON landed_at < until LEFT JOIN prices USING (state, product_id)
    GROUP BY state, product_id
    QUALIFY place <= 10
    UNION ALL
    SELECT state, 'vw_clv_summary', clv_segment, sum(lifetime_value), count(*),
           row_number() OVER (PARTITION BY state ORDER BY avg(lifetime_value) DESC)
    FROM values_by_state
    GROUP BY state, clv_segment
    UNION ALL
    SELECT state, 'vw_kpi_summary', NULL, sum(total_revenue), sum(total_orders), 1
    FROM releases LEFT JOIN months_by_state USING (state)
    GROUP BY state
)
SELECT release_number, view_name, row_position::INT AS row_position, row_key, revenue, volume::BIGINT AS volume
FROM seen JOIN releases USING (state)
