WITH ranked AS (
    SELECT *, row_number() OVER best_first AS revenue_position, sum(earned) OVER best_first AS so_far,
           sum(earned) OVER () AS total
    FROM (SELECT product_id, sum(revenue) AS earned FROM priced_lines GROUP BY ALL HAVING earned > 0)
    WINDOW best_first AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS product_revenue, revenue_position,
       so_far::DOUBLE / total::DOUBLE AS cumulative_share,
       CASE WHEN so_far - earned < 0.80 * total THEN 'A' WHEN so_far - earned < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
