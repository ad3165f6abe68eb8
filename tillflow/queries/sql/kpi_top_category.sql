SELECT category, sum(revenue)::DOUBLE AS category_revenue, sum(quantity)::BIGINT AS units_sold,
       count(DISTINCT product_id) AS product_count
FROM priced_lines
WHERE category IS NOT NULL
GROUP BY category
ORDER BY sum(revenue) DESC, category
LIMIT 1
