WITH sales AS (
    SELECT i.product_id, max(order_date) AS last_sold_date
    FROM order_items i JOIN clean_orders USING (order_id)
    WHERE i.quantity > 0 AND order_date < DATE '2026-01-01'
    GROUP BY ALL
)
SELECT product_id, category, price_tier, last_sold_date, (DATE '2026-01-01' - last_sold_date)::INT AS days_idle
FROM clean_products LEFT JOIN sales USING (product_id)
WHERE days_idle IS NULL OR days_idle > 90
