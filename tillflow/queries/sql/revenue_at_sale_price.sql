WITH closing AS (
    SELECT product_id, landed_at::DATE AS landed_on, price AS sale_price
    FROM product_versions
    QUALIFY age = min(age) OVER (PARTITION BY product_id, landed_on)
), lines AS (
    SELECT i.product_id, i.quantity, order_date
    FROM order_items i JOIN clean_orders USING (order_id)
    WHERE i.product_id IS NOT NULL AND i.quantity IS NOT NULL AND order_date IS NOT NULL
)
SELECT l.product_id, count(*) AS line_count, count(*) - count(sale_price) AS unpriced_lines,
       sum(quantity * sale_price)::DOUBLE AS revenue_at_sale, sum(quantity * price)::DOUBLE AS revenue_at_current
FROM lines l
ASOF LEFT JOIN closing c ON c.product_id = l.product_id AND c.landed_on <= l.order_date
LEFT JOIN clean_products p ON p.product_id = l.product_id
GROUP BY ALL
