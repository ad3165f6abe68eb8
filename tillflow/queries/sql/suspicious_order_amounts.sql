WITH centred AS (
    SELECT order_id, customer_id, total_amount,
           median(total_amount::DECIMAL(24, 4)) OVER (PARTITION BY customer_id) AS middle
    FROM clean_orders
    WHERE total_amount IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY customer_id) >= 5
)
SELECT order_id, customer_id, total_amount::DOUBLE AS total_amount, middle::DOUBLE AS median_amount,
       spread::DOUBLE AS median_deviation
FROM (SELECT *, median(abs(total_amount - middle)) OVER (PARTITION BY customer_id) AS spread FROM centred) c
WHERE spread > 0 AND abs(c.total_amount - middle) > 10 * spread
