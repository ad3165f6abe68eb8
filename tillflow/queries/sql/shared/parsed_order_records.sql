-- Every order record with its parsed values next to the delivered ones.
SELECT *,
       order_id IS NOT NULL AND customer_id IS NOT NULL
           AND order_date IS NOT NULL AND total_amount IS NOT NULL AS complete,
       CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}') AND order_date NOT LIKE '0000%'
            THEN try_cast(order_date AS DATE) END AS parsed_date,
       CASE WHEN regexp_full_match(total_amount, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(total_amount AS DECIMAL(18, 2)) END AS parsed_amount,
       upper(trim(status, ' ')) AS parsed_status
FROM raw_orders
