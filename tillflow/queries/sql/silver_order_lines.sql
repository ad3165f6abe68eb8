WITH records AS (
    SELECT fields[list_position(header, 'line_id')] AS id_text,
           fields[list_position(header, 'quantity')] AS quantity_text,
           fields[list_position(header, 'unit_price')] AS price_text,
           CASE WHEN regexp_full_match(id_text, '\d{1,18}') THEN try_cast(id_text AS BIGINT) END AS line_id,
           nullif(fields[list_position(header, 'order_id')], '') AS order_id,
           nullif(fields[list_position(header, 'product_id')], '') AS product_id,
           CASE WHEN regexp_full_match(quantity_text, '[+-]?\d+') THEN try_cast(quantity_text AS INT) END AS quantity,
           CASE WHEN regexp_full_match(price_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN try_cast(price_text AS DECIMAL(18, 2))::DECIMAL(28, 2) END AS price,
           landed_at, file_path, position
    FROM csv_lines
    WHERE source_name = 'order_items' AND position > 1
)
SELECT line_id, order_id, product_id, quantity, price::DOUBLE AS unit_price, (quantity * price)::DOUBLE AS line_amount,
       count(*) OVER (PARTITION BY line_id) AS deliveries
FROM records
WHERE line_id IS NOT NULL AND order_id IS NOT NULL AND product_id IS NOT NULL AND quantity IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY landed_at DESC, file_path DESC, position DESC) = 1
