-- Every complete product record, cleaned; age 1 is the product's latest.
SELECT product_id, trim(product_name, ' ') AS product_name, upper(trim(category, ' ')) AS category,
       parsed_price AS price,
       CASE WHEN parsed_price < 500 THEN 'BUDGET' WHEN parsed_price < 2000 THEN 'MID' ELSE 'PREMIUM' END
           AS price_tier,
       landed_at,
       row_number() OVER (PARTITION BY product_id ORDER BY landed_at DESC, source_file DESC, line_no DESC) AS age
FROM parsed_product_records
WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND price IS NOT NULL
