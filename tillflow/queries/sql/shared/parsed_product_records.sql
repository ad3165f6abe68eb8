SELECT *,
       CASE WHEN regexp_full_match(price, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN try_cast(price AS DECIMAL(18, 2))::DECIMAL(24, 2) END AS parsed_price
FROM raw_products
