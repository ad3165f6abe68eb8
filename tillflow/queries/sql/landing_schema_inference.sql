WITH cells AS (
    SELECT file_path, i::INT AS column_position, header[i] AS column_name,
           CASE WHEN position > 1 AND len(fields) = len(header) THEN nullif(fields[i], '') END AS value
    FROM (SELECT *, generate_subscripts(header, 1) AS i FROM csv_lines WHERE source_name <> 'order_items')
)
SELECT file_path, column_position, column_name, count(value) AS value_count,
       CASE WHEN count(value) = 0 THEN 'string'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9]\d{0,17})')) THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '-?(0|[1-9]\d{0,17})(\.\d+)?')) THEN 'double'
            WHEN count(*) FILTER (length(value) = 10 AND try_cast(value AS DATE)::VARCHAR = value) = count(value)
                THEN 'date'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY ALL
