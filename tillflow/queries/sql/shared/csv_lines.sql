-- The non-blank lines of the CSV files, split into fields; position 1 is the header.
SELECT *, first(fields) OVER (PARTITION BY source_name, file_path ORDER BY position) AS header
FROM (
    SELECT *,
           list_transform(
               regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
           ) AS fields
    FROM (
        SELECT file_path, source_name, landed_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS position
        FROM (
            SELECT *, list_filter(regexp_split_to_array(content, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines
            FROM (
                FROM landing_files WHERE source_name IN ('orders', 'customers')
                UNION ALL
                FROM landing_line_files WHERE source_name = 'order_items'
            )
        )
    )
)
