SELECT nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(header, 'email')], '') AS email,
       nullif(fields[list_position(header, 'full_name')], '') AS full_name,
       nullif(fields[list_position(header, 'phone')], '') AS phone,
       nullif(fields[list_position(header, 'country_code')], '') AS country_code,
       CASE WHEN len(fields) <> len(header) THEN line END AS _corrupt_record,
       file_path AS _source_file, source_name AS _source_name
FROM csv_lines
WHERE source_name = 'customers' AND position > 1
