-- One row per object of the product files, and one per file that does not parse.
SELECT file_path, NULL AS _corrupt_record,
       unnest(CASE WHEN json_type(content) = 'ARRAY' THEN json_extract(content, '$[*]') ELSE [content::JSON] END)
           AS entry
FROM landing_files
WHERE source_name = 'products' AND json_valid(content)
UNION ALL
SELECT file_path, content, NULL
FROM landing_files
WHERE source_name = 'products' AND NOT json_valid(content) AND regexp_matches(content, '\S')
