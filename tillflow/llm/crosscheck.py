"""DuckDB reference implementations of the corpus queries expressible in plain SQL. Not designed to scale."""

BENCHMARK_OVERLAP = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), stretches AS (
    SELECT is_item, id, n_words, start,
           list(word) OVER (PARTITION BY is_item, id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM (
        SELECT is_item, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS start
        FROM texts
    )
), windows AS (
    SELECT id AS item_id, words FROM stretches WHERE is_item AND len(words) = least(n_words, 10)
), hits AS (
    SELECT id, item_id::VARCHAR AS item_id, unnest(range(start, start + size)) AS position
    FROM stretches, (SELECT DISTINCT len(words) AS size FROM windows), windows
    WHERE NOT is_item AND stretches.words[1:size] = windows.words AND len(windows.words) = size
)
SELECT id AS doc_id, any_value(n_words) AS n_words, count(DISTINCT position) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id
"""

WARC_ROUND_TRIP = """
WITH payloads AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), revisits AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_page,
           if(payload_bytes >= 100, nullif(first_page, page_id), NULL) AS original
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest, if(original IS NULL, 'response', 'revisit') AS record_type,
       original AS refers_to, replace(coalesce(nullif(url, ''), 'about:blank'), ' ', '%20') AS requested_uri
FROM revisits
"""
