"""Reference implementations of selected queries in DuckDB SQL, written for clarity as a specification for the tests."""

BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT side, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document', doc_id, text FROM documents UNION ALL SELECT 'item', item_id, text FROM benchmark
         ) AS given(side, id, text)),
placed AS (
    SELECT side, id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY side, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed),
item_windows AS (
    SELECT id, words, len(words) AS size FROM ahead WHERE side = 'item' AND len(words) = least(n_words, 10)),
hits AS (
    SELECT ahead.id AS doc_id, item_windows.id::VARCHAR AS item_id, unnest(range(place, place + sizes.size)) AS place
    FROM ahead, (SELECT DISTINCT size FROM item_windows) AS sizes, item_windows
    WHERE side = 'document' AND item_windows.size = sizes.size AND item_windows.words = ahead.words[1:sizes.size])
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT place) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits ON id = doc_id
WHERE side = 'document'
GROUP BY id
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""
