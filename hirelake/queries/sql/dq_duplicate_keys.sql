SELECT entity, key_value, offer_line_id, count(*) AS row_count, count(DISTINCT batch_id) AS batch_count,
       list_max(map_values(histogram(batch_id)))::BIGINT AS max_rows_in_batch
FROM raw_keys
GROUP BY ALL
HAVING count(*) > 1
