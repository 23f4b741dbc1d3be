SELECT file_name, batch_id, entity, count(*) AS row_count, count(*) FILTER (fields[1] IS NULL) AS keyless_rows,
       max(row_number) AS last_row_number
FROM landed_lines
WHERE NOT malformed
GROUP BY ALL
