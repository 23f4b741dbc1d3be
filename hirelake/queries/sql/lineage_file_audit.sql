SELECT entity, file_name, count(*) AS stored_rows, count(DISTINCT row_number) AS distinct_rows,
       stored_rows - distinct_rows AS repeated_rows,
       min(row_number) AS first_row_number, max(row_number) AS last_row_number,
       last_row_number - first_row_number + 1 - distinct_rows AS missing_rows, min(load_ts) AS first_load_ts,
       first_row_number = 1 AND missing_rows = 0 AND repeated_rows = 0 AS is_complete
FROM raw_keys
GROUP BY entity, file_name
