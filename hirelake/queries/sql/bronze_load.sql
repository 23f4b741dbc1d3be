-- Without load_ts, which is the time of the run.
WITH counted AS (
    SELECT file_name, split_part(file_name, '/', 2) AS batch_id,
           'RAW_' || upper(split_part(file_name, '/', 1)) AS entity,
           (SELECT count(*) FROM landed_lines WHERE file_name = files.file_name AND NOT malformed) AS row_count,
           (SELECT count(*) FROM landed_lines WHERE file_name = files.file_name AND malformed) AS malformed_rows,
           (SELECT sum(expected_rows)::BIGINT FROM delivery_notes WHERE file_name = files.file_name) AS expected_rows
    FROM (SELECT file_name FROM landing_lines UNION SELECT file_name FROM delivery_notes) AS files
    WHERE split_part(file_name, '/', 1) IN ('students', 'colleges', 'companies', 'offers')
)
SELECT *, if(row_count = expected_rows, 'SUCCESS', 'PARTIAL') AS status FROM counted
