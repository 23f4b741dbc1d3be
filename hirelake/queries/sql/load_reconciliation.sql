SELECT batch_id, entity, count(*) AS files, count(*) FILTER (status = 'PARTIAL') AS partial_files,
       sum(row_count)::BIGINT AS row_count, sum(malformed_rows)::BIGINT AS malformed_rows,
       sum(expected_rows)::BIGINT AS expected_rows, if(partial_files = 0, 'SUCCESS', 'PARTIAL') AS status
FROM bronze_load
GROUP BY batch_id, entity
