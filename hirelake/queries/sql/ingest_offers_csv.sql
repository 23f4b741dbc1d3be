-- Without load_ts, which is the time of the run.
SELECT fields[1] AS offer_id, try_cast(round(numbers[2]) AS BIGINT) AS offer_line_id, fields[3] AS offer_date,
       fields[4] AS expected_join_date, fields[5] AS student_id, fields[6] AS company_id, fields[7] AS college_id,
       fields[8] AS role_title, fields[9] AS offer_level, numbers[10] AS ctc_lpa, numbers[11] AS monthly_stipend,
       fields[12] AS job_city, fields[13] AS hiring_mode, fields[14] AS offer_status,
       try_cast(round(numbers[15]) AS BIGINT) AS is_joined, fields[16] AS updated_at, file_name, row_number, batch_id
FROM landed_lines
WHERE folder = 'offers' AND NOT malformed
