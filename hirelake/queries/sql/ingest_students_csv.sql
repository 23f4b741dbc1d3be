-- Without load_ts, which is the time of the run.
SELECT fields[1] AS student_id, fields[2] AS first_name, fields[3] AS last_name, fields[4] AS gender,
       fields[5] AS dob, fields[6] AS college_id, fields[7] AS program, fields[8] AS branch,
       try_cast(round(numbers[9]) AS BIGINT) AS grad_year, numbers[10] AS cgpa, fields[11] AS city,
       fields[12] AS state, fields[13] AS country, fields[14] AS segment, fields[15] AS updated_at,
       file_name, row_number, batch_id
FROM landed_lines
WHERE folder = 'students' AND NOT malformed
