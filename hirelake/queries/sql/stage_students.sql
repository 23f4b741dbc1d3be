WITH trimmed AS (
    SELECT trim(COLUMNS(* EXCLUDE (grad_year, cgpa, load_ts, file_name, row_number, batch_id)), ' '),
           grad_year, cgpa, load_ts, file_name, row_number, batch_id
    FROM raw_students
)
SELECT student_id, first_name, last_name, upper(gender) AS gender,
       try_cast(regexp_extract(dob, '^\d{4}-\d\d-\d\d$') AS DATE) AS dob,
       college_id, program, branch,
       try_cast(grad_year AS INTEGER) AS grad_year, try_cast(cgpa::VARCHAR AS DECIMAL(4, 2)) AS cgpa,
       city, upper(state) AS state, country, upper(segment) AS segment,
       try_strptime(regexp_extract(updated_at, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S') AS updated_at,
       load_ts, file_name, row_number, batch_id
FROM trimmed
