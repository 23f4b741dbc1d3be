WITH seen AS (
    SELECT student_id, first_name, last_name, gender, college_id, program, branch, grad_year, cgpa, cgpa_band,
           segment, city, state, country, updated_at,
           if(load_ts < TIMESTAMP '2025-10-01', TIMESTAMP '2025-10-01', TIMESTAMP '2026-07-01') AS valid_from,
           to_json((program, branch, grad_year, cgpa_band, segment, city, state)) AS tracked
    FROM valid_students
    QUALIFY row_number() OVER (PARTITION BY student_id, valid_from
                               ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC) = 1
), opening AS (
    FROM seen QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY student_id ORDER BY valid_from)
)
SELECT * EXCLUDE (tracked), lead(valid_from) OVER (PARTITION BY student_id ORDER BY valid_from) AS valid_to
FROM opening
