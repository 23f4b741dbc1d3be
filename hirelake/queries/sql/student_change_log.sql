WITH cells AS (
    SELECT student_id, eff_start_ts AS changed_at,
           unnest(['program', 'branch', 'grad_year', 'cgpa_band', 'segment', 'city', 'state']) AS attribute,
           unnest([program, branch, grad_year::VARCHAR, cgpa_band, segment, city, state]) AS new_value
    FROM dim_student
)
SELECT student_id, changed_at, attribute, lag(new_value) OVER timeline AS old_value, new_value
FROM cells
WINDOW timeline AS (PARTITION BY student_id, attribute ORDER BY changed_at)
QUALIFY row_number() OVER timeline > 1 AND old_value IS DISTINCT FROM new_value
