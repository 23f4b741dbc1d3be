WITH seen AS (
    SELECT DISTINCT ON (student_id, taken) *,
           [program, branch, grad_year::VARCHAR, cgpa_band, segment, city, state] AS tracked
    FROM valid_students
    JOIN (SELECT DISTINCT student_id, load_ts AS taken FROM stage_students) USING (student_id)
    WHERE load_ts <= taken
    ORDER BY updated_at DESC NULLS FIRST, load_ts DESC, file_name DESC, row_number DESC
), opening AS (
    FROM seen QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY student_id ORDER BY taken)
)
SELECT md5(student_id || '||' || strftime(taken, '%Y-%m-%d %H:%M:%S.%f')) AS sk_student,
       student_id, first_name, last_name, gender, college_id, program, branch, grad_year, cgpa, cgpa_band,
       segment, city, state, country,
       md5(array_to_string([coalesce(value, '') FOR value IN tracked], '||')) AS hash_diff,
       taken AS eff_start_ts,
       lead(taken, 1, TIMESTAMP '9999-12-31') OVER timeline AS eff_end_ts,
       lead(taken) OVER timeline IS NULL AS is_current
FROM opening
WINDOW timeline AS (PARTITION BY student_id ORDER BY taken)
