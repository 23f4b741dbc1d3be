SELECT student_id, first_name, last_name, gender, dob, college_id, program, branch, grad_year, cgpa,
       CASE WHEN cgpa >= 9 THEN '9+ Excellent' WHEN cgpa >= 8 THEN '8-9 Very Good' WHEN cgpa >= 7 THEN '7-8 Good'
            ELSE '6-7 Average' END AS cgpa_band,
       city, state, country, segment, updated_at, load_ts, file_name, row_number, batch_id
FROM stage_students
WHERE student_id IS NOT NULL AND cgpa BETWEEN 0 AND 10
